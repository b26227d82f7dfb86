WITH quotes AS $closing_quotes,
straddles AS (
    FROM $near_pairs
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date, expiry ORDER BY abs(strike - spot_price), strike
    ) = 1
),
settlements AS (SELECT ticker, trade_date AS expiry, price FROM $daily_closes)
SELECT ticker, trade_date, expiry, strike,
       (call_mid + put_mid) / spot_price AS expected_move,
       abs(price - strike) / spot_price AS realized_move
FROM straddles LEFT JOIN settlements USING (ticker, expiry)
