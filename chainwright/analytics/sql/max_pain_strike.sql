WITH held AS (FROM $closing_quotes WHERE open_interest > 0),
candidates AS (SELECT DISTINCT ticker, trade_date, expiry, strike AS settle FROM held)
SELECT ticker, trade_date, expiry, settle AS max_pain_strike,
       sum(100 * open_interest * greatest(if(is_put = 1, strike - settle, settle - strike), 0))
           AS payout,
       sum(open_interest * (1 - is_put)) AS call_open_interest,
       sum(open_interest * is_put) AS put_open_interest
FROM candidates JOIN held USING (ticker, trade_date, expiry)
GROUP BY ticker, trade_date, expiry, settle
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, trade_date, expiry ORDER BY round(payout, 2), settle)
