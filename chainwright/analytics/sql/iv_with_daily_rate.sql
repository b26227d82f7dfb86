WITH rated AS MATERIALIZED (
    SELECT *, coalesce(rate_pct / 100, 0.053e0) AS rate, mid_price AS price
    FROM $history_backfill
    ASOF LEFT JOIN (FROM bill_rates WHERE isfinite(rate_pct)) ON trade_date >= rate_date
)
SELECT contract_symbol, fetch_timestamp, rate_date, rate, $solved_volatility AS implied_volatility,
       rated.implied_volatility AS constant_rate_iv
FROM rated
