WITH held AS (
    SELECT *, 100 * open_interest AS units, units * gamma * spot_price * spot_price / 100 AS swing
    FROM $quote_greeks
    WHERE open_interest > 0
)
SELECT ticker, fetched_at, option_type, count(*) AS contract_count,
       sum(units * delta * spot_price) AS dollar_delta, sum(swing) AS dollar_gamma,
       sum(units * vega) AS dollar_vega, sum(units * theta) AS dollar_theta,
       first(strike ORDER BY swing DESC, strike) AS peak_strike
FROM held
GROUP BY ALL
