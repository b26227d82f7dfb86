SELECT ticker, expiry, count(DISTINCT contract_symbol) AS contract_count,
       count(DISTINCT trade_date) AS day_count, sum(coalesce(volume, 0)) AS total_volume,
       avg(implied_volatility) AS avg_iv,
       sum(implied_volatility * volume) FILTER (volume > 0)
           / sum(volume) FILTER (volume > 0 AND implied_volatility IS NOT NULL)
           AS volume_weighted_iv
FROM $closing_quotes
WHERE moneyness BETWEEN 0.8 AND 1.2
GROUP BY ALL
