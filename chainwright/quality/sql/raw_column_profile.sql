SELECT ticker, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
       count(*) FILTER (value = 0) AS zero_count,
       count(*) FILTER (value < 0 AND isfinite(value)) AS negative_count,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM option_quotes UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    strike, spot_price, bid, ask, last_price, volume, open_interest, yf_implied_volatility))
GROUP BY ALL
