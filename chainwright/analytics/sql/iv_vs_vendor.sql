WITH compared AS (
    SELECT *, implied_volatility - if(yf_implied_volatility > 0.001, yf_implied_volatility, NULL)
                  AS gap
    FROM $history_backfill
)
SELECT ticker, is_put, count(*) AS row_count, count(gap) AS compared_count,
       count(*) FILTER (yf_implied_volatility > 0.001 AND gap IS NULL) AS vendor_only_count,
       avg(gap) AS mean_diff, avg(abs(gap)) AS mean_abs_diff, max(abs(gap)) AS max_abs_diff,
       sqrt(avg(gap * gap)) AS rmse
FROM compared
GROUP BY ALL
