WITH solved AS MATERIALIZED (
    SELECT *, $solved_volatility AS last_iv
    FROM (SELECT *, last_price AS price, 0.053e0 AS rate FROM $history_backfill)
    WHERE ticker IS NOT NULL AND implied_volatility IS NOT NULL AND last_price IS NOT NULL
)
SELECT ticker, (volume > 0) IS TRUE AS traded_today, count(*) AS row_count,
       count(*) FILTER (last_price < bid OR last_price > ask) AS outside_count,
       count(*) - count(last_iv) AS unsolved_count,
       avg(abs(last_iv - implied_volatility)) AS mean_abs_gap
FROM solved
GROUP BY ALL
