WITH requested AS (SELECT DISTINCT upper(ticker) AS ticker FROM watchlist WHERE ticker <> '')
SELECT requested.ticker,
       count(q.ticker) AS row_count,
       count(*) FILTER (bid > ask) AS crossed_count,
       count(q.ticker) - count(implied_volatility) AS iv_null_count,
       CASE WHEN row_count = 0 THEN 'NO_DATA'
            WHEN crossed_count > 0 OR 5 * iv_null_count > row_count THEN 'DEGRADED'
            ELSE 'SUCCESS' END AS status
FROM requested LEFT JOIN $history_backfill q ON upper(q.ticker) = requested.ticker
GROUP BY requested.ticker
