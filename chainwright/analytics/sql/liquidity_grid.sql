WITH quotes AS (
    SELECT *, if(bid > 0 AND ask >= bid, bid_ask_spread_pct, NULL) AS spread
    FROM $history_backfill
    WHERE ticker IS NOT NULL AND moneyness IS NOT NULL AND dte IS NOT NULL
)
SELECT ticker,
       CASE WHEN moneyness < 0.95 THEN 'low' WHEN moneyness > 1.05 THEN 'high'
            ELSE 'near' END AS moneyness_band,
       CASE WHEN dte <= 7 THEN '0-7' WHEN dte <= 30 THEN '8-30' WHEN dte <= 90 THEN '31-90'
            ELSE '91+' END AS dte_band,
       count(*) AS row_count, count(spread) AS quoted_count, avg(spread) AS avg_spread_pct,
       median(spread) AS median_spread_pct
FROM quotes
GROUP BY ALL
