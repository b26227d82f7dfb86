SELECT if(expiry < DATE '2025-06-27', 'archive', 'live') AS store, ticker, expiration,
       count(*) AS row_count, max(fetched_at) AS last_fetched_at
FROM $history_backfill
GROUP BY ALL
