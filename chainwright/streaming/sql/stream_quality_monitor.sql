WITH flags AS (SELECT *, $flagged_checks AS flagged FROM $history_backfill)
SELECT ticker, time_bucket(INTERVAL 2 HOUR, fetched_at) AS window_start, count(*) AS row_count,
       count(*) FILTER (flagged.null_zero_bid) AS null_zero_bid,
       count(*) FILTER (flagged.bid_ask_inversion) AS bid_ask_inversion,
       count(*) FILTER (flagged.iv_null_rate) AS iv_null,
       count(*) FILTER (flagged.volume_oi_outlier) AS volume_oi_outlier,
       if(bid_ask_inversion > 0 OR 5 * iv_null > row_count, 'DEGRADED', 'SUCCESS') AS status
FROM flags
WHERE ticker IS NOT NULL AND fetched_at IS NOT NULL
GROUP BY ticker, window_start
