WITH flags AS (SELECT *, $flagged_checks AS flagged FROM $history_backfill)
SELECT CASE grouping(ticker, expiration) WHEN 0 THEN 'partition' WHEN 1 THEN 'ticker'
            ELSE 'all' END AS grain,
       ticker, expiration, count(*) AS row_count,
       count(*) FILTER (flagged.null_zero_bid) AS null_zero_bid,
       count(*) FILTER (flagged.bid_ask_inversion) AS bid_ask_inversion,
       count(*) FILTER (flagged.iv_null_rate) AS iv_null,
       count(*) FILTER (flagged.volume_oi_outlier) AS volume_oi_outlier,
       count(*) FILTER (expiry < trade_date) AS expired,
       if(bid_ask_inversion > 0 OR 5 * iv_null > row_count, 'DEGRADED', 'SUCCESS') AS status
FROM flags
GROUP BY ROLLUP (ticker, expiration)
