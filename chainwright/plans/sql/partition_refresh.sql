WITH quotes AS (
    SELECT * EXCLUDE (fetched_at, trade_date, expiry), 'history' AS origin FROM $history_backfill
    UNION ALL
    SELECT * EXCLUDE (file_id), 'landing' FROM $stream_landing_transform
),
newest AS (
    FROM quotes
    WHERE ticker IS NOT NULL
    QUALIFY $parsed_fetch_time = max($parsed_fetch_time) OVER (PARTITION BY origin, ticker)
)
FROM newest
QUALIFY origin = 'landing' OR NOT bool_or(origin = 'landing') OVER (PARTITION BY ticker, expiration)
