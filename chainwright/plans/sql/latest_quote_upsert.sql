WITH candidates AS (
    SELECT *, 0 AS batch FROM $history_backfill
    UNION ALL BY NAME
    SELECT q.*, $parsed_fetch_time AS fetched_at, $parsed_expiry AS expiry,
           if(landed_at < TIMESTAMPTZ '2025-06-27 17:00:00+00', 1, 2) AS batch
    FROM $stream_landing_transform q JOIN landing_files USING (file_id)
)
SELECT contract_symbol, ticker, expiry, fetched_at, bid, ask, volume, open_interest,
       implied_volatility,
       CASE WHEN min(batch) OVER (PARTITION BY contract_symbol) > 0 THEN 'inserted'
            WHEN batch > 0 THEN 'updated' ELSE 'kept' END AS merge_result
FROM $winning_quotes
QUALIFY 1 = row_number() OVER (PARTITION BY contract_symbol ORDER BY fetched_at DESC, batch)
