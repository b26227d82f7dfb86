WITH stored AS (
    SELECT ticker, fetched_at, count(*) AS quotes, count(DISTINCT contract_symbol) AS contracts,
           lag(contracts) OVER (PARTITION BY ticker ORDER BY fetched_at) AS previous_contracts
    FROM $history_backfill
    WHERE ticker IS NOT NULL AND fetched_at IS NOT NULL
    GROUP BY ticker, fetched_at
),
logged AS (
    SELECT DISTINCT ticker, started_at AS fetched_at, succeeded
    FROM $logged_pulls
    WHERE succeeded AND started_at < TIMESTAMP '2025-06-27'
)
SELECT ticker, fetched_at, coalesce(quotes, 0) AS row_count,
       coalesce(contracts, 0) AS contract_count,
       CASE WHEN quotes IS NULL THEN 'missing' WHEN succeeded IS NULL THEN 'unlogged'
            WHEN 2 * quotes > 3 * contracts THEN 'doubled'
            WHEN 2 * contracts < previous_contracts THEN 'short' ELSE 'ok' END AS finding
FROM stored FULL JOIN logged USING (ticker, fetched_at)
