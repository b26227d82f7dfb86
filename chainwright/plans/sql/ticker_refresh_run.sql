WITH ingested AS MATERIALIZED (
    FROM $chain_ingest WHERE ticker IN (SELECT upper(ticker) FROM watchlist WHERE ticker <> '')
),
staying AS (
    SELECT arg_max(file_id, (landed_at, file_id)) AS file_id
    FROM landing_files
    WHERE file_name NOT IN (SELECT ticker || '_options_raw.csv' FROM ingested)
    GROUP BY file_name
),
dated AS (
    SELECT *, if(EXISTS (FROM ingested), DATE '2025-06-30', DATE '2025-06-27') AS as_of
    FROM (
        SELECT *, 'ingested' AS origin FROM ingested
        UNION ALL
        SELECT * EXCLUDE (file_id), 'kept' FROM $landing_csv_scan SEMI JOIN staying USING (file_id)
    )
)
SELECT * EXCLUDE (origin), origin FROM $enriched
