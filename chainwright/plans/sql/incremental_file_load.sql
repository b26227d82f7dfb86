WITH stored AS (
    SELECT file_id, count(*) AS row_count, count(implied_volatility) AS solved
    FROM $transformed_files
    GROUP BY ALL
),
files AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, csv_text ORDER BY landed_at, file_id)
                  AS copy
    FROM landing_files
)
SELECT file_id,
       if(landed_at < TIMESTAMPTZ '2025-06-27 17:00:00+00', 1, 2) AS load_no,
       CASE WHEN copy > 1 THEN 'duplicate' WHEN row_count IS NULL THEN 'skipped'
            ELSE 'loaded' END AS action,
       if(action = 'loaded', row_count, 0) AS table_rows,
       if(action = 'loaded', solved, 0) AS iv_rows
FROM files LEFT JOIN stored USING (file_id)
