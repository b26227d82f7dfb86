WITH files AS (
    SELECT file_id, names, raw_names, readable,
           count(*) FILTER (accepted) AS accepted_lines,
           count(*) FILTER (NOT accepted) - 1 AS rejected_lines
    FROM $delivered_lines
    GROUP BY ALL
)
SELECT file_id, file_name,
       CASE WHEN NOT ends_with(file_name, '_options_raw.csv') THEN 'ignored'
            WHEN names IS NULL THEN 'empty' WHEN readable THEN 'read'
            ELSE 'bad_header' END AS outcome,
       if(names IS NULL, NULL,
          array_to_string(list_filter(raw_names, lambda name: name NOT IN names), ','))
           AS missing_columns,
       len(list_filter(names, lambda name: name NOT IN raw_names))::INT AS extra_count,
       coalesce(accepted_lines, 0) AS accepted_lines,
       coalesce(rejected_lines, 0) AS rejected_lines
FROM landing_files LEFT JOIN files USING (file_id)
