WITH dated AS (SELECT *, $parsed_fetch_time::DATE AS as_of FROM $landing_csv_scan)
FROM $enriched
