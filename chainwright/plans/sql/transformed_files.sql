WITH dated AS (SELECT *, DATE '2025-06-27' AS as_of FROM $landing_csv_scan)
FROM $enriched
