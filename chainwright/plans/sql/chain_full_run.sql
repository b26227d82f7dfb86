WITH dated AS (SELECT *, DATE '2025-06-30' AS as_of FROM $chain_ingest),
flags AS (SELECT $flagged_checks AS flagged FROM $enriched),
counts AS (
    SELECT count(*) AS raw_rows,
           count(*) AS written_rows,
           count(*) FILTER (flagged.null_zero_bid) AS null_zero_bid_flagged,
           count(*) FILTER (flagged.bid_ask_inversion) AS bid_ask_inversion_flagged,
           count(*) FILTER (flagged.iv_null_rate) AS iv_null_rate_flagged,
           count(*) FILTER (flagged.volume_oi_outlier) AS volume_oi_outlier_flagged,
           count(*) FILTER (flagged.negative_dte) AS negative_dte_flagged
    FROM flags
),
verdict AS (
    SELECT *,
           list_filter([
               if(bid_ask_inversion_flagged > 0, 'bid_ask_inversion', NULL),
               if(5 * iv_null_rate_flagged > written_rows, 'iv_null_rate', NULL),
               if(negative_dte_flagged > 0, 'negative_dte', NULL)
           ], lambda name: name IS NOT NULL) AS errors,
           EXISTS (FROM vendor_chains JOIN fetch_log USING (fetch_id) WHERE succeeded) AS ingested
    FROM counts
)
SELECT * EXCLUDE (errors, ingested),
       len(errors)::INT AS error_count,
       (null_zero_bid_flagged > 0)::INT AS warning_count,
       array_to_string(errors, ', ') AS failed_checks,
       CASE WHEN NOT ingested THEN 'INGEST_FAILED' WHEN len(errors) > 0 THEN 'DEGRADED'
            ELSE 'SUCCESS' END AS status,
       (status <> 'SUCCESS')::INT AS exit_code
FROM verdict
