WITH dated AS (SELECT *, $parsed_fetch_time::DATE AS as_of FROM option_quotes),
history AS MATERIALIZED (
    SELECT *,
           $parsed_fetch_time AS fetched_at,
           $parsed_fetch_time::DATE AS trade_date,
           $parsed_expiry AS expiry
    FROM $enriched
)
FROM history
