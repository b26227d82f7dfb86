WITH dated AS (SELECT *, DATE '2025-07-21' AS as_of FROM $landing_csv_scan)
SELECT ticker, expiration, count(*) AS row_count, min(dte) AS dte,
       count(implied_volatility) AS iv_count, avg(implied_volatility) AS avg_iv
FROM $enriched
GROUP BY ALL
