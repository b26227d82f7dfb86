WITH quotes AS (
    SELECT *, row_number() OVER (PARTITION BY contract_symbol ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY contract_symbol, bid, ask ORDER BY fetched_at)
              AS run
    FROM $standard_quotes
    WHERE bid > 0 AND ask > 0 AND spot_price > 0
)
SELECT contract_symbol, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       count(*) AS quote_count, bid, ask, round(max(spot_price) / min(spot_price), 6) AS spot_ratio
FROM quotes
GROUP BY contract_symbol, bid, ask, run
HAVING quote_count >= 3 AND spot_ratio > 1.005
