WITH ordered AS (
    SELECT contract_symbol, fetched_at, bid, ask,
           row_number() OVER by_time AS position,
           count(*) OVER (PARTITION BY contract_symbol) AS total,
           bid IS DISTINCT FROM lag(bid) OVER by_time
               OR ask IS DISTINCT FROM lag(ask) OVER by_time AS changed
    FROM $standard_quotes
    WINDOW by_time AS (PARTITION BY contract_symbol ORDER BY fetched_at)
)
SELECT contract_symbol, (row_number() OVER versions)::INT AS version_no, bid, ask,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
       coalesce(lead(position) OVER versions, total + 1) - position AS quote_count
FROM ordered
WHERE position = 1 OR changed
WINDOW versions AS (PARTITION BY contract_symbol ORDER BY fetched_at)
