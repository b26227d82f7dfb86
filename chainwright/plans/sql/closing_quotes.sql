SELECT *, count(*) OVER (PARTITION BY contract_symbol, trade_date) AS quote_count
FROM $standard_quotes
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY contract_symbol, trade_date)
