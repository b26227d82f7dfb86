SELECT (row_number() OVER (ORDER BY count(*) DESC, contract_symbol))::INT AS place,
       contract_symbol, count(*) AS flagged_estimate
FROM option_quotes
WHERE contract_symbol <> '' AND (bid IS NULL OR NOT isfinite(bid) OR bid <= 0)
GROUP BY contract_symbol
QUALIFY place <= 100
