SELECT file_id,
       max(text) FILTER (name = 'contract_symbol') AS contract_symbol,
       max(text) FILTER (name = 'ticker') AS ticker,
       max(text) FILTER (name = 'expiration') AS expiration,
       max(text) FILTER (name = 'option_type') AS option_type,
       max(number) FILTER (name = 'strike') AS strike,
       max(number) FILTER (name = 'spot_price') AS spot_price,
       max(number) FILTER (name = 'bid') AS bid,
       max(number) FILTER (name = 'ask') AS ask,
       max(number) FILTER (name = 'last_price') AS last_price,
       max(number) FILTER (name = 'volume') AS volume,
       max(number) FILTER (name = 'open_interest') AS open_interest,
       max(number) FILTER (name = 'yf_implied_volatility') AS yf_implied_volatility,
       max(text) FILTER (name = 'fetch_timestamp') AS fetch_timestamp
FROM $delivered_fields
GROUP BY file_id, line_no
