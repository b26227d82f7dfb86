SELECT name AS column_name, text AS raw_text, count(*) AS failure_count,
       count(DISTINCT file_id) AS file_count, min(file_id) AS first_file_id
FROM $delivered_fields
WHERE text IS NOT NULL AND number IS NULL
  AND name IN ('strike', 'spot_price', 'bid', 'ask', 'last_price', 'volume', 'open_interest',
               'yf_implied_volatility')
GROUP BY ALL
