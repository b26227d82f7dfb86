SELECT contract_symbol, ticker, min(fetched_at) OVER contract AS first_seen_at, fetched_at,
       bid, ask, mid_price, implied_volatility
FROM $standard_quotes
WINDOW contract AS (PARTITION BY contract_symbol)
QUALIFY fetched_at = max(fetched_at) OVER contract
