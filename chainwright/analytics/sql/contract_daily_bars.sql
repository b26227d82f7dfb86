SELECT contract_symbol, trade_date, count(*) AS quote_count,
       first(mid_price ORDER BY fetched_at) AS open_mid,
       max(mid_price) AS high_mid, min(mid_price) AS low_mid,
       last(mid_price ORDER BY fetched_at) AS close_mid,
       last(implied_volatility ORDER BY fetched_at) FILTER (implied_volatility IS NOT NULL)
           AS close_iv,
       lag(close_mid) OVER (PARTITION BY contract_symbol ORDER BY trade_date) AS previous_close
FROM $standard_quotes
WHERE bid > 0 AND ask >= bid
GROUP BY contract_symbol, trade_date
