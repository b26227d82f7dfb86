SELECT contract_symbol, coalesce(ticker, '') AS ticker, fetch_timestamp, dte, moneyness,
       bid_ask_spread_pct, implied_volatility
FROM $history_backfill
WHERE dte BETWEEN 7 AND 60 AND moneyness BETWEEN 0.95 AND 1.05
  AND bid_ask_spread_pct BETWEEN 0 AND 0.10 AND implied_volatility IS NOT NULL
