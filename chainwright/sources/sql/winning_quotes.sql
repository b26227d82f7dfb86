-- The standard contracts of the relation candidates, one quote per batch, contract and pull.
FROM candidates
WHERE fetched_at IS NOT NULL AND option_type IN ('call', 'put') AND strike > 0
  AND contract_symbol = ticker || strftime(expiry, '%y%m%d') || upper(option_type[1])
      || printf('%08d', try_cast(round(strike * 1000) AS BIGINT))
QUALIFY 1 = row_number() OVER (
    PARTITION BY batch, contract_symbol, fetched_at
    ORDER BY volume DESC, bid DESC, ask DESC, last_price DESC, open_interest DESC, spot_price DESC,
             yf_implied_volatility DESC, strike DESC, expiry DESC)
