SELECT contract_symbol, fetched_at, implied_volatility, delta, gamma, vega, theta, rho
FROM $quote_greeks
