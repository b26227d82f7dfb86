WITH quotes AS (SELECT *, implied_volatility ** 2 * dte / 365 AS total FROM $solved_quotes)
SELECT near.contract_symbol, near.fetched_at, far.contract_symbol AS far_symbol,
       near.total AS near_variance, far.total AS far_variance, near.bid > far.ask AS tradable
FROM quotes near ASOF JOIN quotes far
  ON near.ticker = far.ticker AND near.fetched_at = far.fetched_at
 AND near.option_type = far.option_type AND near.strike = far.strike AND near.expiry < far.expiry
WHERE near.total - far.total > 1e-6
