WITH days AS MATERIALIZED (
    FROM $quote_greeks g SEMI JOIN $closing_quotes c USING (contract_symbol, fetched_at)
    WHERE bid > 0 AND ask >= bid
)
SELECT b.contract_symbol, b.trade_date, b.ticker, a.trade_date AS previous_date,
       b.mid_price - a.mid_price AS pnl,
       a.delta * (b.spot_price - a.spot_price) AS delta_pnl,
       a.gamma * (b.spot_price - a.spot_price) ** 2 / 2 AS gamma_pnl,
       a.vega * 100 * (b.implied_volatility - a.implied_volatility) AS vega_pnl,
       a.theta * (b.trade_date - a.trade_date) AS theta_pnl,
       pnl - delta_pnl - gamma_pnl - vega_pnl - theta_pnl AS unexplained_pnl
FROM days b ASOF JOIN days a ON a.contract_symbol = b.contract_symbol AND b.trade_date > a.trade_date
