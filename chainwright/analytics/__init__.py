"""Analyses of the enriched quotes: pricing, activity, liquidity, arbitrage and volatility."""
