WITH quotes AS (
    SELECT *, lag({k: strike, ask: ask}) OVER by_strike AS below,
           lead({k: strike, ask: ask}) OVER by_strike AS above
    FROM $standard_quotes
    WHERE bid > 0 AND ask >= bid
    WINDOW by_strike AS (PARTITION BY ticker, fetched_at, expiry, option_type ORDER BY strike)
),
edges AS (
    SELECT contract_symbol, fetched_at, unnest(['vertical', 'butterfly']) AS spread_kind,
           bid - unnest([
               if(option_type = 'call', below.ask, above.ask),
               (below.ask * (above.k - strike) + above.ask * (strike - below.k))
                   / (above.k - below.k)
           ]) AS edge
    FROM quotes
)
FROM edges WHERE edge > 1e-6
