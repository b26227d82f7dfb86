WITH quotes AS (FROM $standard_quotes WHERE dte > 0 AND bid > 0 AND ask >= bid),
pairs AS (
    SELECT ticker, fetched_at, expiry, exp(-0.053e0 * c.dte / 365) AS discount,
           strike + (c.mid_price - p.mid_price) / discount AS forward,
           c.spot_price > 0 AND c.spot_price - strike * discount
               NOT BETWEEN c.bid - p.ask AND c.ask - p.bid AS violates
    FROM quotes c JOIN quotes p USING (ticker, fetched_at, expiry, strike)
    WHERE c.option_type = 'call' AND p.option_type = 'put'
)
SELECT ticker, fetched_at, expiry, count(*) AS pair_count, median(forward) AS implied_forward,
       count(*) FILTER (violates) AS violation_count
FROM pairs
GROUP BY ALL
