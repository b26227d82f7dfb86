WITH options AS (
    SELECT *, lag(strike) OVER smile AS below, lead(strike) OVER smile AS above
    FROM $solved_quotes q JOIN $put_call_parity p USING (ticker, fetched_at, expiry)
    WHERE option_type = CASE WHEN strike < implied_forward THEN 'put' ELSE 'call' END
    WINDOW smile AS (PARTITION BY ticker, fetched_at, expiry ORDER BY strike)
),
strips AS (
    SELECT ticker, fetched_at, dte, count(*) AS n,
           2 * exp(0.053e0 * dte / 365) * sum(
               coalesce((above - below) / 2, above - strike, strike - below) * mid_price
               / (strike * strike)) AS v
    FROM options
    GROUP BY ticker, fetched_at, dte
    HAVING n >= 3
),
near AS (FROM strips WHERE dte <= 30 QUALIFY dte = max(dte) OVER (PARTITION BY ticker, fetched_at)),
far AS (FROM strips WHERE dte > 30 QUALIFY dte = min(dte) OVER (PARTITION BY ticker, fetched_at))
SELECT ticker, fetched_at, near.dte AS near_dte, far.dte AS far_dte,
       coalesce(near.n, 0) + coalesce(far.n, 0) AS option_count,
       100 * sqrt(365 / 30 * CASE
           WHEN far.dte IS NULL THEN near.v * 30 / near.dte
           WHEN near.dte IS NULL THEN far.v * 30 / far.dte
           ELSE (near.v * (far.dte - 30) + far.v * (30 - near.dte)) / (far.dte - near.dte)
       END) AS index_value
FROM near FULL JOIN far USING (ticker, fetched_at)
