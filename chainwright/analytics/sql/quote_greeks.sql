-- The standard quotes that have a volatility, with their sensitivities.
WITH terms AS (
    SELECT *, implied_volatility AS v, dte / 365 AS t, 1 - 2 * is_put AS w,
           (ln(spot_price / strike) + (0.053 + v * v / 2) * t) / (v * sqrt(t)) AS d1
    FROM $standard_quotes
    WHERE implied_volatility IS NOT NULL
),
normals AS (
    SELECT *, exp(-d1 * d1 / 2) / sqrt(2 * pi()) AS density,
           list_transform([w * d1, w * (d1 - v * sqrt(t))], lambda x: $normal_cdf) AS n
    FROM terms
)
SELECT *, w * n[1] AS delta,
       density / (spot_price * v * sqrt(t)) AS gamma,
       spot_price * density * sqrt(t) / 100 AS vega,
       (-spot_price * density * v / (2 * sqrt(t)) - w * 0.053 * strike * exp(-0.053 * t) * n[2])
           / 365 AS theta,
       w * strike * t * exp(-0.053 * t) * n[2] / 100 AS rho
FROM normals
