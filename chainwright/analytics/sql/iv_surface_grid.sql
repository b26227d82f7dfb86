WITH points AS (
    SELECT ticker, fetched_at, dte, moneyness, avg(implied_volatility) AS iv,
           unnest([90, 95, 100, 105, 110]) AS moneyness_pct
    FROM $solved_quotes
    WHERE if(option_type = 'put', moneyness < 1, moneyness >= 1)
    GROUP BY ticker, fetched_at, dte, moneyness
),
strikes AS (
    SELECT ticker, fetched_at, dte, moneyness_pct,
           max({x: moneyness, y: iv}) FILTER (moneyness <= moneyness_pct / 100) AS a,
           min({x: moneyness, y: iv}) FILTER (moneyness >= moneyness_pct / 100) AS b
    FROM points
    GROUP BY ALL
),
smiles AS (
    SELECT ticker, fetched_at, dte, moneyness_pct, unnest([30, 60, 90]) AS tenor_days,
           if(a.x = b.x, a.y, a.y + (b.y - a.y) * (moneyness_pct / 100 - a.x) / (b.x - a.x)) AS iv
    FROM strikes
    WHERE a IS NOT NULL AND b IS NOT NULL
),
tenors AS (
    SELECT ticker, fetched_at, tenor_days, moneyness_pct,
           max({x: dte, y: iv * iv * dte}) FILTER (dte <= tenor_days) AS a,
           min({x: dte, y: iv * iv * dte}) FILTER (dte >= tenor_days) AS b
    FROM smiles
    GROUP BY ALL
)
SELECT * EXCLUDE (a, b),
       sqrt(if(a.x = b.x, a.y, a.y + (b.y - a.y) * (tenor_days - a.x) / (b.x - a.x)) / tenor_days)
           AS iv
FROM tenors
WHERE a IS NOT NULL AND b IS NOT NULL
