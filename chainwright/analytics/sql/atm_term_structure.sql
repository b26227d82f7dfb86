WITH nearest AS (
    FROM $solved_quotes
    QUALIFY strike = first_value(strike) OVER (
        PARTITION BY ticker, fetched_at, expiry ORDER BY abs(strike - spot_price), strike)
),
terms AS (
    SELECT ticker, fetched_at, expiry, dte, strike AS atm_strike, avg(implied_volatility) AS atm_iv
    FROM nearest
    GROUP BY ALL
),
changes AS (
    SELECT *, (atm_iv * atm_iv * dte - lag(atm_iv * atm_iv * dte) OVER by_expiry)
              / (dte - lag(dte) OVER by_expiry) AS quotient
    FROM terms
    WINDOW by_expiry AS (PARTITION BY ticker, fetched_at ORDER BY expiry)
)
SELECT * EXCLUDE (quotient), CASE WHEN quotient >= 0 THEN sqrt(quotient) END AS forward_iv
FROM changes
