FROM $standard_quotes WHERE bid > 0 AND ask >= bid AND implied_volatility IS NOT NULL
