WITH picked AS (
    FROM $quote_greeks
    WHERE bid > 0 AND ask >= bid AND abs(delta) BETWEEN 0.10 AND 0.40
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, fetched_at, expiry, option_type
        ORDER BY abs(abs(delta) - 0.25), strike)
)
SELECT ticker, fetched_at, expiry, c.strike AS call_strike, p.strike AS put_strike,
       c.implied_volatility AS call_iv, p.implied_volatility AS put_iv,
       put_iv / call_iv AS skew_ratio
FROM picked c JOIN picked p USING (ticker, fetched_at, expiry)
WHERE c.option_type = 'call' AND p.option_type = 'put'
