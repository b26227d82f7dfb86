-- The two-sided call and put of each pull and strike near the money in the relation quotes.
WITH usable AS (
    FROM quotes WHERE bid > 0 AND ask >= bid AND dte > 0 AND moneyness BETWEEN 0.95 AND 1.05
)
SELECT ticker, trade_date, expiry, dte, spot_price, strike,
       c.mid_price AS call_mid, p.mid_price AS put_mid
FROM usable c JOIN usable p USING (ticker, fetched_at, trade_date, expiry, dte, spot_price, strike)
WHERE c.option_type = 'call' AND p.option_type = 'put'
