WITH quotes AS $standard_quotes,
discounts AS MATERIALIZED (
    SELECT *, (spot_price - call_mid + put_mid) / strike AS discount
    FROM $near_pairs
    WHERE dte >= 30 AND discount > 0
),
rates AS (SELECT *, -ln(discount) / (dte / 365) AS rate FROM discounts)
SELECT ticker, trade_date, count(*) AS pair_count,
       floor(quantile_disc(rate, 0.5) * 10000 + 0.5)::INT AS carry_rate_bp,
       carry_rate_bp - 530 AS gap_bp,
       abs(gap_bp) > 100 AS is_off
FROM rates
GROUP BY ticker, trade_date
