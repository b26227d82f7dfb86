WITH days AS (
    SELECT ticker, trade_date, list_sort(list(implied_volatility))[(count(*) + 1) // 2] AS day_iv,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS day_no
    FROM $history_backfill
    WHERE ticker IS NOT NULL AND implied_volatility IS NOT NULL AND bid > 0
      AND moneyness BETWEEN 0.95 AND 1.05 AND dte BETWEEN 7 AND 60
    GROUP BY ticker, trade_date
)
SELECT d.ticker, d.trade_date, d.day_iv, count(*)::INT AS day_count,
       min(past.day_iv) AS low_iv, max(past.day_iv) AS high_iv,
       (d.day_iv - low_iv) / nullif(high_iv - low_iv, 0) AS iv_rank,
       avg((past.day_iv < d.day_iv)::INT) AS iv_percentile
FROM days d JOIN days past ON past.ticker = d.ticker AND d.day_no - past.day_no BETWEEN 0 AND 19
GROUP BY d.ticker, d.trade_date, d.day_iv
