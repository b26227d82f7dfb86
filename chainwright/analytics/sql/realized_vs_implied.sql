WITH recent AS (
    SELECT d.ticker, d.trade_date, d.day_iv, log_return
    FROM $iv_rank_history d LEFT JOIN $daily_returns r
      ON r.ticker = d.ticker AND r.trade_date <= d.trade_date AND log_return IS NOT NULL
    QUALIFY 20 >= row_number() OVER (PARTITION BY d.ticker, d.trade_date ORDER BY r.trade_date DESC)
)
SELECT ticker, trade_date, day_iv, count(log_return)::INT AS return_count,
       if(return_count >= 5, stddev_samp(log_return) * sqrt(252), NULL) AS realized_vol,
       if(realized_vol > 0, day_iv / realized_vol, NULL) AS iv_to_realized
FROM recent
GROUP BY ticker, trade_date, day_iv
