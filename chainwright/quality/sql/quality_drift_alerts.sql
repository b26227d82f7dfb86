WITH days AS (
    SELECT ticker, trade_date, count(*) AS row_count,
           unnest(['null_zero_bid', 'iv_null_rate']) AS check_name,
           unnest([count(*) FILTER (bid IS NULL OR bid <= 0),
                   count(*) FILTER (implied_volatility IS NULL)]) AS flagged
    FROM $history_backfill
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ticker, trade_date
)
SELECT ticker, trade_date, check_name, flagged / row_count AS failure_rate,
       sum(flagged) OVER earlier / sum(row_count) OVER earlier AS baseline_rate,
       (round(failure_rate - baseline_rate, 9) > 0.10) IS TRUE AS alert
FROM days
WINDOW earlier AS (
    PARTITION BY ticker, check_name ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
