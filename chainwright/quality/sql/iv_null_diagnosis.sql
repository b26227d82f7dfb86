WITH trials AS (
    SELECT *, mid_price AS price, rate_bp / 10000 AS rate
    FROM (SELECT *, unnest([100, 300, 530, 800]) AS rate_bp FROM $history_backfill)
),
reasons AS (
    SELECT coalesce(ticker, '') AS ticker, rate_bp, $unsolvable_reason AS reason FROM trials
)
SELECT ticker, rate_bp, count(*) AS row_count,
       count(*) FILTER (reason = 'missing_input') AS missing_input,
       count(*) FILTER (reason = 'expired') AS expired,
       count(*) FILTER (reason = 'not_positive') AS not_positive,
       count(*) FILTER (reason = 'below_intrinsic') AS below_intrinsic,
       count(*) FILTER (reason = 'above_cap') AS above_cap,
       count(reason) / count(*) AS null_rate,
       5 * count(reason) <= count(*) AS passed
FROM reasons
GROUP BY ALL
