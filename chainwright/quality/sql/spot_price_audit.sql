WITH spots AS (
    SELECT ticker, fetched_at, spot_price, count(*) AS row_count
    FROM $history_backfill
    WHERE ticker IS NOT NULL AND fetched_at IS NOT NULL
    GROUP BY ALL
),
ticks AS (
    SELECT upper(ticker) AS underlying, tick_time, arg_max(price, tick_id) AS tick_price
    FROM $priced_ticks
    GROUP BY ALL
)
SELECT spots.*, tick_time, tick_price,
       CASE WHEN spot_price IS NULL OR spot_price <= 0 THEN 'no_spot'
            WHEN tick_time IS NULL OR tick_time < fetched_at - INTERVAL 15 MINUTE THEN 'no_tick'
            WHEN round(spot_price / tick_price, 6) NOT BETWEEN 0.99 AND 1.01 THEN 'off_market'
            ELSE 'ok' END AS finding
FROM spots ASOF LEFT JOIN ticks ON upper(ticker) = underlying AND fetched_at >= tick_time
