-- Each trade with a usable price once, with its time in UTC.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(tick_time)) AS tick_time)
FROM spot_ticks
WHERE isfinite(price) AND price > 0
