SELECT fetch_id, pull.ticker, started_at, count(tick_id) AS tick_count,
       max(tick_time) AS tick_time, last(price ORDER BY tick_time, tick_id) AS spot_price
FROM $logged_pulls pull LEFT JOIN $priced_ticks tick
  ON upper(tick.ticker) = upper(pull.ticker)
 AND tick_time BETWEEN started_at - INTERVAL 60 SECOND AND started_at
WHERE succeeded
GROUP BY ALL
