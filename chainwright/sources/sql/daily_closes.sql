SELECT ticker, tick_time::DATE AS trade_date, last(price ORDER BY tick_time, tick_id) AS price
FROM $priced_ticks
GROUP BY ALL
