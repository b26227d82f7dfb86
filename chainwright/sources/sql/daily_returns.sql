SELECT ticker, trade_date,
       ln(price / lag(price) OVER (PARTITION BY ticker ORDER BY trade_date)) AS log_return
FROM $daily_closes
