WITH aged AS (
    SELECT *, (epoch_us(started_at) - epoch_us(entry.lasttradedate)) / 1e6 AS elapsed,
           if(elapsed < 0, 0, elapsed) AS age
    FROM $vendor_entries
)
SELECT ticker, option_type, count(*) AS entry_count, count(*) - count(age) AS untraded_count,
       count(*) FILTER (age > 3600) AS over_hour_count,
       count(*) FILTER (age > 86400) AS over_day_count, median(age) AS median_age
FROM aged
GROUP BY ALL
