WITH corrected AS MATERIALIZED (
    SELECT quotes.* REPLACE (tick_price AS spot_price), quotes.spot_price AS original_spot,
           mid_price AS price, 0.053e0 AS rate
    FROM $history_backfill quotes
    JOIN $spot_price_audit audit
        ON quotes.ticker = audit.ticker AND quotes.fetched_at = audit.fetched_at
        AND quotes.spot_price IS NOT DISTINCT FROM audit.spot_price
    WHERE finding IN ('no_spot', 'off_market')
      AND tick_time >= audit.fetched_at - INTERVAL 15 MINUTE
)
SELECT ticker, fetched_at, original_spot, spot_price, count(*) AS row_count,
       count(implied_volatility) AS solved_before, count($solved_volatility) AS solved_after
FROM corrected
GROUP BY ALL
