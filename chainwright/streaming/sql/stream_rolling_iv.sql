WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM $history_backfill
    WHERE ticker IS NOT NULL AND implied_volatility IS NOT NULL AND bid > 0 AND ask >= bid
      AND moneyness BETWEEN 0.95 AND 1.05
)
SELECT ticker, window_start, count(*) AS quote_count, avg(implied_volatility) AS avg_iv,
       avg(bid_ask_spread_pct) AS avg_spread_pct
FROM windowed
GROUP BY ALL
