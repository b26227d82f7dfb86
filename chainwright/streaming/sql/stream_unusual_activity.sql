SELECT contract_symbol, trade_date, min(fetched_at) AS first_flagged_at,
       max(fetched_at) AS last_flagged_at, max(volume / open_interest) AS peak_ratio
FROM $history_backfill
WHERE contract_symbol IS NOT NULL AND fetched_at IS NOT NULL
  AND open_interest > 0 AND volume > 10 * open_interest
GROUP BY ALL
