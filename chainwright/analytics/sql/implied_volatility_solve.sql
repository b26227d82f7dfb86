SELECT contract_symbol, fetch_timestamp, option_type, dte, mid_price, implied_volatility,
       $unsolvable_reason AS null_reason
FROM (SELECT *, mid_price AS price, 0.053e0 AS rate FROM $history_backfill)
