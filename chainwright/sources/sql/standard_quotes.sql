WITH candidates AS (SELECT *, 0 AS batch FROM $history_backfill)
SELECT contract_symbol, fetched_at, trade_date, ticker, expiry, option_type, strike, spot_price,
       bid, ask, last_price, volume, open_interest, yf_implied_volatility, dte, moneyness,
       mid_price, bid_ask_spread_pct, implied_volatility, volume_oi_ratio, is_put
FROM $winning_quotes
