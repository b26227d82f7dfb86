SELECT contract_symbol, ticker, expiration, option_type, strike, bid, ask, fetch_timestamp,
       (expiry - trade_date)::INT AS raw_dte,
       concat_ws(', ', if(bid > ask, 'bid_ask_inversion', NULL),
                 if(raw_dte < 0, 'negative_dte', NULL)) AS reasons
FROM $history_backfill
WHERE bid > ask OR expiry < trade_date
