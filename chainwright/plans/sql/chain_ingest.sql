WITH ticks AS $priced_ticks
SELECT nullif(entry.contractsymbol, '') AS contract_symbol,
       nullif(ticker, '') AS ticker,
       nullif(expiration, '') AS expiration,
       option_type,
       if(isfinite(entry.strike), entry.strike, NULL) AS strike,
       (SELECT last(price ORDER BY tick_time, tick_id) FROM ticks
        WHERE ticks.ticker = e.ticker AND tick_time <= e.started_at) AS spot_price,
       if(isfinite(entry.bid), entry.bid, NULL) AS bid,
       if(isfinite(entry.ask), entry.ask, NULL) AS ask,
       if(isfinite(entry.lastprice), entry.lastprice, NULL) AS last_price,
       if(isfinite(entry.volume), entry.volume, NULL) AS volume,
       entry.openinterest::DOUBLE AS open_interest,
       if(isfinite(entry.impliedvolatility), entry.impliedvolatility, NULL)
           AS yf_implied_volatility,
       strftime(started_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS fetch_timestamp
FROM $vendor_entries e
WHERE ($parsed_expiry < started_at::DATE) IS NOT TRUE
