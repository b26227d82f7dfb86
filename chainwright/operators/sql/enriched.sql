-- The raw quotes of the relation dated, which have a column as_of, with their seven metrics.
WITH cleaned AS (
    SELECT * REPLACE (
        nullif(ticker, '') AS ticker,
        nullif(expiration, '') AS expiration,
        if(isfinite(strike), strike, NULL) AS strike,
        if(isfinite(spot_price), spot_price, NULL) AS spot_price,
        if(isfinite(bid), bid, NULL) AS bid,
        if(isfinite(ask), ask, NULL) AS ask,
        if(isfinite(last_price), last_price, NULL) AS last_price,
        if(isfinite(volume), volume, NULL) AS volume,
        if(isfinite(open_interest), open_interest, NULL) AS open_interest,
        if(isfinite(yf_implied_volatility), yf_implied_volatility, NULL) AS yf_implied_volatility
    ), $parsed_expiry - as_of AS days_left
    FROM dated
),
priced AS MATERIALIZED (
    SELECT *, if(days_left < 0, 0, days_left)::INT AS dte, (bid + ask) / 2 AS price, 0.053e0 AS rate
    FROM cleaned
)
SELECT * EXCLUDE (as_of, days_left, price, rate),
       if(spot_price > 0, round(strike / spot_price, 6), NULL) AS moneyness,
       price AS mid_price,
       if(price > 0, round((ask - bid) / price, 6), NULL) AS bid_ask_spread_pct,
       $solved_volatility AS implied_volatility,
       if(open_interest > 0, volume / open_interest, NULL) AS volume_oi_ratio,
       if(option_type = 'put', 1, 0) AS is_put
FROM priced
