WITH priced AS (
    SELECT *, list_transform(
        [if(yf_implied_volatility > 0.001, yf_implied_volatility, NULL), implied_volatility],
        lambda vol: round($model_price, 6)) AS prices
    FROM (SELECT *, 0.053e0 AS rate FROM $history_backfill)
    WHERE option_type IS NOT NULL AND dte > 0 AND spot_price > 0 AND strike > 0
)
SELECT contract_symbol, fetch_timestamp, mid_price, prices[1] AS vendor_price,
       prices[2] AS own_price,
       if(mid_price IS NULL, NULL, prices[1] BETWEEN bid AND ask) AS vendor_inside
FROM priced
