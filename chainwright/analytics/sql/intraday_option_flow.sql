WITH flow AS (
    SELECT *,
           greatest(0, volume - coalesce(max(volume) OVER (
               PARTITION BY contract_symbol, trade_date ORDER BY fetched_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS traded,
           if(mid_price > 0, traded * 100 * mid_price, 0) AS premium
    FROM $standard_quotes
    WHERE volume >= 0
)
SELECT ticker, date_trunc('hour', fetched_at) AS hour_start,
       sum(traded * (1 - is_put)) AS call_volume, sum(traded * is_put) AS put_volume,
       sum(premium * (1 - is_put)) AS call_premium, sum(premium * is_put) AS put_premium
FROM flow
GROUP BY ALL
