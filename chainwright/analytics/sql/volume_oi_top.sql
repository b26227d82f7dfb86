SELECT ticker, trade_date,
       (row_number() OVER (
           PARTITION BY ticker, trade_date ORDER BY volume_oi_ratio DESC, contract_symbol
       ))::INT AS place,
       contract_symbol, volume, open_interest, volume_oi_ratio
FROM $closing_quotes
WHERE open_interest > 0 AND volume > 10 * open_interest
QUALIFY place <= 3
