WITH held AS (FROM $closing_quotes WHERE open_interest > 0)
SELECT q.contract_symbol, q.trade_date, q.ticker, q.volume, q.open_interest,
       later.trade_date AS next_date, later.open_interest AS next_open_interest,
       CASE WHEN next_date IS NULL THEN 'unknown'
            WHEN later.open_interest = q.open_interest THEN 'stale'
            WHEN later.open_interest - q.open_interest >= q.volume / 2 THEN 'opened'
            ELSE 'not_opened' END AS verdict
FROM held q
ASOF LEFT JOIN held later
    ON q.contract_symbol = later.contract_symbol AND q.trade_date < later.trade_date
WHERE q.volume > 10 * q.open_interest
