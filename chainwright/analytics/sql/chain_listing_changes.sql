WITH listed AS (SELECT ticker, trade_date, contract_symbol, expiry FROM $closing_quotes),
days AS (
    SELECT ticker, trade_date,
           lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_date
    FROM listed
    GROUP BY ticker, trade_date
    QUALIFY previous_date IS NOT NULL
),
later AS (
    SELECT days.*, contract_symbol, true AS is_listed
    FROM days JOIN listed USING (ticker, trade_date)
),
earlier AS (
    SELECT days.*, contract_symbol, expiry
    FROM days JOIN listed ON listed.ticker = days.ticker AND listed.trade_date = previous_date
)
SELECT ticker, trade_date, previous_date, contract_symbol,
       CASE WHEN is_listed THEN 'added' WHEN expiry < trade_date THEN 'expired'
            ELSE 'dropped' END AS change_kind
FROM later FULL JOIN earlier USING (ticker, trade_date, previous_date, contract_symbol)
WHERE is_listed IS NULL OR expiry IS NULL
