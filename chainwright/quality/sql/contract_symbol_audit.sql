WITH decoded AS (
    SELECT *, regexp_extract(contract_symbol, '\A([A-Z0-9]{1,6})(\d{6})([CP])(\d{8})\z',
                             ['root', 'day', 'side', 'thousandths']) AS said
    FROM $history_backfill
),
findings AS (
    SELECT ticker, contract_symbol,
           CASE WHEN coalesce(contract_symbol, '') = '' THEN 'no_symbol'
                WHEN said.root = '' THEN 'malformed'
                WHEN said.root IS DISTINCT FROM ticker THEN 'other_root'
                WHEN said.day IS DISTINCT FROM strftime(expiry, '%y%m%d') THEN 'other_expiration'
                WHEN if(said.side = 'C', 'call', 'put') IS DISTINCT FROM option_type
                    THEN 'other_type'
                WHEN said.thousandths::DOUBLE IS DISTINCT FROM round(strike * 1000)
                    THEN 'other_strike'
           END AS finding
    FROM decoded
)
SELECT *, count(*) AS row_count FROM findings WHERE finding IS NOT NULL GROUP BY ALL
