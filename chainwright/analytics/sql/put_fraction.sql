WITH quotes AS (
    SELECT ticker, fetch_timestamp, if(option_type = 'put', 1, 0) AS put,
           if(isfinite(volume), volume, 0) AS traded,
           if(isfinite(open_interest), open_interest, 0) AS held
    FROM option_quotes
)
SELECT ticker, fetch_timestamp, count(*) AS row_count, avg(put) AS put_contract_fraction,
       sum(traded) AS total_volume,
       if(sum(traded) > 0, sum(put * traded) / sum(traded), NULL) AS put_volume_fraction,
       if(sum(held) > 0, sum(put * held) / sum(held), NULL) AS put_oi_fraction
FROM quotes
GROUP BY ALL
