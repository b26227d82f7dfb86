SELECT ticker, fetch_timestamp, count(*) AS row_count,
       concat_ws(', ',
           if(bool_or(bid > ask), 'bid_ask_inversion', NULL),
           if(5 * (count(*) - count(implied_volatility)) > count(*), 'iv_null_rate', NULL),
           if(bool_or(dte < 0), 'negative_dte', NULL)) AS failed_checks,
       if(failed_checks = '', row_count, 0) AS published_rows,
       row_count - published_rows AS held_rows
FROM $history_backfill
GROUP BY ticker, fetch_timestamp
