-- The five results for each row of the relation scopes, over its quotes in the relation scoped.
WITH flags AS (SELECT scope, $flagged_checks AS flagged FROM scoped),
counts AS (
    SELECT scope,
           count(flagged) AS total_count,
           unnest([1, 2, 3, 4, 5]) AS check_no,
           unnest(['null_zero_bid', 'bid_ask_inversion', 'iv_null_rate', 'volume_oi_outlier',
                   'negative_dte']) AS check_name,
           unnest(['WARN', 'ERROR', 'ERROR', 'WARN', 'ERROR']) AS severity,
           unnest([count(*) FILTER (flagged.null_zero_bid),
                   count(*) FILTER (flagged.bid_ask_inversion),
                   count(*) FILTER (flagged.iv_null_rate),
                   count(*) FILTER (flagged.volume_oi_outlier),
                   count(*) FILTER (flagged.negative_dte)]) AS failed_count
    FROM scopes LEFT JOIN flags USING (scope)
    GROUP BY scope
)
SELECT *,
       if(total_count = 0, 0, failed_count / total_count) AS failure_rate,
       CASE check_name WHEN 'iv_null_rate' THEN 5 * failed_count <= total_count
                       WHEN 'volume_oi_outlier' THEN true ELSE failed_count = 0 END AS passed
FROM counts
