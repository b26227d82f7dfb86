WITH runs AS (
    SELECT ticker, started_at AS fetched_at, min(run_id) AS scope FROM $logged_pulls GROUP BY ALL
),
scoped AS (FROM $history_backfill JOIN runs USING (ticker, fetched_at)),
scopes AS (SELECT DISTINCT scope FROM scoped)
SELECT scope AS run_id, check_name, severity, failed_count, total_count, failure_rate, passed,
       if(bool_and(passed OR severity = 'WARN') OVER (PARTITION BY scope), 'SUCCESS', 'DEGRADED')
           AS run_status
FROM $check_results
