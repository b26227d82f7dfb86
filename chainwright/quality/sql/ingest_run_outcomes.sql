SELECT run_id, min(started_at) AS run_started_at, count(*) AS pull_count,
       count(*) FILTER (NOT succeeded) AS failed_count,
       coalesce(string_agg(upper(ticker), ', ' ORDER BY started_at, fetch_id)
                    FILTER (NOT succeeded), '') AS failed_tickers,
       CASE failed_count WHEN pull_count THEN 'ABORTED' WHEN 0 THEN 'COMPLETE'
            ELSE 'PARTIAL' END AS outcome,
       (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6 AS elapsed_seconds
FROM $logged_pulls
GROUP BY run_id
