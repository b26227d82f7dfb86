WITH pulls AS (
    SELECT upper(ticker) AS ticker, started_at,
           started_at > lag(started_at) OVER (PARTITION BY upper(ticker) ORDER BY started_at)
                        + INTERVAL 2 HOUR AS after_gap
    FROM $logged_pulls
    WHERE succeeded
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY ticker ORDER BY started_at) AS gaps
    FROM pulls
)
SELECT ticker, min(started_at) AS first_pull_at, max(started_at) AS last_pull_at,
       count(*) AS pull_count
FROM numbered
GROUP BY ticker, gaps
