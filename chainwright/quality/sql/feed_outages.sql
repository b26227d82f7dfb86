WITH pulls AS (
    SELECT * REPLACE (upper(ticker) AS ticker),
           count(*) FILTER (succeeded) OVER (
               PARTITION BY upper(ticker) ORDER BY started_at DESC, fetch_id DESC) AS successes_left
    FROM $logged_pulls
)
SELECT ticker, first(fetch_id ORDER BY started_at, fetch_id) AS first_fetch_id,
       min(started_at) AS outage_start,
       count(*) FILTER (NOT succeeded) AS failed_pulls,
       min(started_at) FILTER (succeeded) AS recovered_at,
       first(error_message ORDER BY started_at, fetch_id)
           FILTER (NOT succeeded AND error_message IS NOT NULL) AS first_error
FROM pulls
GROUP BY ticker, successes_left
HAVING failed_pulls > 0
