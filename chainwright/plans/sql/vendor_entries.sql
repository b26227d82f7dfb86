-- Every contract entry in the answers of successful pulls.
WITH responses AS (SELECT DISTINCT ON (response_id) * FROM vendor_chains),
entries AS (
    SELECT fetch_id, expiration, 'call' AS option_type, unnest(calls) AS entry FROM responses
    UNION ALL
    SELECT fetch_id, expiration, 'put', unnest(puts) FROM responses
)
SELECT entries.*, upper(ticker) AS ticker, started_at
FROM entries JOIN $logged_pulls USING (fetch_id)
WHERE succeeded AND entry IS NOT NULL
