WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
  FROM documents),
places AS (
  SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
  FROM places),
judged AS (
  SELECT line_key, line_key <> '' AND count(DISTINCT row_no) >= 10 AS dropped
  FROM keyed GROUP BY line_key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
         AS kept_sha256
FROM keyed JOIN judged USING (line_key)
GROUP BY row_no, doc_id
