WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
places AS (
  SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
  SELECT row_no, place, word,
         CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
  FROM places
  WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
starts AS (
  SELECT row_no, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (
  SELECT row_no, place, word,
         bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed
  FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
