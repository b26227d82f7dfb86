WITH RECURSIVE texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents),
sets AS MATERIALIZED (
  SELECT row_no, doc_id,
         list_distinct([concat_ws(' ', w[1], w[2], w[3])
                        FOR w IN list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]])
           AS shingles
  FROM texts),
members AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
  SELECT a.row_no, b.row_no AS other
  FROM members a JOIN members b USING (shingle)
  GROUP BY a.row_no, b.row_no, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
  SELECT row_no, doc_id AS reached_id FROM sets
  UNION
  SELECT other, reached_id FROM reached JOIN links USING (row_no)),
classes AS (SELECT row_no, min(reached_id) AS component_id FROM reached GROUP BY row_no)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN classes USING (row_no)
