WITH RECURSIVE vectors AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS vector
  FROM embeddings),
usable AS MATERIALIZED (
  SELECT * FROM vectors
  WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0),
links AS MATERIALIZED (
  SELECT a.row_no, b.row_no AS other
  FROM usable a JOIN usable b ON a.label = b.label AND a.row_no <> b.row_no
  WHERE CASE WHEN len(a.vector) = len(b.vector)
             THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END),
reached AS (
  SELECT row_no, vec_id AS reached_id FROM vectors
  UNION
  SELECT other, reached_id FROM reached JOIN links USING (row_no)),
classes AS (SELECT row_no, min(reached_id) AS component_id FROM reached GROUP BY row_no)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.row_no = vectors.row_no) AS n_links,
       component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN classes USING (row_no)
