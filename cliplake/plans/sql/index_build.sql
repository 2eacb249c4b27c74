-- Positional postings of the history: folded tokens per field.
WITH f AS (
  SELECT id, 'text' AS field, coalesce(text, '') AS s FROM clips
  UNION ALL SELECT id, 'metadata', coalesce(metadata, '') FROM clips
  UNION ALL SELECT id, 'url', coalesce(url, '') FROM clips),
t AS (SELECT id, field, regexp_extract_all(strip_accents(lower(s)), '[\p{L}\p{N}\p{Co}]+') AS toks FROM f),
d AS (SELECT id, sum(len(toks)) AS doc_len FROM t GROUP BY id),
u AS (SELECT id, field, unnest(toks) AS term, unnest(range(len(toks))) AS pos FROM t)
SELECT term, id, field, CAST(count(*) AS INTEGER) AS tf, list(CAST(pos AS INTEGER) ORDER BY pos) AS positions,
       CAST(d.doc_len AS INTEGER) AS doc_len
FROM u JOIN d USING (id) GROUP BY term, id, field, d.doc_len
