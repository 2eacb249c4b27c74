-- BM25 of the phrases 'brobouzea' and 'tash*' (prefix), any field.
WITH f AS (
  SELECT id, 'text' AS field, coalesce(text, '') AS s FROM clips
  UNION ALL SELECT id, 'metadata', coalesce(metadata, '') FROM clips
  UNION ALL SELECT id, 'url', coalesce(url, '') FROM clips),
t AS (SELECT id, field, regexp_extract_all(strip_accents(lower(s)), '[\p{L}\p{N}\p{Co}]+') AS toks FROM f),
d AS (SELECT id, sum(len(toks)) AS doc_len FROM t GROUP BY id),
u AS (SELECT id, field, unnest(toks) AS term FROM t),
corpus AS (SELECT CAST(count(*) AS DOUBLE) AS n_docs,
                  (SELECT sum(doc_len) FROM d) / CAST(count(*) AS DOUBLE) AS avg_len FROM clips),
occ AS (
  SELECT id, 0 AS p, count(*) AS f FROM u WHERE term = 'brobouzea' GROUP BY id
  UNION ALL SELECT id, 1 AS p, count(*) AS f FROM u WHERE starts_with(term, 'tash') GROUP BY id),
n AS (SELECT p, count(*) AS n FROM occ GROUP BY p),
parts AS (
  SELECT occ.id,
         greatest_idf.idf * occ.f * 2.2 / (occ.f + 1.2 * (0.25 + 0.75 * d.doc_len / corpus.avg_len)) AS part
  FROM occ JOIN n USING (p) JOIN d USING (id) CROSS JOIN corpus,
       LATERAL (SELECT CASE WHEN ln((corpus.n_docs - n.n + 0.5) / (n.n + 0.5)) <= 0 THEN 1e-6
                            ELSE ln((corpus.n_docs - n.n + 0.5) / (n.n + 0.5)) END AS idf) AS greatest_idf)
SELECT id, sum(part) AS score FROM parts GROUP BY id
