-- Ranked answer to 'sujokegi tr': arms any field, first word in metadata,
-- first word in url; 'tr' is a prefix; best 40, ties by id.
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
  SELECT id, 'a0' AS k, count(*) AS f FROM u WHERE term = 'sujokegi' GROUP BY id
  UNION ALL SELECT id, 'm', count(*) FROM u WHERE term = 'sujokegi' AND field = 'metadata' GROUP BY id
  UNION ALL SELECT id, 'u', count(*) FROM u WHERE term = 'sujokegi' AND field = 'url' GROUP BY id
  UNION ALL SELECT id, 'a1', count(*) FROM u WHERE starts_with(term, 'tr') GROUP BY id),
n AS (SELECT k, count(*) AS n FROM occ GROUP BY k),
parts AS (
  SELECT occ.id, occ.k,
         w.idf * occ.f * 2.2 / (occ.f + 1.2 * (0.25 + 0.75 * d.doc_len / corpus.avg_len)) AS part
  FROM occ JOIN n USING (k) JOIN d USING (id) CROSS JOIN corpus,
       LATERAL (SELECT CASE WHEN ln((corpus.n_docs - n.n + 0.5) / (n.n + 0.5)) <= 0 THEN 1e-6
                            ELSE ln((corpus.n_docs - n.n + 0.5) / (n.n + 0.5)) END AS idf) AS w),
per_id AS (
  SELECT id,
         max(CASE WHEN k = 'a0' THEN part END) AS a0, max(CASE WHEN k = 'a1' THEN part END) AS a1,
         max(CASE WHEN k = 'm' THEN part END) AS m, max(CASE WHEN k = 'u' THEN part END) AS u
  FROM parts GROUP BY id),
scores AS (
  SELECT id, a0 + a1 + coalesce(m + a1, 0) + coalesce(u + a1, 0) AS score
  FROM per_id WHERE a0 IS NOT NULL AND a1 IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY round(score, 12) DESC, id) AS INTEGER) AS rank, id, score,
       'ranked' AS match_mode
FROM scores ORDER BY round(score, 12) DESC, id LIMIT 40
