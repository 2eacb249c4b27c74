-- Corpus statistics of the history.
WITH f AS (
  SELECT id, coalesce(text, '') AS s FROM clips
  UNION ALL SELECT id, coalesce(metadata, '') FROM clips
  UNION ALL SELECT id, coalesce(url, '') FROM clips)
SELECT (SELECT count(*) FROM clips) AS n_docs,
       CAST(sum(len(regexp_extract_all(strip_accents(lower(s)), '[\p{L}\p{N}\p{Co}]+'))) AS BIGINT) AS n_tokens,
       (SELECT max(id) FROM clips) AS max_id
FROM f
