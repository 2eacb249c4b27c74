-- First non-empty of caption, text and URL.
SELECT id, coalesce(nullif(coalesce(metadata, ''), ''), nullif(coalesce(text, ''), ''),
                    nullif(coalesce(url, ''), ''), '') AS value
FROM clips
