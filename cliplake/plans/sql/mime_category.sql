-- Category of each distinct offered format.
SELECT mime, split_part(mime, '/', 1) AS category, split_part(mime, '/', 1) = 'image' AS is_image
FROM (SELECT DISTINCT mime FROM offer_parts)
