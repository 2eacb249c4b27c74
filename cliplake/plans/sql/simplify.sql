-- Whitespace runs collapsed to one space, then trimmed.
SELECT id, trim(regexp_replace(coalesce(text, ''),
       '[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))
       AS simple_text
FROM clips
