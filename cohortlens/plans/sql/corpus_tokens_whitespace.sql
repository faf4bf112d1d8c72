-- Whitespace tokens of the cleaned text.
WITH docs AS (SELECT DISTINCT id, lang, "desc" FROM corpus), normalized AS (
    SELECT id, lang, lower(trim(regexp_replace("desc", '[ \t\n\r\f\v]+', ' ', 'g'))) AS text
    FROM docs
    WHERE "desc" IS NOT NULL AND NOT regexp_full_match("desc", '[ \t\n\r\f\v]*')
), ws AS (SELECT id, lang, string_split(text, ' ') AS tokens FROM normalized)
SELECT id, lang, tokens FROM ws
