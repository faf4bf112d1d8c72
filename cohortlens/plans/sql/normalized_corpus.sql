-- Cleaned text of every non-blank document.
WITH docs AS (SELECT DISTINCT id, lang, "desc" FROM corpus), normalized AS (
    SELECT id, lang, lower(trim(regexp_replace("desc", '[ \t\n\r\f\v]+', ' ', 'g'))) AS text
    FROM docs
    WHERE "desc" IS NOT NULL AND NOT regexp_full_match("desc", '[ \t\n\r\f\v]*')
)
SELECT id, lang, text, length(text)::INTEGER AS n_chars FROM normalized
