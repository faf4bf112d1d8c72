-- Word tokens: ASCII word runs or Russian-letter runs.
WITH docs AS (SELECT DISTINCT id, lang, "desc" FROM corpus), words AS (
    SELECT id, lang, coalesce(regexp_extract_all(lower("desc"), '[a-z0-9_]+|[а-яё]+'), []) AS tokens FROM docs
)
SELECT id, lang, tokens FROM words
