-- Document frequency and occurrences of each word term per language.
WITH docs AS (SELECT DISTINCT id, lang, "desc" FROM corpus), words AS (
    SELECT id, lang, coalesce(regexp_extract_all(lower("desc"), '[a-z0-9_]+|[а-яё]+'), []) AS tokens FROM docs
), occ AS (
    SELECT lang, id, unnest(tokens) AS term FROM words WHERE lang IS NOT NULL
)
SELECT lang, term, count(DISTINCT id)::BIGINT AS df, count(*)::BIGINT AS n FROM occ GROUP BY lang, term
