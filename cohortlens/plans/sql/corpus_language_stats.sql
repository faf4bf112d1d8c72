-- Per language: documents, blank documents and whitespace-token volume.
WITH docs AS (SELECT DISTINCT id, lang, "desc" FROM corpus), stats AS (
    SELECT lang, count(*) AS n_docs,
           count(*) FILTER (WHERE "desc" IS NULL OR regexp_full_match("desc", '[ \t\n\r\f\v]*')) AS n_blank,
           coalesce(sum(CASE WHEN "desc" IS NULL OR regexp_full_match("desc", '[ \t\n\r\f\v]*') THEN 0
                    ELSE len(string_split(lower(trim(regexp_replace("desc", '[ \t\n\r\f\v]+', ' ', 'g'))), ' '))
                    END), 0) AS n_tokens
    FROM docs GROUP BY lang
)
SELECT lang, n_docs::BIGINT AS n_docs, n_blank::BIGINT AS n_blank, n_tokens::BIGINT AS n_tokens,
       CASE WHEN n_docs > n_blank THEN n_tokens / (n_docs - n_blank) END::DOUBLE AS mean_tokens
FROM stats
