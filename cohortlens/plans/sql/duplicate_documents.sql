-- Groups of documents with identical cleaned text.
WITH docs AS (SELECT DISTINCT id, lang, "desc" FROM corpus), normalized AS (
    SELECT id, lang, lower(trim(regexp_replace("desc", '[ \t\n\r\f\v]+', ' ', 'g'))) AS text
    FROM docs
    WHERE "desc" IS NOT NULL AND NOT regexp_full_match("desc", '[ \t\n\r\f\v]*')
), groups AS (
    SELECT list(id ORDER BY id) AS ids, list(DISTINCT lang ORDER BY lang) FILTER (WHERE lang IS NOT NULL) AS langs
    FROM normalized GROUP BY text HAVING count(*) > 1
)
SELECT ids[1] AS first_id, ids, len(ids)::BIGINT AS n, coalesce(langs, []) AS langs FROM groups
