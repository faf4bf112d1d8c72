-- Every parsed hit flagged with cohort membership.
WITH parts AS (
    SELECT string_split_regex(value, '[ \t\n\r\f\v]+') AS f FROM access_log
), fields AS (
    SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           f[2] AS ts, f[3] AS url
    FROM parts
    WHERE starts_with(f[3], 'http')
), members AS (
    SELECT DISTINCT TRY_CAST(t AS BIGINT) AS id
    FROM (SELECT regexp_replace(e, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
          FROM (SELECT unnest(autousers) AS e FROM cohort))
    WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT f.id, f.ts, f.url, CASE WHEN m.id IS NULL THEN 0 ELSE 1 END::INTEGER AS autouser
FROM fields f LEFT JOIN members m ON f.id = m.id
