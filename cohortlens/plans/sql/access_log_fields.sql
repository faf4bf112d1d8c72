-- Parsed log lines that carry an http URL.
WITH parts AS (
    SELECT string_split_regex(value, '[ \t\n\r\f\v]+') AS f FROM access_log
), fields AS (
    SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           f[2] AS ts, f[3] AS url
    FROM parts
    WHERE starts_with(f[3], 'http')
)
SELECT id, ts, url FROM fields
