-- Host of every logged URL by generic URL syntax.
WITH parts AS (
    SELECT string_split_regex(value, '[ \t\n\r\f\v]+') AS f FROM access_log
), fields AS (
    SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           f[2] AS ts, f[3] AS url
    FROM parts
    WHERE starts_with(f[3], 'http')
), auth AS (
    SELECT url,
           CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://')
                THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) END AS a
    FROM fields
), host AS (
    SELECT url, regexp_replace(regexp_replace(a, '^.*@', ''), ':[0-9]+$', '') AS h FROM auth
)
SELECT url, CASE WHEN h <> '' AND regexp_full_match(h, '[A-Za-z0-9.-]+') THEN h END AS host FROM host
