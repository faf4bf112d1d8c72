-- Log hits with the decoded domain of the project's grammar.
WITH parts AS (
    SELECT string_split_regex(value, '[ \t\n\r\f\v]+') AS f FROM access_log
), fields AS (
    SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           f[2] AS ts, f[3] AS url
    FROM parts
    WHERE starts_with(f[3], 'http')
), matched AS (
    SELECT id, ts, url,
           nullif(regexp_extract(replace(url, '%2F', '/') || '/',
               '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '') AS raw
    FROM fields
), hits AS (
    SELECT id, ts, url, CASE WHEN regexp_matches(raw, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN raw ELSE coalesce(try(url_decode(raw)), raw) END AS domain FROM matched WHERE raw IS NOT NULL
)
SELECT id, ts, domain FROM hits
