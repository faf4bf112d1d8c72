-- Sessions of each user, ended by more than 30 minutes without a hit.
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
), ingested AS (
    SELECT id, make_timestamp((ts::DECIMAL(38, 6) * 1000000)::BIGINT) AS event_time, url, domain
    FROM hits
    WHERE id IS NOT NULL AND regexp_full_match(ts, '[0-9]+(\.[0-9]+)?')
), gaps AS (
    SELECT *, event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE AS gap FROM ingested
    WINDOW w AS (PARTITION BY id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY id ORDER BY event_time) AS session FROM gaps
)
SELECT id, min(event_time) AS session_start, max(event_time) AS session_end, count(*)::BIGINT AS hits,
       count(DISTINCT domain)::BIGINT AS domains
FROM numbered GROUP BY id, session
