-- Daily users and hits, overall and within the cohort.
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
), members AS (
    SELECT DISTINCT TRY_CAST(t AS BIGINT) AS id
    FROM (SELECT regexp_replace(e, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
          FROM (SELECT unnest(autousers) AS e FROM cohort))
    WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT i.event_time::DATE AS event_date, count(DISTINCT i.id)::BIGINT AS users, count(*)::BIGINT AS hits,
       count(DISTINCT m.id)::BIGINT AS cohort_users, count(m.id)::BIGINT AS cohort_hits
FROM ingested i LEFT JOIN members m ON i.id = m.id
GROUP BY 1
