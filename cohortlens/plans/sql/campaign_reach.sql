-- Users of the most relevant domains, and the different users of each one and those ranked before it.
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
), members AS (
    SELECT DISTINCT TRY_CAST(t AS BIGINT) AS id
    FROM (SELECT regexp_replace(e, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
          FROM (SELECT unnest(autousers) AS e FROM cohort))
    WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
), per_domain AS (
    SELECT h.domain, count(*) AS n, count(m.id) AS a
    FROM hits h LEFT JOIN members m ON h.id = m.id
    GROUP BY h.domain
), total AS (SELECT sum(a) AS t FROM per_domain), scored AS (
    SELECT domain,
           CASE WHEN a > 0 AND t > 0 THEN (a::DOUBLE * a::DOUBLE) / (n::DOUBLE * t::DOUBLE) ELSE 0.0 END AS metric
    FROM per_domain, total
), ranked AS (
    SELECT row_number() OVER (ORDER BY metric DESC, domain)::INTEGER AS rank, domain, metric FROM scored
)
, visits AS (
    SELECT DISTINCT r.rank, h.id FROM hits h JOIN ranked r ON h.domain = r.domain WHERE r.rank <= 200 AND h.id IS NOT NULL
)
SELECT r.rank, r.domain, (SELECT count(*) FROM visits v WHERE v.rank = r.rank)::BIGINT AS users,
       (SELECT count(DISTINCT v.id) FROM visits v WHERE v.rank <= r.rank)::BIGINT AS reach,
       (SELECT count(DISTINCT v.id) FROM visits v JOIN members m ON v.id = m.id WHERE v.rank <= r.rank)::BIGINT AS cohort_reach
FROM ranked r WHERE r.rank <= 200
