-- Per user: visits with a URL, distinct domains, first and last visit.
WITH recs AS (SELECT DISTINCT uid, gender_age, visits FROM user_visits), per_record AS (
    SELECT uid, gender_age,
           len(list_filter(coalesce(visits, []), lambda v: v.url IS NOT NULL)) AS n,
           list_filter(coalesce(list_transform(visits, lambda v: CASE WHEN regexp_matches(nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '') ELSE coalesce(try(url_decode(nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), ''))), nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '')) END), []), lambda d: d IS NOT NULL) AS ds,
           list_min(list_transform(visits, lambda v: v.timestamp)) AS t0,
           list_max(list_transform(visits, lambda v: v.timestamp)) AS t1
    FROM recs
)
SELECT uid, min(gender_age) AS gender_age, sum(n)::BIGINT AS n_visits,
       len(list_distinct(flatten(list(ds))))::BIGINT AS n_domains,
       make_timestamp(min(t0) * 1000) AS first_visit, make_timestamp(max(t1) * 1000) AS last_visit
FROM per_record GROUP BY uid
