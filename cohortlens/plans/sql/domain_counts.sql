-- Visit counts per labelled user and domain.
WITH recs AS (SELECT DISTINCT uid, gender_age, visits FROM user_visits), per_record AS (
    SELECT uid, gender_age,
           list_filter(coalesce(list_transform(visits, lambda v: CASE WHEN regexp_matches(nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '') ELSE coalesce(try(url_decode(nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), ''))), nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '')) END), []), lambda d: d IS NOT NULL) AS ds
    FROM recs
), profiles AS (
    SELECT uid, min(gender_age) AS gender_age, list_sort(flatten(list(ds))) AS domains FROM per_record GROUP BY uid
), lv AS (
    SELECT uid, gender_age, unnest(domains) AS domain FROM profiles WHERE gender_age IS NOT NULL
)
SELECT uid, domain, count(*)::BIGINT AS n FROM lv GROUP BY uid, domain
