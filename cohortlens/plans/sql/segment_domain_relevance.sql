-- Per label, the twenty domains of highest relevance a^2 / (n * T_L).
WITH recs AS (SELECT DISTINCT uid, gender_age, visits FROM user_visits), per_record AS (
    SELECT uid, gender_age,
           list_filter(coalesce(list_transform(visits, lambda v: CASE WHEN regexp_matches(nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '') ELSE coalesce(try(url_decode(nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), ''))), nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '')) END), []), lambda d: d IS NOT NULL) AS ds
    FROM recs
), profiles AS (
    SELECT uid, min(gender_age) AS gender_age, list_sort(flatten(list(ds))) AS domains FROM per_record GROUP BY uid
), lv AS (
    SELECT uid, gender_age, unnest(domains) AS domain FROM profiles WHERE gender_age IS NOT NULL
), per_label AS (
    SELECT gender_age, domain, count(*) AS a FROM lv GROUP BY gender_age, domain
), per_domain AS (SELECT domain, sum(a) AS n FROM per_label GROUP BY domain),
totals AS (SELECT gender_age, sum(a) AS t FROM per_label GROUP BY gender_age),
scored AS (
    SELECT p.gender_age, p.domain,
           CASE WHEN p.a > 0 AND t.t > 0 THEN (p.a::DOUBLE * p.a::DOUBLE) / (d.n::DOUBLE * t.t::DOUBLE) ELSE 0.0 END AS metric
    FROM per_label p JOIN per_domain d ON p.domain = d.domain JOIN totals t ON p.gender_age = t.gender_age
), ranked AS (
    SELECT gender_age, row_number() OVER (PARTITION BY gender_age ORDER BY metric DESC, domain)::INTEGER AS rank,
           domain, metric
    FROM scored
)
SELECT * FROM ranked WHERE rank <= 20
