-- Counts of record and visit problems by check.
WITH c AS (
    SELECT uid, gender_age, visits, count(*) AS rows FROM user_visits GROUP BY ALL
), s AS (SELECT uid, count(*) AS k FROM c GROUP BY uid),
v AS (SELECT unnest(visits) AS v FROM user_visits)
SELECT 'repeated_row' AS "check", coalesce(sum(rows - 1), 0)::BIGINT AS n FROM c
UNION ALL SELECT 'null_visits', count(*) FROM user_visits WHERE visits IS NULL
UNION ALL SELECT 'empty_visits', count(*) FROM user_visits WHERE len(visits) = 0
UNION ALL SELECT 'null_label', count(*) FROM user_visits WHERE gender_age IS NULL
UNION ALL SELECT 'split_user', count(*) FROM c JOIN s ON c.uid = s.uid WHERE s.k > 1
UNION ALL SELECT 'null_url', count(*) FROM v WHERE v.url IS NULL
UNION ALL SELECT 'null_timestamp', count(*) FROM v WHERE v.timestamp IS NULL
UNION ALL SELECT 'no_domain', count(*) FROM v WHERE v.url IS NOT NULL AND CASE WHEN regexp_matches(nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '') ELSE coalesce(try(url_decode(nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), ''))), nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '')) END IS NULL
