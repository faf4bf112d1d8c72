-- Final running visit and visitor counts per domain.
WITH positions AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM visit_messages),
texts AS (
    SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM positions
), classified AS (
    SELECT *,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN coalesce(try(json_valid(txt)), false) AND try(json_type(txt, '$.uid')) = 'VARCHAR' THEN NULL
                WHEN txt IS NULL OR NOT coalesce(try(json_valid(txt)), false)
                     OR try(json_type(txt)) <> 'OBJECT' THEN 'bad_json'
                ELSE 'no_uid' END AS reason
    FROM texts
), messages AS (
    SELECT "partition", "offset", json_extract_string(txt, '$.uid') AS uid,
           coalesce(CASE WHEN try(json_type(txt, '$.visits')) = 'ARRAY'
                         THEN try(from_json(json_extract(txt, '$.visits'), '[{"url":"VARCHAR","timestamp":"BIGINT"}]')) END,
                    []) AS visits,
           "timestamp" AS sent_at
    FROM classified WHERE reason IS NULL
), with_domains AS (
    SELECT uid, list_filter(list_transform(visits, lambda v: CASE WHEN regexp_matches(nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '') ELSE coalesce(try(url_decode(nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), ''))), nullif(regexp_extract(replace(v.url, '%2F', '/') || '/', '^https?(?::|%3A)//(?:www\.)?([A-Za-z0-9%а-яА-Я-]+(?:\.[A-Za-z0-9%а-яА-Я-]+)+)\.?/', 1), '')) END), lambda d: d IS NOT NULL) AS ds FROM messages
), visits AS (SELECT uid, unnest(ds) AS domain FROM with_domains)
SELECT domain, count(*)::BIGINT AS visits, count(DISTINCT uid)::BIGINT AS users FROM visits GROUP BY domain
