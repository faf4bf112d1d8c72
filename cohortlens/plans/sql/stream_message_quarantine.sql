-- Topic records that do not decode, with the reason.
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
)
SELECT "partition", "offset", reason, txt AS text FROM classified WHERE reason IS NOT NULL
