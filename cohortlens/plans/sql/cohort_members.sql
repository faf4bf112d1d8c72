-- Distinct cohort ids parsed from the JSON arrays.
WITH members AS (
    SELECT DISTINCT TRY_CAST(t AS BIGINT) AS id
    FROM (SELECT regexp_replace(e, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
          FROM (SELECT unnest(autousers) AS e FROM cohort))
    WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT id FROM members
