-- Corpus rows per validation reason; copies after the first are repeats.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id) AS copy FROM corpus
)
SELECT CASE WHEN copy > 1 THEN 'repeated_row'
            WHEN "desc" IS NULL THEN 'null_desc'
            WHEN regexp_full_match("desc", '[ \t\n\r\f\v]*') THEN 'blank_desc'
            WHEN lang IS NULL THEN 'null_lang'
            ELSE 'valid' END AS reason,
       count(*)::BIGINT AS n
FROM numbered GROUP BY 1
