-- Rows per first failing check; surplus copies of valid rows are repeats.
WITH tagged AS (
    SELECT r.user_id, r.item_id, r.rating, r.unix_epoch_time,
           CASE WHEN r.item_id IS NULL THEN 'null_item'
                WHEN f.item_id IS NULL THEN 'unknown_item'
                WHEN r.rating IS NULL THEN 'null_rating'
                WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
                WHEN r.unix_epoch_time IS NULL THEN 'null_time'
                ELSE 'valid' END AS reason
    FROM ratings r LEFT JOIN (SELECT DISTINCT item_id FROM films) f ON r.item_id = f.item_id
), numbered AS (
    SELECT reason,
           row_number() OVER (PARTITION BY user_id, item_id, rating, unix_epoch_time, reason) AS copy
    FROM tagged
)
SELECT CASE WHEN reason = 'valid' AND copy > 1 THEN 'repeated_row' ELSE reason END AS reason,
       count(*)::BIGINT AS n
FROM numbered
GROUP BY 1
