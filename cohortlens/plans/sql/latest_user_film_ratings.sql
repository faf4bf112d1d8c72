-- Current rating per (user, film): latest time, then greatest rating.
WITH v AS (
    SELECT DISTINCT user_id, item_id, rating, unix_epoch_time
    FROM ratings
    WHERE item_id IS NOT NULL AND rating IS NOT NULL AND unix_epoch_time IS NOT NULL
), ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY unix_epoch_time DESC, rating DESC) AS pos,
           count(*) OVER (PARTITION BY user_id, item_id) AS n_versions
    FROM v
)
SELECT user_id, item_id, rating, unix_epoch_time, n_versions::BIGINT AS n_versions
FROM ordered WHERE pos = 1
