-- Per user: valid ratings, distinct films, mean rating, first and last time.
SELECT user_id,
       count(*)::BIGINT AS n_ratings,
       count(DISTINCT item_id)::BIGINT AS n_films,
       avg(rating)::DOUBLE AS mean_rating,
       min(unix_epoch_time) AS first_time,
       max(unix_epoch_time) AS last_time
FROM ratings
WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY user_id
