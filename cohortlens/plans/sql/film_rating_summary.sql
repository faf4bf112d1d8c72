-- Per film: valid ratings, distinct raters and mean rating.
WITH r AS (
    SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS u, avg(rating) AS m
    FROM ratings
    WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY item_id
)
SELECT f.item_id, f.item_title, f.release_date,
       coalesce(r.n, 0)::BIGINT AS n_ratings,
       coalesce(r.u, 0)::BIGINT AS n_users,
       r.m::DOUBLE AS mean_rating
FROM films f LEFT JOIN r ON f.item_id = r.item_id
