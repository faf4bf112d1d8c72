-- The 100 best films by mean rating among those with at least 50 valid ratings.
WITH r AS (
    SELECT item_id, count(*) AS n, avg(rating) AS m
    FROM ratings
    WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY item_id
), ranked AS (
    SELECT row_number() OVER (ORDER BY round(r.m, 9) DESC, f.item_id)::INT AS rank,
           f.item_id, f.item_title, r.n::BIGINT AS n_ratings, r.m::DOUBLE AS mean_rating
    FROM films f JOIN r ON f.item_id = r.item_id
    WHERE r.n >= 50
)
SELECT * FROM ranked WHERE rank <= 100
