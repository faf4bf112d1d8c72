-- Five-bin rating histogram for every film.
WITH r AS (
    SELECT item_id,
           count(*) FILTER (WHERE rating = 1) AS b1,
           count(*) FILTER (WHERE rating = 2) AS b2,
           count(*) FILTER (WHERE rating = 3) AS b3,
           count(*) FILTER (WHERE rating = 4) AS b4,
           count(*) FILTER (WHERE rating = 5) AS b5
    FROM ratings
    WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY item_id
)
SELECT f.item_id, f.item_title,
       [coalesce(b1, 0), coalesce(b2, 0), coalesce(b3, 0), coalesce(b4, 0), coalesce(b5, 0)]::BIGINT[] AS hist,
       (coalesce(b1, 0) + coalesce(b2, 0) + coalesce(b3, 0) + coalesce(b4, 0) + coalesce(b5, 0))::BIGINT AS n_ratings
FROM films f LEFT JOIN r ON f.item_id = r.item_id
