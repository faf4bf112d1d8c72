-- Observed-value histograms for film 302 and for all films.
WITH per_value AS (
    SELECT rating,
           count(*) AS n_all,
           count(*) FILTER (WHERE item_id = 302) AS n_film
    FROM ratings
    WHERE rating IS NOT NULL
    GROUP BY rating
)
SELECT
    CASE WHEN EXISTS (SELECT 1 FROM films WHERE item_id = 302)
         THEN coalesce(list(n_film ORDER BY rating) FILTER (WHERE n_film > 0), [])
         ELSE [] END::BIGINT[] AS hist_film,
    coalesce(list(n_all ORDER BY rating), [])::BIGINT[] AS hist_all
FROM per_value
