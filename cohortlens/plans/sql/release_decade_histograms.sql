-- Five-bin rating histograms by release decade (null decade when unknown).
WITH f AS (
    SELECT DISTINCT item_id,
           CASE WHEN regexp_full_match(release_date,
                     '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
                THEN (CAST(right(release_date, 4) AS INTEGER) // 10 * 10)::INTEGER END AS decade
    FROM films
)
SELECT f.decade,
       [count(*) FILTER (WHERE rating = 1), count(*) FILTER (WHERE rating = 2),
        count(*) FILTER (WHERE rating = 3), count(*) FILTER (WHERE rating = 4),
        count(*) FILTER (WHERE rating = 5)]::BIGINT[] AS hist,
       count(DISTINCT r.item_id)::BIGINT AS n_films
FROM ratings r JOIN f ON r.item_id = f.item_id
WHERE r.rating BETWEEN 1 AND 5
GROUP BY f.decade
