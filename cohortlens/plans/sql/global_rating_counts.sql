-- Rows per distinct non-null rating value over all films.
SELECT rating, count(*)::BIGINT AS n
FROM ratings
WHERE rating IS NOT NULL
GROUP BY rating
