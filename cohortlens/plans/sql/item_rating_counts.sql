-- Rows per rating value for film 302, provided the film exists.
SELECT rating, count(*)::BIGINT AS n
FROM ratings
WHERE item_id = 302 AND rating IS NOT NULL
  AND EXISTS (SELECT 1 FROM films WHERE item_id = 302)
GROUP BY rating
