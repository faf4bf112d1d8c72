-- Rows per UTC calendar month and rating value.
SELECT strftime(make_timestamp(unix_epoch_time * 1000000), '%Y-%m') AS month, rating, count(*)::BIGINT AS n
FROM ratings
WHERE rating IS NOT NULL AND unix_epoch_time IS NOT NULL
GROUP BY ALL
