WITH versions AS (
  SELECT DISTINCT user_id, item_id, rating, unix_epoch_time FROM ratings
  WHERE item_id IS NOT NULL AND rating IS NOT NULL AND unix_epoch_time IS NOT NULL
), everything AS (
  SELECT user_id, item_id, rating, unix_epoch_time FROM versions WHERE item_id IN (SELECT item_id FROM films)
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY unix_epoch_time DESC, rating DESC) = 1
), targets AS (
  SELECT user_id, item_id FROM everything WHERE rating IN (4, 5)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY unix_epoch_time DESC, item_id DESC) = 1
    AND count(*) OVER (PARTITION BY user_id) >= 2
), rated AS (
  SELECT user_id, item_id, rating FROM everything e
  WHERE NOT EXISTS (SELECT 1 FROM targets t WHERE t.user_id = e.user_id AND t.item_id = e.item_id)
), likes AS (
  SELECT user_id, item_id FROM rated WHERE rating IN (4, 5)
), fans AS (
  SELECT f.item_id, count(l.user_id) AS n FROM (SELECT DISTINCT item_id FROM films) f LEFT JOIN likes l USING (item_id)
  GROUP BY f.item_id
), shared AS (
  SELECT x.item_id AS item_id, y.item_id AS neighbour, count(*) AS c
  FROM likes x JOIN likes y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL
), nearest AS (
  SELECT s.item_id, s.neighbour, s.c / (sqrt(a.n * b.n) + 10) AS similarity
  FROM shared s JOIN fans a ON a.item_id = s.item_id JOIN fans b ON b.item_id = s.neighbour
  QUALIFY row_number() OVER (PARTITION BY s.item_id ORDER BY round(similarity, 6) DESC, s.neighbour) <= 10
), scores AS (
  SELECT l.user_id, n.neighbour AS item_id, sum(n.similarity) AS score
  FROM likes l JOIN nearest n ON n.item_id = l.item_id
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = l.user_id AND r.item_id = n.neighbour)
  GROUP BY ALL
), lists AS (
  SELECT 'neighbours' AS method, user_id, item_id FROM scores
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) <= 10
  UNION ALL
  SELECT 'popular', t.user_id, f.item_id FROM targets t CROSS JOIN fans f
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = t.user_id AND r.item_id = f.item_id)
  QUALIFY row_number() OVER (PARTITION BY t.user_id ORDER BY f.n DESC, f.item_id) <= 10
), hits AS (
  SELECT method, count(*) AS n FROM lists JOIN targets USING (user_id, item_id) GROUP BY method
), tested AS (
  SELECT count(*) AS n FROM targets
)
SELECT m.method, t.n AS n_users, coalesce(h.n, 0) AS hits, coalesce(h.n, 0) / nullif(t.n, 0) AS hit_rate
FROM (VALUES ('neighbours'), ('popular')) m(method) CROSS JOIN tested t LEFT JOIN hits h USING (method)
