WITH versions AS (
  SELECT DISTINCT user_id, item_id, rating, unix_epoch_time FROM ratings
  WHERE item_id IS NOT NULL AND rating IS NOT NULL AND unix_epoch_time IS NOT NULL
), rated AS (
  SELECT user_id, item_id, rating FROM versions WHERE item_id IN (SELECT item_id FROM films)
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY unix_epoch_time DESC, rating DESC) = 1
), likes AS (
  SELECT user_id, item_id FROM rated WHERE rating IN (4, 5)
), fans AS (
  SELECT item_id, count(*) AS n FROM likes GROUP BY item_id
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS rank FROM scores
)
SELECT user_id, rank, item_id, item_title, score FROM ranked JOIN films USING (item_id) WHERE rank <= 10
