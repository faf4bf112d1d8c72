-- Neighbour id lists per requested document, in rank order.
WITH docs AS (SELECT DISTINCT id, lang, "desc" FROM corpus WHERE lang IS NOT NULL),
cands AS (SELECT id, lang FROM docs), toks AS (
    SELECT id, lang, unnest(coalesce(regexp_extract_all(lower("desc"), '[a-z0-9_]+|[а-яё]+'), [])) AS term FROM docs
), tf AS (SELECT lang, id, term, count(*) AS tf FROM toks GROUP BY lang, id, term),
nl AS (SELECT lang, count(*) AS n FROM docs GROUP BY lang),
df AS (SELECT lang, term, count(*) AS df FROM tf GROUP BY lang, term),
weights AS (
    SELECT tf.id, tf.term, tf.tf * ln((nl.n + 1.0) / (df.df + 1.0)) AS weight
    FROM tf JOIN df ON tf.lang = df.lang AND tf.term = df.term JOIN nl ON tf.lang = nl.lang
), queries AS (SELECT DISTINCT doc_id AS query_id FROM doc_requests WHERE doc_id IS NOT NULL), norms AS (SELECT id, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY id),
pairs AS (
    SELECT q.query_id, d.id, d.lang
    FROM queries q JOIN cands qd ON qd.id = q.query_id AND qd.lang IS NOT NULL
    JOIN cands d ON d.lang = qd.lang AND d.id <> qd.id
), dots AS (
    SELECT a.id AS query_id, b.id, sum(a.weight * b.weight) AS dot
    FROM weights a JOIN weights b ON a.term = b.term AND a.id <> b.id
    WHERE a.id IN (SELECT query_id FROM queries)
    GROUP BY a.id, b.id
), scored AS (
    SELECT p.query_id, p.id, p.lang,
           CASE WHEN coalesce(n1.norm, 0) = 0 OR coalesce(n2.norm, 0) = 0 THEN 0.0
                ELSE least(coalesce(dots.dot, 0) / (n1.norm * n2.norm), 1.0) END AS cosine
    FROM pairs p
    LEFT JOIN norms n1 ON n1.id = p.query_id
    LEFT JOIN norms n2 ON n2.id = p.id
    LEFT JOIN dots ON dots.query_id = p.query_id AND dots.id = p.id
), ranked AS (
    SELECT query_id, id, lang, cosine,
           row_number() OVER (PARTITION BY query_id ORDER BY round(cosine, 6) DESC, id)::INTEGER AS rank
    FROM scored
)
SELECT query_id, list(id ORDER BY rank) AS ids FROM ranked WHERE rank BETWEEN 1 AND 10 GROUP BY query_id
