-- Ten terms of highest TF-IDF weight per document.
WITH docs AS (SELECT DISTINCT id, lang, "desc" FROM corpus), normalized AS (
    SELECT id, lang, lower(trim(regexp_replace("desc", '[ \t\n\r\f\v]+', ' ', 'g'))) AS text
    FROM docs
    WHERE "desc" IS NOT NULL AND NOT regexp_full_match("desc", '[ \t\n\r\f\v]*')
), ws AS (SELECT id, lang, string_split(text, ' ') AS tokens FROM normalized), tf AS (
    SELECT id, term, count(*) AS tf FROM (SELECT id, unnest(tokens) AS term FROM ws) GROUP BY id, term
), df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM ws),
weights AS (
    SELECT tf.id, tf.term, tf.tf::BIGINT AS tf, ln((n.n + 1.0) / (df.df + 1.0)) AS idf,
           tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
    FROM tf JOIN df ON tf.term = df.term, n
), ranked AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(weight, 9) DESC, term)::INTEGER AS rank,
           term, weight
    FROM weights
)
SELECT * FROM ranked WHERE rank <= 10
