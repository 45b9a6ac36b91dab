"""DuckDB SQL equivalents of the sentiment queries."""

from emberkit.plans.text_sql import words
from emberkit.plans.word_vectors_sql import KNOWN_WORDS

_TOKENS = f"""
SELECT post_id, split, label, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS word
FROM (
    SELECT DISTINCT post_id, split, label,
           [lower(w) FOR w IN {words("body")} IF length(w) >= 3] AS tokens
    FROM posts
)
"""

_IS_STOP_WORD = "word IN (SELECT line FROM word_lists WHERE list_name = 'stop')"

_TRAIN_WORDS = f"""
SELECT DISTINCT post_id, label, word FROM ({_TOKENS})
WHERE split = 'train' AND label IN ('pos', 'neg')
"""

POST_TOKENS = f"""
SELECT post_id, count(*) AS token_count,
       coalesce(list(word ORDER BY position) FILTER (NOT stop), []) AS kept
FROM (SELECT *, {_IS_STOP_WORD} AS stop FROM ({_TOKENS})) GROUP BY post_id
"""

FEATURE_WORDS = f"""
WITH train AS ({_TRAIN_WORDS})
SELECT word, count(*) FILTER (label = 'pos') AS pos_docs,
       count(*) FILTER (label = 'neg') AS neg_docs
FROM train WHERE NOT {_IS_STOP_WORD} GROUP BY word
HAVING (pos_docs >= 2 * neg_docs OR neg_docs >= 2 * pos_docs)
   AND (100 * pos_docs >= (SELECT count(DISTINCT post_id) FROM train WHERE label = 'pos')
     OR 100 * neg_docs >= (SELECT count(DISTINCT post_id) FROM train WHERE label = 'neg'))
"""

BINARY_FEATURES = f"""
WITH features AS (
    SELECT word, (row_number() OVER (ORDER BY word) - 1)::INT AS i FROM ({FEATURE_WORDS})
)
SELECT post_id, split, label, (SELECT count(*) FROM features)::INT AS width,
       list_sort(list_distinct(list(i))) AS indices
FROM ({_TOKENS}) LEFT JOIN features USING (word)
WHERE split IN ('train', 'test') AND label IN ('pos', 'neg') GROUP BY post_id, split, label
"""

BAYES_SCORES = f"""
WITH sizes AS (
    SELECT count(DISTINCT post_id) FILTER (label = 'pos') AS n_pos,
           count(DISTINCT post_id) FILTER (label = 'neg') AS n_neg
    FROM ({_TRAIN_WORDS}) HAVING n_pos > 0 AND n_neg > 0
),
chances AS (
    SELECT word, (pos_docs + 1) / (SELECT n_pos + 2 FROM sizes) AS p,
           (neg_docs + 1) / (SELECT n_neg + 2 FROM sizes) AS q
    FROM ({FEATURE_WORDS})
),
scores AS (
    SELECT post_id, split, label,
           (SELECT ln(n_pos / (n_pos + n_neg)) FROM sizes) + coalesce(sum(ln(p / (1 - p))), 0)
               + (SELECT coalesce(sum(ln(1 - p)), 0) FROM chances) AS pos_score,
           (SELECT ln(n_neg / (n_pos + n_neg)) FROM sizes) + coalesce(sum(ln(q / (1 - q))), 0)
               + (SELECT coalesce(sum(ln(1 - q)), 0) FROM chances) AS neg_score
    FROM (SELECT DISTINCT post_id, split, label, word FROM ({_TOKENS}))
    LEFT JOIN chances USING (word)
    GROUP BY post_id, split, label
)
SELECT *, if(pos_score - neg_score > 1e-9, 'pos', 'neg') AS predicted
FROM scores WHERE pos_score IS NOT NULL
"""

BERNOULLI_PREDICTIONS = f"""
SELECT * EXCLUDE (split) FROM ({BAYES_SCORES}) WHERE split = 'test' AND label IN ('pos', 'neg')
"""

_MEAN_ENTRIES = f"""
SELECT post_id, split, label, i, count(v) AS known_tokens, coalesce(avg(v[i]), 0) AS x
FROM (SELECT *, unnest(range(1, 33)) AS i FROM ({_TOKENS}) LEFT JOIN ({KNOWN_WORDS}) USING (word))
GROUP BY post_id, split, label, i
"""

MEAN_VECTORS = f"""
SELECT post_id, known_tokens, list(x ORDER BY i) AS vec FROM ({_MEAN_ENTRIES}) GROUP BY ALL
"""

GAUSSIAN_PREDICTIONS = f"""
WITH entries AS MATERIALIZED (SELECT * FROM ({_MEAN_ENTRIES}) WHERE label IN ('pos', 'neg')),
train AS (SELECT * FROM entries WHERE split = 'train'),
spread AS (SELECT nullif(max(v), 0) AS widest FROM (SELECT var_pop(x) AS v FROM train GROUP BY i)),
model AS (
    SELECT label AS class, i, avg(x) AS mean, var_pop(x) + 1e-9 * (SELECT widest FROM spread) AS v,
           count(*) / (SELECT count(DISTINCT post_id) FROM train) AS prior
    FROM train GROUP BY label, i
),
classes AS (
    SELECT post_id, label, class,
           ln(prior) - sum(ln(2 * pi() * v) + (x - mean) ** 2 / v) / 2 AS score
    FROM entries JOIN model USING (i) WHERE split = 'test' GROUP BY post_id, label, class, prior
)
SELECT post_id, label, max(score) FILTER (class = 'pos') AS pos_score,
       max(score) FILTER (class = 'neg') AS neg_score,
       if(pos_score > neg_score, 'pos', 'neg') AS predicted
FROM classes GROUP BY post_id, label HAVING count(score) = 2
"""

SCORED_POSTS = """
WITH pieces AS (
    SELECT post_id, unnest(string_split(coalesce(body, ''), ' ')) AS piece
    FROM (SELECT DISTINCT post_id, body FROM posts)
),
classes AS (
    SELECT post_id, CASE
        WHEN piece = '' THEN NULL
        WHEN piece IN (SELECT line FROM word_lists WHERE list_name = 'positive') THEN 1
        WHEN piece IN (SELECT line FROM word_lists WHERE list_name = 'negative') THEN -1
    END AS class
    FROM pieces
),
counts AS (
    SELECT post_id, count(*) FILTER (class = 1) AS positive,
           count(*) FILTER (class = -1) AS negative
    FROM classes GROUP BY post_id
)
SELECT * FROM posts JOIN counts USING (post_id)
"""

LEXICON_CONFUSION = f"""
WITH cases AS (
    SELECT DISTINCT post_id, label,
           CASE sign(positive - negative)
               WHEN 1 THEN 'pos' WHEN -1 THEN 'neg' ELSE 'neutral' END AS verdict
    FROM ({SCORED_POSTS})
),
cells AS (
    SELECT label, unnest(['pos', 'neg', 'neutral']) AS verdict FROM unnest(['pos', 'neg']) l(label)
)
SELECT label, verdict, count(post_id) AS posts
FROM cells LEFT JOIN cases USING (label, verdict) GROUP BY ALL
"""
