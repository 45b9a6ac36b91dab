"""DuckDB SQL equivalents of the queries on pretrained word vectors."""

from emberkit.plans.text_sql import NON_SPACE, strip, words
from emberkit.plans.vector_sql import cosine, is_usable, l2_normalize

KNOWN_WORDS = f"""
SELECT word, frequency, v, {l2_normalize("v")} AS u
FROM (SELECT *, vec::DOUBLE[] AS v FROM word_vectors WHERE {is_usable("vec", 32)})
"""

_GROUPS = f"""
SELECT line_no, [lower(w) FOR w IN {words("line")}] AS ws
FROM word_lists WHERE list_name = 'analogies' AND NOT starts_with(line, ': ')
"""

_QUESTIONS = f"""
WITH sums AS (
    SELECT line_no, ws, a.u AS a, b.u AS b, c.u AS c,
           [b.u[i] + c.u[i] - a.u[i] FOR i IN range(1, 33)] AS total
    FROM ({_GROUPS}) JOIN known a ON a.word = ws[1] JOIN known b ON b.word = ws[2]
    JOIN known c ON c.word = ws[3] WHERE len(ws) = 4
)
SELECT *, {l2_normalize("total")} AS aim FROM sums
"""

NEAREST_WORDS = f"""
WITH known AS MATERIALIZED ({KNOWN_WORDS}),
pairs AS (
    SELECT a.word, b.word AS neighbour, list_dot_product(a.u, b.u) AS similarity
    FROM known a JOIN known b ON a.word <> b.word
    WHERE a.word IN (SELECT line FROM word_lists WHERE list_name IN ('positive', 'negative'))
)
SELECT word,
       row_number() OVER (
           PARTITION BY word ORDER BY round(similarity, 9) DESC, neighbour
       )::INT AS place,
       neighbour, similarity
FROM pairs QUALIFY place <= 10
"""

ANALOGY_ANSWERS = f"""
WITH known AS MATERIALIZED ({KNOWN_WORDS}),
questions AS MATERIALIZED ({_QUESTIONS}),
scores AS (
    SELECT line_no, word, unnest(['add', 'multiply']) AS method, unnest([
        coalesce(list_dot_product(aim, u), 0),
        (1 + list_dot_product(b, u)) / 2 * (1 + list_dot_product(c, u)) / 2
            / ((1 + list_dot_product(a, u)) / 2 + 0.000001)
    ]) AS score
    FROM questions JOIN known ON word NOT IN (ws[1], ws[2], ws[3])
)
SELECT line_no, method,
       row_number() OVER (
           PARTITION BY line_no, method ORDER BY round(score, 9) DESC, word
       )::INT AS place,
       word, score
FROM scores QUALIFY place <= 10
"""

ANALOGY_ACCURACY = f"""
WITH known AS MATERIALIZED (
    SELECT * FROM ({KNOWN_WORDS}) ORDER BY frequency DESC NULLS LAST, word LIMIT 30000
),
questions AS MATERIALIZED (SELECT * FROM ({_QUESTIONS}) WHERE ws[4] IN (SELECT word FROM known)),
sections AS (
    SELECT line_no AS opened, {strip("line[3:]")} AS section
    FROM word_lists WHERE list_name = 'analogies' AND starts_with(line, ': ')
),
answers AS (
    SELECT line_no, word = ws[4] AS hit
    FROM questions JOIN known ON word NOT IN (ws[1], ws[2], ws[3])
    QUALIFY row_number() OVER (
        PARTITION BY line_no ORDER BY round(coalesce(list_dot_product(aim, u), 0), 9) DESC, word
    ) = 1
),
graded AS (SELECT opened, hit FROM answers ASOF JOIN sections ON line_no > opened),
counts AS (
    SELECT opened AS line_no, section, count(*) FILTER (hit) AS correct,
           count(*) FILTER (NOT hit) AS incorrect
    FROM sections LEFT JOIN graded USING (opened) GROUP BY ALL
    UNION ALL SELECT -1, 'total', count(*) FILTER (hit), count(*) FILTER (NOT hit) FROM graded
)
SELECT *, correct / nullif(correct + incorrect, 0) AS accuracy FROM counts
"""

ODD_WORDS = f"""
WITH known AS MATERIALIZED ({KNOWN_WORDS}),
entries AS (
    SELECT * FROM (SELECT line_no, unnest(ws) AS word FROM ({_GROUPS})) JOIN known USING (word)
),
lists AS (SELECT line_no, count(*)::INT AS size, list(u) AS us FROM entries GROUP BY line_no),
sums AS (SELECT *, [list_sum([w[i] FOR w IN us]) FOR i IN range(1, 33)] AS total FROM lists)
SELECT line_no, size, word, coalesce({cosine("u", "total")}, 0) AS similarity
FROM entries JOIN sums USING (line_no)
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY round(similarity, 9), word) = 1
"""

SET_SIMILARITY = f"""
WITH known AS MATERIALIZED ({KNOWN_WORDS}),
sums AS (
    SELECT line_no, list_count([a.word, b.word, c.word, d.word])::INT AS known,
           {cosine("a.v", "b.v")} AS pair_similarity,
           [a.v[i] + b.v[i] FOR i IN range(1, 33)] AS ab,
           [c.v[i] + d.v[i] FOR i IN range(1, 33)] AS cd
    FROM ({_GROUPS})
    LEFT JOIN known a ON a.word = ws[1] LEFT JOIN known b ON b.word = ws[2]
    LEFT JOIN known c ON c.word = ws[3] LEFT JOIN known d ON d.word = ws[4]
    WHERE len(ws) = 4
)
SELECT line_no, known, pair_similarity, {cosine("ab", "cd")} AS set_similarity
FROM sums
"""

EXPORTED_VECTORS = f"""
WITH written AS (
    SELECT word, frequency, [if(isfinite(x), round(x::DOUBLE, 6), 0) FOR x IN vec] AS v
    FROM word_vectors WHERE len(vec) = 32 AND regexp_full_match(word, '{NON_SPACE}+')
)
SELECT word, row_number() OVER (ORDER BY frequency DESC NULLS LAST, word) - 1 AS position,
       frequency, {l2_normalize("v")} AS unit
FROM written
"""
