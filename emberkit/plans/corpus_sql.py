"""DuckDB reference SQL for the corpus queries."""

from emberkit.plans.text_sql import words

_WORDS = f"""
SELECT post_id, generate_subscripts(pieces, 1) AS position, unnest(pieces) AS word
FROM (SELECT DISTINCT post_id, {words("body")} AS pieces FROM posts)
"""

VOCABULARY = f"""
WITH counts AS (
    SELECT word, count(*) AS c, 0.0001::DOUBLE * sum(count(*)) OVER () AS t,
           count(*) ** 0.75 / sum(count(*) ** 0.75) OVER () AS noise
    FROM ({_WORDS}) GROUP BY word HAVING count(*) >= 5
)
SELECT word, row_number() OVER w - 1 AS word_index, c AS occurrences,
       least(1, (sqrt(c / t) + 1) * t / c) AS keep_probability,
       noise AS noise_probability, sum(noise) OVER w AS noise_cumulative
FROM counts WINDOW w AS (ORDER BY c DESC, word)
"""

CONTEXT_PAIRS = f"""
WITH frequent AS (SELECT * FROM ({_WORDS}) QUALIFY count(*) OVER (PARTITION BY word) >= 5),
closed AS (
    SELECT post_id, word, row_number() OVER (PARTITION BY post_id ORDER BY position) AS place
    FROM frequent
),
reaching AS (SELECT *, unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS gap FROM closed)
SELECT a.word AS centre, b.word AS context, count(*) AS pairs, sum(6 - abs(gap)) / 5 AS weight
FROM reaching a JOIN closed b ON b.post_id = a.post_id AND b.place = a.place + gap
GROUP BY ALL
"""

CONTEXT_GROUPS = f"""
WITH frequent AS (SELECT * FROM ({_WORDS}) QUALIFY count(*) OVER (PARTITION BY word) >= 5)
SELECT post_id, (position - 1)::INT AS position, word AS centre,
       coalesce(list(word) OVER around, []) AS context
FROM frequent
WINDOW around AS (
    PARTITION BY post_id ORDER BY frequent.position
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
"""

NUMBERED_SENTENCES = f"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS position, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
)
SELECT 'SENT_' || (row_number() OVER (ORDER BY doc_id, position) - 1) AS tag, doc_id,
       {words("line")} AS words
FROM lines
"""

WORD_CHUNKS = f"""
WITH stream AS (
    SELECT word, row_number() OVER (ORDER BY post_id, position) - 1 AS i FROM ({_WORDS})
)
SELECT i // 1000 AS chunk_no, count(*)::INT AS size, list(word ORDER BY i) AS words
FROM stream GROUP BY chunk_no
"""

TAGGED_TOKENS = rf"""
WITH pieces AS (
    SELECT post_id, generate_subscripts(parts, 1) AS position,
           string_split(unnest(parts), '/') AS halves
    FROM (SELECT DISTINCT post_id, {words("tagged")} AS parts FROM posts)
)
SELECT post_id, list(lower(halves[1]) || '/' || left(halves[2], 2) ORDER BY position) AS tokens
FROM pieces WHERE len(halves) = 2 AND regexp_full_match(left(halves[2], 2), '\p{{L}}+')
GROUP BY post_id
"""
