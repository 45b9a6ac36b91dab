"""DuckDB reference implementations of the queries that can be expressed in SQL."""

_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

REMOVE_REPEATED_WINDOWS_SQL = f"""
WITH docs AS ({_WORDS_SQL}),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS spelled FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
copied AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY spelled)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM copied),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def _assignment_step_sql(turn: int) -> str:
    return f"""
distances{turn} AS (
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS error
    FROM components JOIN books{turn} USING (part, place) GROUP BY ALL),
nearest{turn} AS MATERIALIZED (
    FROM distances{turn}
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1)"""


def _update_step_sql(turn: int) -> str:
    return f"""{_assignment_step_sql(turn)},
means{turn} AS (
    SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
    FROM nearest{turn} JOIN components USING (vec_id, part) GROUP BY ALL),
books{turn + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(mean, y) AS y
    FROM books{turn} LEFT JOIN means{turn} USING (part, entry, place))"""


VECTOR_CODES_SQL = f"""
WITH kept AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS rank FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
numbered AS (
    SELECT vec_id, rank, len(embedding) // 8 AS width, unnest(embedding)::DOUBLE AS value,
        generate_subscripts(embedding, 1) - 1 AS place
    FROM kept),
components AS MATERIALIZED (
    SELECT vec_id, rank, place // width AS part, place, floor(4096 * value)::BIGINT AS x
    FROM numbered),
books0 AS MATERIALIZED (SELECT part, rank AS entry, place, x AS y FROM components WHERE rank < 16),
{",".join(map(_update_step_sql, range(6)))},
{_assignment_step_sql(6)},
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(error)::BIGINT AS error
    FROM nearest6 GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(y::VARCHAR, ',' ORDER BY part, entry, place)) FROM books6)
        AS codebooks_sha256
FROM codes JOIN kept USING (vec_id)
"""
