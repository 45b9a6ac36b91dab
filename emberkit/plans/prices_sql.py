"""DuckDB reference SQL for the price queries."""

from emberkit.plans.vector_sql import all_finite, l2_normalize

_VALIDATED_WINDOWS = f"""
SELECT *, CASE
    WHEN changes IS NULL OR len(changes) <> horizon THEN 'wrong_length'
    WHEN NOT ({all_finite("changes")}) THEN 'bad_value'
    WHEN len([x FOR x IN changes IF x <> changes[1]]) = 0 THEN 'flat'
    WHEN y IS NULL OR NOT isfinite(y) THEN 'bad_target'
    ELSE 'usable' END AS status
FROM price_windows
"""

_STANDARDIZED_WINDOWS = f"""
WITH levelled AS (SELECT *, list_avg(changes) AS mean FROM ({_VALIDATED_WINDOWS}) WHERE status = 'usable'),
centred AS MATERIALIZED (
    SELECT symbol, split, horizon, sample_no, y AS outcome, [x - mean FOR x IN changes] AS gaps
    FROM levelled
)
SELECT *, {l2_normalize("gaps")} AS shape FROM centred
"""

WINDOW_STATUS_COUNTS = f"""
SELECT symbol, split, horizon, status, count(*) AS windows FROM ({_VALIDATED_WINDOWS}) GROUP BY ALL
"""

KERNEL_ESTIMATES = f"""
WITH shapes AS MATERIALIZED ({_STANDARDIZED_WINDOWS})
SELECT w.symbol, w.split, w.horizon, w.sample_no, count(h.outcome) AS compared,
       sum(h.outcome * exp(2 * list_dot_product(w.shape, h.shape)))
           / sum(exp(2 * list_dot_product(w.shape, h.shape))) AS estimate
FROM shapes w
LEFT JOIN shapes h ON h.split = 'train1' AND h.symbol = w.symbol AND h.horizon = w.horizon
WHERE w.split IN ('train2', 'test')
GROUP BY ALL
"""

SIMILAR_WINDOWS = f"""
WITH shapes AS MATERIALIZED ({_STANDARDIZED_WINDOWS}),
pairs AS (
    SELECT symbol, horizon, w.sample_no, h.sample_no AS match_no, h.outcome AS match_y,
           list_dot_product(w.shape, h.shape) AS correlation
    FROM shapes w JOIN shapes h USING (symbol, horizon)
    WHERE w.split = 'test' AND h.split = 'train1'
)
SELECT symbol, horizon, sample_no,
       row_number() OVER (
           PARTITION BY symbol, horizon, sample_no ORDER BY round(correlation, 9) DESC, match_no
       )::INT AS place,
       match_no, correlation, match_y
FROM pairs QUALIFY place <= 5
"""

SLIDING_WINDOWS = """
WITH points AS (
    SELECT event_type AS series, ts, value,
           row_number() OVER (PARTITION BY event_type ORDER BY ts, event_id, value) AS position
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
)
SELECT series, position, ts, list(value) OVER (w ROWS 89 PRECEDING) AS recent,
       lead(value) OVER w - value AS y
FROM points WINDOW w AS (PARTITION BY series ORDER BY position)
QUALIFY position >= 90 AND y IS NOT NULL
"""
