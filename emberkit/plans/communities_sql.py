"""DuckDB reference SQL for the friendship network queries."""

from emberkit.plans.networks_sql import SIMPLE_ARCS
from emberkit.plans.vector_sql import is_usable

_PEOPLE_AND_FRIENDS = f"""
people AS MATERIALIZED (
    SELECT member_id, network, dorm, CASE WHEN {is_usable("attrs", 24)} THEN attrs END AS attrs
    FROM members
),
friends AS MATERIALIZED (
    SELECT l.network, src, dst, a.dorm AS src_dorm, b.dorm AS dst_dorm
    FROM ({SIMPLE_ARCS}) l
    JOIN members a ON a.member_id = src AND a.network = l.network
    JOIN members b ON b.member_id = dst AND b.network = l.network
)
"""

_SIMILARITY = "coalesce(1 / (2 - list_cosine_similarity(a.attrs, b.attrs)), 0)"

SIMILARITY_PAIRS = f"""
WITH {_PEOPLE_AND_FRIENDS}
SELECT a.member_id AS member_a, b.member_id AS member_b, network, {_SIMILARITY} AS similarity
FROM people a JOIN people b USING (network) WHERE a.member_id < b.member_id
"""

THRESHOLD_PAIRS = f"""
WITH named AS MATERIALIZED (
    SELECT member_id, attrs, min(member_id) OVER (PARTITION BY attrs) AS representative
    FROM members WHERE {is_usable("attrs", 24)}
),
heads AS (FROM named WHERE member_id = representative)
SELECT 'member' AS kind, representative AS member_a, member_id AS member_b, 1::DOUBLE AS similarity
FROM named
UNION ALL
SELECT 'pair', a.member_id, b.member_id, {_SIMILARITY} AS similarity
FROM heads a JOIN heads b ON a.member_id < b.member_id WHERE round(similarity, 9) >= 0.8
"""

DORM_SUBGRAPHS = f"""
WITH {_PEOPLE_AND_FRIENDS}
SELECT member_id, people.network, dorm, count(dst) AS degree,
       coalesce(list(dst ORDER BY dst) FILTER (dst_dorm = dorm), []) AS inside
FROM people LEFT JOIN friends ON src = member_id
WHERE dorm IS NOT NULL GROUP BY ALL
"""

DORM_HUB_FRIENDSHIPS = f"""
WITH {_PEOPLE_AND_FRIENDS},
counted AS (SELECT *, (SELECT count(*) FROM friends WHERE src = member_id) AS degree FROM people),
paired AS (
    SELECT member_id, network, dorm,
           first(member_id) OVER (PARTITION BY network, dorm ORDER BY -degree, member_id) AS hub_id
    FROM counted WHERE dorm IS NOT NULL
)
SELECT *, EXISTS (FROM friends WHERE src = member_id AND dst = hub_id) AS linked FROM paired
"""

DORM_GAINS = f"""
WITH {_PEOPLE_AND_FRIENDS},
counted AS (SELECT *, (SELECT count(*) FROM friends WHERE src = member_id) AS degree FROM people),
terms AS (
    SELECT a.member_id, b.dorm, network, a.degree, sum(b.degree) AS degree_sum, count(*) AS size,
           sum({_SIMILARITY}) AS likeness
    FROM counted a JOIN counted b USING (network) WHERE b.dorm IS NOT NULL GROUP BY ALL
),
linked AS (SELECT src AS member_id, dst_dorm AS dorm, count(*) AS w FROM friends GROUP BY ALL),
totals AS (SELECT network, count(*) AS arcs FROM friends GROUP BY ALL)
SELECT member_id, dorm, network,
       coalesce((coalesce(w, 0) - degree_sum * degree / arcs) / arcs, 0) / 2
           + likeness / size / size / 2 AS gain
FROM terms LEFT JOIN linked USING (member_id, dorm) LEFT JOIN totals USING (network)
"""

CONTRACTED_DORMS = f"""
WITH {_PEOPLE_AND_FRIENDS},
entries AS (
    SELECT network, dorm, i, avg(x) AS mean
    FROM (SELECT *, unnest(attrs) AS x, generate_subscripts(attrs, 1) AS i FROM people) GROUP BY ALL
),
means AS (SELECT network, dorm, list(mean ORDER BY i) AS mean_attrs FROM entries GROUP BY ALL),
ties AS (
    SELECT network, src_dorm AS dorm, dst_dorm, count(*) AS weight
    FROM friends WHERE src_dorm <> dst_dorm GROUP BY ALL
),
lists AS (
    SELECT network, dorm, list(dst_dorm ORDER BY dst_dorm) AS linked,
           list(weight ORDER BY dst_dorm) AS weights
    FROM ties GROUP BY ALL
)
SELECT network, dorm, size, mean_attrs, coalesce(linked, []) AS linked,
       coalesce(weights, []) AS weights
FROM (SELECT network, dorm, count(*) AS size FROM people WHERE dorm IS NOT NULL GROUP BY ALL)
LEFT JOIN means USING (network, dorm) LEFT JOIN lists USING (network, dorm)
"""

COMMUNITY_LINES = """
WITH placed AS (
    SELECT member_id, network, min(member_id) OVER dorms AS first_id, count(*) OVER dorms AS size
    FROM members WHERE dorm IS NOT NULL WINDOW dorms AS (PARTITION BY network, dorm)
)
SELECT member_id, network,
       dense_rank() OVER (PARTITION BY network ORDER BY first_id) AS community_no, size
FROM placed
"""
