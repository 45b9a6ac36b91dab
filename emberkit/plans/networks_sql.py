"""DuckDB reference SQL for the network queries."""

SIMPLE_ARCS = """
WITH listed AS (SELECT DISTINCT network, src, dst FROM links WHERE src <> dst)
SELECT network, src, dst, count(*) = 2 AS mutual
FROM (SELECT * FROM listed UNION ALL SELECT network, dst, src FROM listed)
GROUP BY ALL
"""

VERTEX_DEGREES = f"""
SELECT network, src AS vertex, count(*) AS degree FROM ({SIMPLE_ARCS}) GROUP BY ALL
"""

DEGREE_DISTRIBUTION = f"""
SELECT network, degree, count(*) AS vertices,
       count(*) / sum(count(*)) OVER (PARTITION BY network) AS share
FROM ({VERTEX_DEGREES}) GROUP BY network, degree
"""

POWER_LAW_FIT = f"""
SELECT network, count(*) AS degrees, max(degree) AS max_degree,
       if(count(*) > 1, regr_slope(ln(share), ln(degree)), NULL) AS slope,
       if(count(*) > 1, regr_intercept(ln(share), ln(degree)), NULL) AS intercept,
       if(min(share) < max(share), corr(ln(share), ln(degree)) ** 2, NULL) AS r_squared
FROM ({DEGREE_DISTRIBUTION}) GROUP BY network
"""

NEIGHBOUR_LISTS = """
WITH complete AS (SELECT * FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT network, src AS vertex,
       coalesce(list(dst ORDER BY dst) FILTER (dst <> src), []) AS neighbours,
       count(*) FILTER (dst <> src) AS degree
FROM (SELECT network, src, dst FROM complete UNION SELECT network, dst, src FROM complete)
GROUP BY network, src
"""

GRAPH_SIZES = """
WITH complete AS (SELECT * FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
ends AS (SELECT network, unnest([src, dst]) AS vertex FROM complete)
SELECT network, count(*) AS links, count(*) FILTER (src IS NULL OR dst IS NULL) AS rejected,
       (SELECT count(DISTINCT vertex) FROM ends WHERE ends.network = l.network) AS vertices,
       count(*) FILTER (src = dst) AS self_loops,
       count(DISTINCT (least(src, dst), greatest(src, dst))) FILTER (src <> dst) AS edges
FROM links l GROUP BY network
"""
