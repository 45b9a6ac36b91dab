"""DuckDB reference SQL for the movie queries."""

from emberkit.plans.text_sql import words

VALID_RATINGS = """
SELECT split, user_id, movie_id, line_no, least(5, greatest(1, floor(rating + 0.5)))::INT AS stars
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
"""

LATEST_RATINGS = f"""
SELECT split, user_id, movie_id, max(line_no) AS line_no, arg_max(stars, line_no) AS stars,
       count(*) AS versions
FROM ({VALID_RATINGS}) GROUP BY split, user_id, movie_id
"""

_ENTRIES = f"""
SELECT line_no, feed, subject_id AS movie_id, {words("body")}[1] AS token
FROM media_catalog WHERE subject_id IS NOT NULL
"""

MOVIE_RECORDS = f"""
SELECT movie_id,
       arg_max(token, line_no) FILTER (feed = 'movies') AS name,
       arg_max(token, line_no) FILTER (feed = 'directors') AS director,
       list_sort(list_distinct(list(if(feed = 'actors', token, NULL)))) AS actors,
       list_sort(list_distinct(list(if(feed = 'genres', token, NULL)))) AS genres
FROM ({_ENTRIES}) GROUP BY movie_id HAVING bool_or(feed = 'movies')
"""

GRAPH_EDGES = f"""
WITH movies AS ({MOVIE_RECORDS}),
outgoing AS (
    SELECT movie_id, 'movie-rating' AS dst_type,
           'm' || movie_id || '_' || unnest([1, 2, 3, 4, 5]) AS dst_name
    FROM movies
    UNION ALL SELECT movie_id, 'director', director FROM movies WHERE director IS NOT NULL
    UNION ALL SELECT movie_id, 'actor', unnest(actors) FROM movies
    UNION ALL SELECT movie_id, 'genre', unnest(genres) FROM movies
)
SELECT 'movie' AS src_type, 'm' || movie_id AS src_name, dst_type, dst_name FROM outgoing
UNION ALL
SELECT 'user', 'u' || user_id, 'movie-rating', 'm' || movie_id || '_' || stars
FROM ({LATEST_RATINGS}) JOIN movies USING (movie_id) WHERE split = 'train'
"""

GRAPH_NODES = f"""
WITH edges AS ({GRAPH_EDGES}),
nodes AS (
    SELECT src_type AS node_type, src_name AS name FROM edges
    UNION SELECT dst_type, dst_name FROM edges
    UNION SELECT rtrim(feed, 's'), token FROM ({_ENTRIES})
          WHERE feed IN ('directors', 'actors', 'genres') AND token IS NOT NULL
)
SELECT *, row_number() OVER (ORDER BY node_type || ':' || name) - 1 AS node_id FROM nodes
"""

RATINGS_IN_GRAPH = f"""
WITH nodes AS MATERIALIZED ({GRAPH_NODES}),
edges AS MATERIALIZED (FROM ({GRAPH_EDGES}) WHERE src_type = 'user'),
asked AS (
    SELECT line_no, split, 'u' || user_id AS user_node, 'm' || movie_id || '_' || stars AS star_node
    FROM ({VALID_RATINGS})
)
SELECT *,
       user_node IN (SELECT name FROM nodes WHERE node_type = 'user')
           AND star_node IN (SELECT name FROM nodes WHERE node_type = 'movie-rating') AS known,
       EXISTS (FROM edges WHERE src_name = user_node AND dst_name = star_node) AS linked
FROM asked
"""

BASELINE_CONFUSION = f"""
WITH guesses AS (
    SELECT movie_id, floor(avg(stars) + 0.5) AS guess
    FROM ({LATEST_RATINGS}) WHERE split = 'train' GROUP BY movie_id
),
cases AS (
    SELECT stars, guess FROM ({VALID_RATINGS}) JOIN guesses USING (movie_id) WHERE split = 'test'
),
cells AS (SELECT (i // 5 + 1)::INT AS actual, (i % 5 + 1)::INT AS predicted FROM range(25) r(i))
SELECT actual, predicted,
       (SELECT count(*) FROM cases WHERE stars = actual AND guess = predicted) AS cases,
       (SELECT avg((stars = guess)::INT) FROM cases) AS accuracy,
       (SELECT avg((stars - guess) ** 2) FROM cases) AS mse
FROM cells
"""

POPULARITY_OVERLAP = """
WITH pairs AS (
    SELECT DISTINCT split, user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
ranking AS (SELECT movie_id, count(*) AS users FROM pairs WHERE split = 'train' GROUP BY movie_id),
tastes AS (
    SELECT user_id, list(movie_id) FILTER (split = 'test') AS wanted,
           coalesce(list(movie_id) FILTER (split = 'train'), []) AS seen,
           (SELECT coalesce(list(movie_id ORDER BY users DESC, movie_id), []) FROM ranking) AS chart
    FROM pairs GROUP BY user_id HAVING bool_or(split = 'test')
),
offers AS (SELECT *, [m FOR m IN chart IF NOT list_contains(seen, m)] AS unseen FROM tastes)
SELECT user_id, len(wanted) AS x, len(list_intersect(unseen[:len(wanted)], wanted)) AS hits,
       hits / x AS score
FROM offers
"""
