"""DuckDB reference SQL for the music queries."""

CANONICAL_PLAYS = """
WITH aliases AS (
    SELECT subject_id, arg_max(target_id, line_no) AS target_id
    FROM media_catalog WHERE feed = 'aliases' AND target_id IS NOT NULL GROUP BY subject_id
)
SELECT user_id, coalesce(target_id, p.artist_id) AS artist_id, p.artist_id AS submitted_id,
       play_count
FROM plays p LEFT JOIN aliases ON subject_id = p.artist_id
WHERE user_id IS NOT NULL AND p.artist_id IS NOT NULL AND play_count IS NOT NULL
"""

TOP_LISTENERS = """
SELECT row_number() OVER (ORDER BY sum(play_count) DESC, user_id)::INT AS place, user_id,
       sum(play_count)::BIGINT AS total_plays, (sum(play_count) // count(*))::BIGINT AS mean_plays
FROM plays WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
GROUP BY user_id QUALIFY place <= 3
"""

LISTENER_PROFILES = f"""
SELECT user_id, count(*) AS entries, sum(play_count)::BIGINT AS total_plays,
       avg(play_count) AS mean_plays, list_sort(list(DISTINCT artist_id)) AS artists
FROM ({CANONICAL_PLAYS}) GROUP BY user_id
"""

ARTIST_CHART = f"""
WITH names AS (
    SELECT subject_id AS artist_id, split_part(arg_max(body, line_no), chr(9), 1) AS name
    FROM media_catalog WHERE feed = 'artists' AND body IS NOT NULL GROUP BY subject_id
)
SELECT artist_id, name, sum(play_count)::BIGINT AS total_plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT submitted_id) AS spellings,
       row_number() OVER (ORDER BY sum(play_count) DESC, artist_id) AS place
FROM ({CANONICAL_PLAYS}) LEFT JOIN names USING (artist_id)
GROUP BY artist_id, name
"""
