"""DuckDB SQL equivalents of the streaming jobs' final results after a full table replay."""

from emberkit.plans.listening_sql import CANONICAL_PLAYS
from emberkit.plans.sentiment_sql import BAYES_SCORES, SCORED_POSTS

_WORD_COUNTS = (
    "sum(p.positive)::BIGINT AS positive, sum(p.negative)::BIGINT AS negative"
)

SENTIMENT_TOTALS = f"""
SELECT unnest(['positive', 'negative']) AS sentiment,
       coalesce(unnest([positive, negative]), 0) AS words
FROM (SELECT {_WORD_COUNTS} FROM ({SCORED_POSTS}) p)
"""

SENTIMENT_HISTORY = f"""
WITH intervals AS (
    SELECT time_bucket(INTERVAL 10 SECONDS, received_at) AS interval_start, {_WORD_COUNTS}
    FROM ({SCORED_POSTS}) p GROUP BY interval_start
)
SELECT *, (sum(positive) OVER w)::BIGINT AS positive_total,
       (sum(negative) OVER w)::BIGINT AS negative_total
FROM intervals WINDOW w AS (ORDER BY interval_start)
"""

SENTIMENT_WINDOWS = f"""
SELECT time_bucket(INTERVAL 10 SECONDS, posted_at) AS window_start,
       count(*) AS posts, {_WORD_COUNTS}
FROM (SELECT DISTINCT * FROM ({SCORED_POSTS})) p
WHERE posted_at BETWEEN received_at - INTERVAL 10 MINUTES AND received_at + INTERVAL 10 MINUTES
GROUP BY window_start
"""

AUTHOR_SENTIMENT = f"""
SELECT author_id, count(*) AS posts, {_WORD_COUNTS}, max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM ({SCORED_POSTS})) p
WHERE author_id IS NOT NULL GROUP BY author_id
"""

POST_LABELS = f"SELECT post_id, pos_score, neg_score, predicted FROM ({BAYES_SCORES})"

PLAY_TOTALS = f"""
SELECT user_id, artist_id, count(*) AS entries, sum(play_count)::BIGINT AS total_plays
FROM ({CANONICAL_PLAYS}) GROUP BY ALL
"""

BATCH_HISTORY = f"""
WITH counted AS (
    SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS interval_start, count(*) AS messages
    FROM posts GROUP BY ALL
),
series AS (
    SELECT unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 10 SECOND))
        AS interval_start
    FROM counted
)
SELECT row_number() OVER so_far - 1 AS batch_no, interval_start AS batch_start,
       coalesce(messages, 0) AS messages,
       coalesce(h.positive, 0) AS positive, coalesce(h.negative, 0) AS negative,
       coalesce(sum(h.positive) OVER so_far, 0)::BIGINT AS positive_total,
       coalesce(sum(h.negative) OVER so_far, 0)::BIGINT AS negative_total
FROM series LEFT JOIN counted USING (interval_start)
LEFT JOIN ({SENTIMENT_HISTORY}) h USING (interval_start)
WINDOW so_far AS (ORDER BY interval_start)
"""
