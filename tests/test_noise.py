import math
from collections import Counter

import numpy as np
import pytest
from emberkit.plans import corpus, corpus_sql
from tests.support import assert_same_rows

COUNTS_SCHEMA = "word string, occurrences bigint"


def test_every_in_vocabulary_token_gets_unbiased_negative_samples(
    tables, settings, limit_tasks
):
    rows = tables.run(corpus.noise_word_draws)
    vocabulary = {
        word: (count, p)
        for word, _, count, _, p, _ in tables.sql(corpus_sql.VOCABULARY)
    }
    expected = [
        (post_id, position, word)
        for post_id, body in tables.sql("SELECT DISTINCT post_id, body FROM posts")
        for position, word in enumerate(
            w for w in (body or "").split() if w in vocabulary
        )
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(len(row.noise) == 5 and row.word not in row.noise for row in rows)
    sample_counts = Counter(word for row in rows for word in row.noise)
    total_weight = sum(count / (1 - p) for count, p in vocabulary.values())
    assert sample_counts.keys() <= vocabulary.keys()
    for word, (count, p) in vocabulary.items():
        expected_count = 5 * p * (total_weight - count / (1 - p))
        assert (
            abs(sample_counts[word] - expected_count)
            <= 6 * math.sqrt(expected_count) + 6
        )

    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    limit_tasks(200)
    assert sorted(tables.run(corpus.noise_word_draws)) == sorted(rows)
