"""Test shard request routing and response ordering, with the same query plan at every size."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from emberkit.llm import exchange
from emberkit.llm.exchange import (
    BLOCK_BYTES,
    ShardLookup,
    ShardRequests,
    SegmentationSpec,
    run_in_blocks,
)
from emberkit.llm.words import Words, split_into_lists, string_hashes


def word_frequencies(docs, block_bytes):
    """Return the corpus frequency of each word in each document."""

    def count_occurrences(hashes):
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        return counts[inverse]

    def process_block(block):
        words = Words(block.texts)
        hashes = string_hashes(words.flat)[0]
        counts = yield ShardRequests(block.shard_of(hashes), hashes)
        return pa.table(
            {"doc_id": block.doc_ids, "counts": split_into_lists(counts, words.counts)}
        )

    lookup = ShardLookup(np.dtype(np.uint64), np.dtype(np.int64), count_occurrences)
    no_segmentation = SegmentationSpec(
        lambda text, size: pytest.fail("no text exceeds a block"), []
    )
    schema = "doc_id bigint, counts array<bigint>"
    return run_in_blocks(
        docs, process_block, [lookup], no_segmentation, schema, block_bytes
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 8_000, 2_000])
@pytest.mark.parametrize("vocabulary", [1, 500])
def test_each_request_receives_matching_response(spark, block_bytes, vocabulary):
    rng = random.Random(0)
    words = [[f"w{rng.randrange(vocabulary):03}" for _ in range(n)] for n in range(85)]
    docs = spark.createDataFrame(
        enumerate(map(" ".join, words)), "doc_id bigint, text string"
    )
    counts = Counter(word for text in words for word in text)

    frequencies_df = word_frequencies(docs, block_bytes)

    assert dict(frequencies_df.collect()) == {
        i: [counts[w] for w in text] for i, text in enumerate(words)
    }
    plan = (
        frequencies_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("+- Exchange ") == 1 and "Bucketed: true" in plan


@pytest.mark.parametrize("key", ["<u4", "<u8", "S5"])
def test_serialization_round_trips_unsorted_records(key):
    dtype = np.dtype([("key", key), ("doc", "<i8")])
    records = np.frombuffer(
        np.random.default_rng(0).bytes(1_000 * dtype.itemsize), dtype
    )
    assert (
        exchange._deserialize_records(
            exchange._serialize_records(records), dtype
        ).tobytes()
        == records.tobytes()
    )


def test_blocks_are_filled_across_batches():
    batches = [
        pa.record_batch({"text": ["x" * 68] * num_rows}) for num_rows in (3, 1, 12, 2)
    ]
    assert [len(block) for block in exchange._rebatch_by_size(batches, 450)] == [
        5,
        5,
        5,
        3,
    ]


@pytest.mark.parametrize("corpus_bytes", [10**9, 3 * 10**10, 10**12, 10**14])
def test_requests_are_batched_into_large_messages_at_any_scale(corpus_bytes):
    router = exchange._make_router(corpus_bytes, BLOCK_BYTES, cores=8)
    shards = np.random.default_rng(0).integers(
        router.count, size=600_000, dtype=np.int32
    )

    messages = exchange._build_request_messages(
        router.count - 1, ShardRequests(shards, shards), router.side
    )

    assert len(shards) / len(messages) > 70
