"""Test that processing a text in segments matches a pure Python reference on the full text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from emberkit.llm import measures, queries, simhash, toxicity, words
from emberkit.llm.quality_model import features
from emberkit.llm.rule_cascade import Cascade
from emberkit.llm.tokens import Encoder
from tests.llm.corpus import make_edge_case_rows, generate_text, split_words
from tests.llm.test_classifiers import TOXIC_LEXICON
from tests.llm.test_copies import fingerprint
from tests.llm.test_rules import FAILING_TEXTS, compute_all_metrics, passes_all_rules

TEXTS = [
    *sorted(
        {text for _, text, _ in make_edge_case_rows() if text and len(text) < 1_000}
    )[::3],
    *FAILING_TEXTS.values(),
    *(
        " " * 99,
        "one" + " " * 99 + "two" + "\n" * 99,
        "x" * 99,
        "la " * 99,
        "a b" + " " * 99 + "c",
    ),
]


@pytest.fixture(params=[7, 200, 1 << 22], autouse=True)
def segment_bytes(request, monkeypatch):
    monkeypatch.setattr(words, "_SLICE_BYTES", request.param)
    monkeypatch.setattr(measures, "_WINDOWS_AT_ONCE", request.param)


def test_split_batches_isolates_oversized_text():
    batch = pa.record_batch({"text": ["a", "b", "c" * 11, "", "d"]})
    actual = [chunk["text"].to_pylist() for chunk in words.split_batches([batch], 10)]
    assert actual == [["a", "b"], ["c" * 11], ["", "d"]]


@pytest.mark.parametrize("before, after", [(0, 0), (2, 0), (8, 8)])
def test_segments_cover_each_word_once_and_include_context(before, after):
    for text in TEXTS:
        all_words, offset = split_words(text), 0
        for segment, core_slice in words.segments(pa.array([text]), before, after):
            end = offset + core_slice.stop - core_slice.start
            assert core_slice.start == min(offset, before)
            assert (
                segment.flat.to_pylist()
                == all_words[offset - core_slice.start : end + after]
            )
            offset = end
        assert offset == len(all_words)


def test_fingerprints_match_reference():
    for text in TEXTS:
        (actual,) = simhash._fingerprint_batch(pa.array([text]), 3)[
            "fingerprint"
        ].tolist()
        assert actual % 2**64 == fingerprint(text)


def test_token_ids_match_full_text_encoding():
    encoder = Encoder(queries.default_tokenizer_path())
    for text in TEXTS[::4]:
        ids, counts = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder._ids(text) and counts.tolist() == [len(ids)]


def test_metrics_and_filter_decisions_match_reference():
    cascade = Cascade(reported=list(measures.MEASURES))
    for text in TEXTS:
        actual = cascade._judge(pa.array([text]))
        assert {
            name: actual[name][0] for name in measures.MEASURES
        } == compute_all_metrics(text)
        assert actual["kept"][0].as_py() == passes_all_rules(text)


def shape_hash(word: str, before: str | None) -> int:
    """Pack word shape features as base-256 digits and hash them with the SplitMix64 finaliser."""
    char_classes = [
        0 if c.isalpha() or c > "\x7f" else 1 if c.isdigit() else ord(c) for c in word
    ]
    shape_features = [
        char_classes[0],
        char_classes[-1],
        word.isupper(),
        word.islower(),
        len(word) > 16,
    ]
    state = 2 * int.from_bytes(bytes(shape_features)) + (word == before)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        state = (state ^ state >> shift) * factor % 2**64
    return state


def reference_features(text: str, bits: int, order: int) -> dict[int, float]:
    tokens, counts = split_words(text), Counter()
    digests = (xxhash.xxh3_128_digest(token.lower().encode()) for token in tokens)
    token_hashes = [int.from_bytes(digest[:8], "little") for digest in digests]
    for hashes in (token_hashes, list(map(shape_hash, tokens, [None, *tokens]))):
        for start in range(len(tokens)):
            state = 0
            for value in hashes[start : start + order]:
                state = (state + value) * 0x9E3779B97F4A7C15 % 2**64
                state ^= state >> 32
                counts[state >> 64 - bits] += 1
    return {column: math.sqrt(count / len(tokens)) for column, count in counts.items()}


@pytest.mark.parametrize("order", [1, 3])
def test_hashed_features_match_reference(order):
    for texts in (TEXTS, *([text] for text in TEXTS)):
        rows, columns, values = features(pa.array(texts), 12, order)
        for i, text in enumerate(texts):
            actual = dict(zip(columns[rows == i].tolist(), values[rows == i].tolist()))
            assert actual == reference_features(text, 12, order)


def test_toxicity_uses_context_across_segments(spark):
    rng = random.Random(3)
    # Synthetic insults covering every context that changes their weight.
    phrases = [
        "you oaf",
        'said "what an utter and total nitwit that one is"',
        "not an oaf",
        "nitwwit",
    ]
    pairs = (rng.sample(phrases, 2) for _ in range(30))
    texts = [
        " --- ".join(f"{generate_text(rng, 9)} {phrase}" for phrase in pair)
        for pair in pairs
    ]
    scorer = TOXIC_LEXICON._scorer(spark)
    text_array = pa.array(texts)
    expected = scorer(text_array)
    expected_forms = toxicity._distinct_forms(text_array)["forms"].to_pylist()
    for i, text in enumerate(texts):
        actual = scorer(pa.array([text]))
        assert actual["n_hits"][0] == expected["n_hits"][i] == 2
        assert actual["score"][0] == pytest.approx(expected["score"][i])
        (actual_forms,) = toxicity._distinct_forms(pa.array([text]))[
            "forms"
        ].to_pylist()
        assert sorted(actual_forms) == sorted(expected_forms[i])

    batch = pa.record_batch({"text": text_array, "text_key": np.arange(len(texts))})
    batched_result, per_row_result = (
        pa.Table.from_batches(toxicity._forms_with_neighbour_hashes(batches))
        for batches in ([batch], [batch[i : i + 1] for i in range(len(texts))])
    )
    assert batched_result == per_row_result
