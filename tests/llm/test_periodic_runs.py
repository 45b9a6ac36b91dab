import hashlib
import random
from itertools import product

import numpy as np
import pytest

from emberkit.llm.basic_factors import find_runs
from emberkit.llm.long_runs import LongText
from emberkit.llm.periodic_runs import collapse_runs
from emberkit.llm.queries import summarize_periodic_runs
from tests.llm.corpus import (
    counted,
    frame,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_runs(
    words, min_length: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find ``(start, length, period)`` runs by brute force, keeping each run's smallest period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        for start, end in np.flatnonzero(edges).reshape(-1, 2).tolist():
            if (length := end + period - start) >= max(
                min_length, min_repeats * period
            ):
                periods.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def collapsed(words, runs) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def reference_report(doc_id, words) -> tuple:
    runs = reference_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    serialized = "".join("{},{},{}\n".format(*run) for run in runs), collapsed(
        words, runs
    )
    return (
        doc_id,
        len(runs),
        *stats,
        *(hashlib.sha256(s.encode()).hexdigest() for s in serialized),
    )


def make_periodic_rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        "a b " * 4 + "c d " * 4,
        ("x " * 6 + "y ") * 4 + "x x",
        "a a a a a",
        "A a A a\tA\na  A a A",
        "a b c " * 3 + "a b",
        *(
            f"{generate_text(rng, n)} " + f"{generate_text(rng, n)} " * (3 + n % 3)
            for n in (1, 7, 8, 9, 64, 1_000)
        ),
    ]
    return [
        *make_edge_case_rows(),
        *((1_000 + i, text, None) for i, text in enumerate(texts)),
    ]


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (1, 3)])
def test_runs_match_brute_force_on_small_alphabets(min_length, min_repeats):
    rng = random.Random(0)

    def make_repeats(depth: int) -> list[int]:
        if not depth:
            return rng.choices(range(3), k=rng.randint(1, 3))
        return make_repeats(depth - 1) * rng.randint(1, 5) + make_repeats(
            rng.randrange(depth)
        )

    texts = [list(text) for size in range(12) for text in product((0, 1), repeat=size)]
    texts += [make_repeats(4)[rng.randrange(3) :] for _ in range(300)]
    lengths = np.array([len(text) for text in texts])
    codes = np.array([code for text in texts for code in text])
    actual = find_runs(
        codes, np.arange(len(texts)).repeat(lengths), min_length, min_repeats
    )
    assert actual.T.tolist() == [
        [offset + start, length, period]
        for text, offset in zip(texts, np.cumsum(lengths) - lengths)
        for start, length, period in reference_runs(text, min_length, min_repeats)
    ]


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (1, 3), (40, 5)])
@pytest.mark.parametrize("window", [9, 70])
def test_long_text_runs_match_brute_force(monkeypatch, window, min_length, min_repeats):
    monkeypatch.setattr("emberkit.llm.long_runs._PIECE_BYTES", 100)
    rng = random.Random(window)

    def make_repeats(depth: int) -> list[str]:
        if not depth:
            # Shared prefixes and suffixes make byte matches extend beyond whole-word matches.
            return rng.choices(["a", "aa", "ab", "ba", "é"], k=rng.randint(1, 4))
        return make_repeats(depth - 1) * rng.randint(1, 5) + make_repeats(
            rng.randrange(depth)
        )

    texts = [
        [],
        ["a"],
        *(make_repeats(0) + make_repeats(3)[rng.randrange(3) :] for _ in range(60)),
    ]
    for period, offset in product(range(1, 36), (0, 3, 8)):
        run_words = [f"w{i}" for i in range(period)] * min_repeats
        texts.append(
            [f"x{i}" for i in range(offset)] + run_words + ["y"] * (offset % 2)
        )
    for words in texts:
        text = LongText(
            "".join(rng.choice([" ", "\n", " \t"]) + word for word in words).encode()
        )
        start, length, period = actual = text.runs(min_length, min_repeats, window)
        expected = reference_runs(words, min_length, min_repeats)
        assert list(map(tuple, actual.T.tolist())) == expected
        n_removed, (cleaned,) = text.without(start + period, start + length)
        assert cleaned.as_py() == collapsed(words, expected)
        assert n_removed == len(words) - len(split_words(cleaned.as_py()))


def test_batch_with_long_and_short_texts(spark):
    long_text = "go " * 1_500_000 + "stop"
    rows = [
        (1, "a " * 6, None),
        (2, long_text, None),
        (3, "b", None),
        (4, " " * len(long_text), None),
    ]
    actual = collapse_runs(
        frame(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    ).collect()
    assert actual == [
        (1, 6, 5, [(0, 6, 1)], "a"),
        (2, 1_500_001, 1_499_999, [(0, 1_500_000, 1)], "go stop"),
        (3, 1, 0, [], "b"),
        (4, 0, 0, [], ""),
    ]


def test_collapse_runs_matches_brute_force_on_edge_cases(spark):
    actual = collapse_runs(frame(spark, make_periodic_rows()), "source").collect()
    expected = []
    for doc_id, text, source in make_periodic_rows():
        words = split_words(text)
        cleaned = collapsed(words, runs := tuple(reference_runs(words)))
        expected.append(
            (
                doc_id,
                source,
                len(words),
                len(words) - len(split_words(cleaned)),
                runs,
                cleaned,
            )
        )
    assert counted((*row[:4], tuple(row.runs), row.text) for row in actual) == counted(
        expected
    )


def test_summary_reports_earliest_longest_run(spark):
    actual = summarize_periodic_runs(frame(spark, make_periodic_rows())).collect()
    assert counted(actual) == counted(
        reference_report(i, split_words(t)) for i, t, _ in make_periodic_rows()
    )
    assert next(row for row in actual if row.doc_id == 1_000)[1:6] == (
        2,
        0,
        8,
        2,
        4_000,
    )


def test_collapses_long_period_in_long_text(spark):
    pattern = " ".join(f"w{i}" for i in range(150_000))
    text = "start " + f"{pattern} " * 5 + "w0 end"
    (row,) = collapse_runs(frame(spark, [(1, text, None)])).collect()
    assert row.runs == [(1, 750_001, 150_000)] and row.text == f"start {pattern} end"


def test_empty_table_and_invalid_min_repeats(spark):
    assert summarize_periodic_runs(frame(spark, [])).collect() == []
    with pytest.raises(ValueError, match="three times"):
        collapse_runs(frame(spark, []), min_repeats=2)
