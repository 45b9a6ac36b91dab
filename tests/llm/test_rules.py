import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from emberkit.llm import queries
from emberkit.llm.measures import MEASURES
from emberkit.llm.rule_cascade import PROSE_RULES, Cascade, Rule
from tests.llm.corpus import (
    counted,
    frame,
    make_edge_case_rows,
    generate_text,
    split_words,
)

CLEAN_TEXT = generate_text(random.Random(0), 200)
WORDS = CLEAN_TEXT.split()
LINES = [" ".join(WORDS[i : i + 20]) for i in range(0, 200, 20)]

# Synthetic, deliberately low-quality texts, keyed by the rule that must reject each one.
FAILING_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_words": " ".join(WORDS[:30] * 3),
    "odd_word_length": " ".join(word * 9 for word in WORDS),
    "symbols": " ".join(word + "#" for word in WORDS),
    "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(WORDS)),
    "shouting": CLEAN_TEXT.upper(),
    "repeated_lines": "\nmenu\n".join(LINES),
    "bullets": "\n".join("- " + line for line in LINES),
    "ellipses": "...\n".join(LINES),
    "placeholder": CLEAN_TEXT + " Lorem ipsum",
}


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def compute_all_metrics(text):
    words, whitespace = split_words(text), " \t\f\r"
    lines = [
        line.strip(whitespace) for line in (text or "").split("\n") if split_words(line)
    ]
    return {
        **dict(zip(queries.BASE_MEASURES, compute_base_metrics(text))),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_upper_words": sum(map(str.isupper, words)),
        "n_placeholders": (text or "").lower().count("lorem ipsum"),
        "n_lines": len(lines),
        "n_bullet_lines": sum(line.startswith(("-", "*", "•")) for line in lines),
        "n_ellipsis_lines": sum(line.endswith(("...", "…")) for line in lines),
    }


def passes_all_rules(text) -> bool:
    metrics = compute_all_metrics(text)
    n_words = metrics["n_words"]
    n_lines = metrics["n_lines"]
    return (
        n_words >= 50
        and 2 * metrics["n_repeat_words"] <= n_words
        and 2 * n_words <= metrics["word_chars"] <= 15 * n_words
        and 10 * metrics["n_symbols"] <= n_words
        and 10 * metrics["n_letter_words"] >= 7 * n_words
        and 2 * metrics["n_upper_words"] <= n_words
        and 10 * metrics["n_dup_lines"] <= 3 * n_lines
        and 10 * metrics["n_bullet_lines"] <= 9 * n_lines
        and 10 * metrics["n_ellipsis_lines"] <= 3 * n_lines
        and not metrics["n_placeholders"]
    )


def assert_valid_report(actual, rows):
    expected_flags = ((row[0], passes_all_rules(row[1])) for row in rows)
    assert counted((row.doc_id, row.kept) for row in actual) == counted(expected_flags)
    assert counted(row[:-1] for row in actual) == counted(
        (r[0], *compute_base_metrics(r[1])) for r in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_quality_metrics_on_edge_cases(spark, tmp_path):
    texts = [*FAILING_TEXTS.values(), "a\n\n \n \na\r\na\na <b> 5%"]
    rows = make_edge_case_rows() + [
        (1_000 + i, text, None) for i, text in enumerate(texts)
    ]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_valid_report(queries.quality_rules(spark, tmp_path).collect(), rows)


def test_each_rule_rejects_failing_text_regardless_of_rule_order(spark):
    texts = [*FAILING_TEXTS.values(), CLEAN_TEXT, " ".join(WORDS[:50])]
    docs = frame(spark, [(i, text, None) for i, text in enumerate(texts)])
    for rules in (PROSE_RULES, PROSE_RULES[::-1]):
        actual = sorted(Cascade(rules).apply(docs).collect())
        assert [row.rejected_by for row in actual] == [*FAILING_TEXTS, None, None]
        assert [row.kept for row in actual] == [False] * len(FAILING_TEXTS) + [
            True,
            True,
        ]


def test_tuning_puts_cheap_and_selective_rules_first(spark):
    texts = (
        [FAILING_TEXTS["shouting"]] * 30
        + [FAILING_TEXTS["placeholder"]] * 10
        + [CLEAN_TEXT] * 20
    )
    docs = frame(spark, [(i, text, None) for i, text in enumerate(texts)])
    tuned = Cascade(reported=["n_placeholders"]).tuned(docs)
    assert [rule.name for rule in tuned.rules[:2]] == ["placeholder", "shouting"]
    assert set(tuned.rules) == set(PROSE_RULES)


def test_later_rules_skip_rejected_documents(monkeypatch):
    seen = []

    def spy(texts):
        seen.extend(texts.strings.to_pylist())
        return np.zeros(len(texts.strings))

    monkeypatch.setitem(MEASURES, "spy", spy)
    Cascade([PROSE_RULES[0], Rule("spy", "spy")])._judge(
        pa.array(["short", CLEAN_TEXT, ""])
    )
    assert seen == [CLEAN_TEXT]


def test_empty_table_and_null_text(spark):
    for rows in ([], [(1, None, None)]):
        docs = frame(spark, rows)
        actual = Cascade(reported=list(MEASURES)).tuned(docs).apply(docs).collect()
        assert [row[2:-1] for row in actual] == [(*[0] * len(MEASURES), False)] * len(
            rows
        )


def test_query_agrees_with_quality_labels(sample_tables):
    actual = sample_tables.run(queries.quality_rules)
    assert_valid_report(actual, sample_tables.sql("FROM documents"))
    labels = dict(sample_tables.sql("SELECT doc_id, quality FROM labels"))
    for label in (0, 1):
        predictions = [
            row.kept
            for row in actual
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert predictions.count(label) > 0.97 * len(predictions)
