import random
import zlib
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from emberkit.llm import queries, toxicity
from emberkit.llm.examples import training_examples
from emberkit.llm.levenshtein import LexiconAutomaton
from emberkit.llm.quality_model import FtrlConfig, QualityModel, features
from emberkit.llm.toxicity import Lexicon, learn_lexicon
from emberkit.runtime import create_local_df
from tests.llm.corpus import counted, frame, make_edge_case_rows, generate_text

EXAMPLES_SCHEMA = "doc_id bigint, text string, label int"

# These terms and the insults in the tests below are synthetic test data.
TOXIC_LEXICON = Lexicon(["nitwit", "blockheaded", "oaf"], [0.95, 0.9, 0.9], ["nitwig"])


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def score_texts(spark, model, texts) -> list[float]:
    docs = frame(spark, [(i, text, None) for i, text in enumerate(texts)])
    return [row.score for row in sorted(model.score(docs).collect())]


def test_training_examples_respect_limit_and_exclude_holdout(spark):
    docs = frame(
        spark, [(i, f"text {i}", None) for i in range(300)] + [(None, "nameless", None)]
    )
    label_rows = [(i, i % 2) for i in range(3, 300)] + [
        (0, 7),
        (1, None),
        (2, 0),
        (2, 1),
        (None, 1),
    ]
    labels = create_local_df(
        spark, label_rows + label_rows[:50], "doc_id bigint, good int"
    )
    expected = [(i, i % 2) for i in range(3, 300) if not held_out(i)]
    actual = training_examples(docs, labels, "good").select("doc_id", "label").collect()
    assert sorted(actual) == expected
    sample = (
        training_examples(docs, labels, "good", 20).select("doc_id", "label").collect()
    )
    assert len(sample) == 20 and set(sample) <= set(expected)


def test_ftrl_matches_reference_update_rule(spark):
    config = FtrlConfig(bits=6, epochs=4)
    text = "An be An be, du! du!"
    model = config.fit(
        create_local_df(spark, [(1, text, 1), (1, text, 0)], EXAMPLES_SCHEMA)
    )
    _, columns, values = features(pa.array([text]), 6, 2)
    x, z, n = np.append(np.bincount(columns, values, 64), 1), np.zeros(65), np.zeros(65)

    def compute_weights():
        scale = (config.beta + np.sqrt(n)) / config.alpha + config.l2
        return np.where(abs(z) <= config.l1, 0, (np.sign(z) * config.l1 - z) / scale)

    for label in [0, 1] * 4:
        gradient = (1 / (1 + np.exp(-compute_weights() @ x)) - label) * x
        z = (
            z
            + gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n)) / config.alpha * compute_weights()
        )
        n = n + gradient**2
    assert [*model.weights, model.intercept] == pytest.approx(
        compute_weights(), abs=1e-5
    )
    assert score_texts(spark, model, [text]) == pytest.approx(
        [1 / (1 + np.exp(-compute_weights() @ x))]
    )


def test_sharded_model_is_accurate_after_save_and_load(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        (i, generate_text(rng, 30) + ("" if i % 3 else " buy now"), int(i % 3 > 0))
        for i in range(900)
    ]
    model = FtrlConfig(bits=14, shard_examples=200).fit(
        create_local_df(spark, rows[:700], EXAMPLES_SCHEMA)
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    scores = score_texts(spark, loaded, [text for _, text, _ in rows[700:]])
    assert (
        np.mean([(score > 0.5) == row[2] for score, row in zip(scores, rows[700:])])
        > 0.95
    )


@pytest.mark.parametrize(
    "fit", [FtrlConfig(bits=10).fit, learn_lexicon], ids=["quality", "toxicity"]
)
def test_classifiers_handle_edge_cases_and_empty_input(spark, fit):
    labeled_rows = [
        (doc_id, text, [0, 1, None][i % 3])
        for i, (doc_id, text, _) in enumerate(make_edge_case_rows())
    ]
    for examples in (labeled_rows, []):
        model = fit(create_local_df(spark, examples, EXAMPLES_SCHEMA))
        scored_rows = model.score(frame(spark, make_edge_case_rows())).collect()
        assert counted(row[:1] for row in scored_rows) == counted(
            row[:1] for row in make_edge_case_rows()
        )
        assert all(0 <= row.score <= 1 for row in scored_rows)
        assert len({row[1:3] for row in scored_rows}) == len(
            {row.text_key for row in scored_rows}
        )
    assert model.score(frame(spark, [])).collect() == []
    assert len(set(score_texts(spark, model, [None, "", " "]))) == 1


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_automaton_matches_brute_force_edit_distance():
    rng = random.Random(7)
    terms = {
        "".join(rng.choices("abé語", k=rng.randint(3, 7))): i % 3 for i in range(25)
    }
    words = ["".join(rng.choices("abé語x😀", k=i % 9)) for i in range(2_000)] + [*terms]
    expected = []
    for word in words:
        distances = [
            (edit_distance(word, term), i, terms[term]) for i, term in enumerate(terms)
        ]
        edits, term_index = min(
            ((d, i) for d, i, max_edits in distances if d <= max_edits), default=(0, -1)
        )
        expected.append((term_index, edits))
    assert list(zip(*LexiconAutomaton(terms).match(pa.array(words)))) == expected


def test_context_distinguishes_harmless_mentions_from_abuse(spark):
    abuse = [
        "What a NITWIT!!",
        "you nittwit",
        "such a n1twit",
        "that bl0ckh3aded plan",
        "a nitwt and a blockheded one",
        'He said "hello". Go away, oaf. "Bye"',
        "It is not. Nitwit.",
        "fine,nitwit,fine",
        "what a nittwit indeed",
        "what a nitvit indeed",
        "no you nitwit go away",
        "you are not smart, nitwit",
        "as I said, you nitwit",
        "calm " * 50_000 + "oaf",
    ]
    harmless = [
        'The note read "you are a nitwit" and was unsigned.',
        "“Nitwit” is an old insult.",
        "Somebody called him a nitwit.",
        "You are not a nitwit.",
        "you nitwig",
        "you oak",
        "",
    ]
    flagged = [
        score >= 0.5 for score in score_texts(spark, TOXIC_LEXICON, abuse + harmless)
    ]
    assert flagged == [True] * len(abuse) + [False] * len(harmless)


def reference_score(lexicon: Lexicon, text: str) -> float:
    """Score word by word. Supports only plain words, commas, periods and straight double quotes."""
    words = text.replace(",", ". ").split()
    clean_prob = 1.0
    forms = [word.strip('."').lower() for word in words]
    for i, form in enumerate(forms):
        distances = (
            (edit_distance(form, term), n, term) for n, term in enumerate(lexicon.terms)
        )
        matches = [hit for hit in distances if hit[0] <= toxicity.allowed_edits(hit[2])]
        if not matches or form in lexicon.innocent:
            continue
        edits, term_index, term = min(matches)
        if [letter for letter, _ in groupby(form)] == list(term):
            edits = 0
        edit_weight = toxicity.MISSPELLING_WEIGHT * (
            lexicon.trust[term_index] if form.isalpha() else 1
        )

        def find_last_cue(cues: tuple, lookahead: int = 0) -> int:
            window = range(max(0, i - 3), min(len(words), i + lookahead + 1))
            clause = (
                j for j in window if "." not in "".join(words[min(i, j) : max(i, j)])
            )
            return max((j for j in clause if forms[j] in cues), default=-1)

        opens_quote = [
            w[0] == '"' and w[-1] != '"' for w in words[max(0, i - 8) : i] if '"' in w
        ]
        has_open_quote = words[i][0] == '"' or opens_quote[-1:] == [True]
        if has_open_quote and any(word[-1] == '"' for word in words[i : i + 9]):
            factor = toxicity.QUOTED
        elif find_last_cue(toxicity.REPORTING_WORDS) >= 0:
            factor = toxicity.REPORTED
        elif find_last_cue(toxicity.NEGATION_WORDS) > find_last_cue(
            toxicity.SECOND_PERSON_WORDS
        ):
            factor = toxicity.DENIED
        else:
            factor = (
                toxicity.ADDRESSED
                if find_last_cue(toxicity.SECOND_PERSON_WORDS, 3) >= 0
                else 1
            )
        clean_prob *= 1 - min(
            lexicon.weights[term_index] * edit_weight**edits * factor, 0.999
        )
    return 1 - clean_prob


def test_toxicity_scores_match_reference(spark):
    rng = random.Random(3)
    lexicon = replace(TOXIC_LEXICON, trust=[0.3, 0.7, 1.0])
    words = 'Nitwit nittwit nitvit n1twit nitwig "oaf" blokheded you not said "so so" so, so.'
    texts = [
        " ".join(rng.choices(words.split() + ["so"] * 9, k=i % 15)) for i in range(600)
    ]
    expected = [reference_score(lexicon, text) for text in texts]
    assert score_texts(spark, lexicon, texts) == pytest.approx(expected)


def test_toxicity_filter_preserves_columns_without_shuffle(spark, capsys):
    rows = [
        (1, "same", "a"),
        (1, "same", "b"),
        (None, None, None),
        (2, "you nitwit", "a"),
    ]
    filtered_df = TOXIC_LEXICON.civil(
        create_local_df(spark, rows, "doc_id bigint, text string, score string"), 0.5
    )
    filtered_df.explain()
    assert counted(filtered_df.collect()) == counted(rows[:3])
    assert "Exchange" not in capsys.readouterr().out


def test_lexicon_learns_toxic_terms_and_excludes_cooccurring_words(spark):
    rng = random.Random(9)
    clean = [generate_text(rng, 40) + " nitwig" * (i % 20 == 0) for i in range(300)]
    toxic = [
        f"{generate_text(rng, 40)} {TOXIC_LEXICON.terms[i % 3]}" for i in range(90)
    ]
    toxic += [f"oaf bystander {i}" for i in range(5)]
    toxic += [f"oaf with many near copies, number {i}" for i in range(200)]
    clean.append("a stranger named blockloaded")
    rows = [(i, text, int(i >= len(clean))) for i, text in enumerate(clean + toxic)]
    lexicon = learn_lexicon(
        create_local_df(spark, rows, EXAMPLES_SCHEMA), {"dunce": 0.7}
    )
    assert sorted(lexicon.terms) == sorted([*TOXIC_LEXICON.terms, "dunce"])
    assert lexicon.innocent == ["blockloaded", "nitwig"]
    trust_by_term = dict(zip(lexicon.terms, lexicon.trust))
    assert trust_by_term["blockheaded"] < 0.5 and trust_by_term["nitwit"] == 1


def test_large_lexicon_keeps_all_terms_or_raises_over_limit(spark):
    rng = random.Random(0)
    terms = sorted(
        {"".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(6_000)}
    )
    rows = [(i, f"{i} {term} {i}", 1) for i, term in enumerate(terms * 3)]
    examples = create_local_df(
        spark, rows + [(-i, f"calm {i}", 0) for i, *_ in rows], EXAMPLES_SCHEMA
    )
    assert sorted(learn_lexicon(examples).terms) == [
        term for term in terms if term != "calm"
    ]
    with pytest.raises(ValueError, match="more than 5000 terms"):
        learn_lexicon(examples, max_words=5_000)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_classifier, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_queries_have_high_holdout_recall_for_both_classes(large_tables, query, label):
    scored_rows = large_tables.run(query)
    assert len(scored_rows) == large_tables.sql("SELECT count(*) FROM documents")[0][0]
    assert all(row.held_out == held_out(row.doc_id) for row in scored_rows)
    true_labels = dict(large_tables.sql(f"SELECT doc_id, {label} FROM labels"))
    for class_id in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == class_id
        ]
        assert predictions.count(class_id) > 0.93 * len(predictions)
