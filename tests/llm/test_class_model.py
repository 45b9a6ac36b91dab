import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from emberkit.llm import queries
from emberkit.llm.class_gains import exchange_gains, log_likelihood
from emberkit.llm.class_model import ClassModel, fit_class_model
from emberkit.llm.token_blocks import END_TOKEN, TokenBlocks
from emberkit.llm.word_classes import RARE_CLASS
from tests.llm.corpus import frame, make_edge_case_rows, split_words
from tests.support import assert_same_rows


def tokenize(text: str | None) -> list[str]:
    return [*split_words((text or "").encode().lower().decode()), END_TOKEN]


def count_class_bigrams(tokens, word_to_class, width: int) -> np.ndarray:
    bigrams = np.zeros((width, width))
    for a, b in pairwise([tokens[-1], *tokens]):
        bigrams[word_to_class[a], word_to_class[b]] += 1
    return bigrams


def reference_scores(rows, train_rows, word_to_class: dict, width: int) -> list[tuple]:
    """Score token by token from recomputed counts, reusing only the library's class assignments."""
    tokens = [token for row in train_rows for token in tokenize(row[1])]
    counts = Counter(tokens)
    bigrams = count_class_bigrams(tokens, word_to_class, width)
    totals = bigrams.sum(axis=0)
    successors = np.count_nonzero(bigrams, axis=1).clip(1)

    def bigram_prob(prev_token: str, token: str) -> float:
        a, b = (word_to_class.get(word, RARE_CLASS) for word in (prev_token, token))
        class_prior = (totals[b] + (b == RARE_CLASS)) / (len(tokens) + 1)
        transition = (bigrams[a, b] + successors[a] * class_prior) / (
            totals[a] + successors[a]
        )
        if b == RARE_CLASS:
            return transition * max(counts[token] - 0.5, 0.5) / (totals[b] + 0.5)
        return transition * counts[token] / totals[b]

    scores = []
    for doc_id, text, _ in rows:
        doc = tokenize(text)
        baseline = sum(
            math.log10((counts[t] + 1) / (len(tokens) + len(counts) + 1)) for t in doc
        )
        score = sum(
            math.log10(bigram_prob(*pair)) for pair in pairwise([END_TOKEN, *doc])
        )
        num_known = sum(token in counts for token in doc)
        scores.append(
            (doc_id, len(doc), num_known, baseline, score, 10 ** (-score / len(doc)))
        )
    return scores


@pytest.fixture(scope="module")
def model(spark) -> ClassModel:
    return fit_class_model(
        frame(spark, make_edge_case_rows()), classes=5, min_count=3, sweeps=1
    )


def test_exchange_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    tokens = (rng.random(400) ** 3 * 30).astype(int)
    word_to_class = rng.integers(0, 5, 30)
    bigrams = count_class_bigrams(tokens, range(30), 30)
    one_hot = np.eye(6)[word_to_class]
    diag = bigrams.diagonal()
    off_diag = bigrams * (1 - np.eye(30))
    counts = count_class_bigrams(tokens, word_to_class, 6)
    gains = exchange_gains(
        counts, word_to_class, off_diag @ one_hot, off_diag.T @ one_hot, diag
    )
    for word, target in np.ndindex(gains.shape):
        new_counts = count_class_bigrams(
            tokens, np.where(np.arange(30) == word, target, word_to_class), 6
        )
        delta = log_likelihood(new_counts) - log_likelihood(counts)
        assert gains[word, target] == pytest.approx(delta, abs=1e-8)


@pytest.mark.parametrize(
    "block_bytes", [1 << 23, 9_000], ids=["whole texts", "cut texts"]
)
def test_scores_match_brute_force(spark, model, block_bytes):
    rows = [
        *make_edge_case_rows(),
        (7_000, "Never SEEN É before", None),
        (7_001, "an" + " " * 30_000, None),
    ]
    word_to_class = {row.word: row["class"] for row in model.words.collect()}
    actual = model.score(frame(spark, rows), block_bytes).drop("text_key").collect()
    assert_same_rows(
        actual, reference_scores(rows, make_edge_case_rows(), word_to_class, 7)
    )


def test_probabilities_sum_to_one(model):
    _, counts, classes = map(np.array, zip(*model.words.collect()))
    num_oov = model.counts.rare + 1
    counts = np.append(counts, [0] * num_oov)
    classes = np.append(classes, [RARE_CLASS] * num_oov)
    probs = model.counts.transitions()[:, classes] * model.counts.emissions(
        counts, classes
    )
    assert probs.min() > 0 and probs.sum(axis=1) == pytest.approx(1)


def test_model_is_invariant_to_tile_and_block_size(spark, model, limit_tasks):
    limit_tasks(250)
    docs = frame(spark, make_edge_case_rows()[::-1])
    refitted = fit_class_model(
        docs, classes=5, min_count=3, sweeps=1, block_bytes=9_000
    )
    assert refitted.counts == model.counts
    assert sorted(refitted.words.collect()) == sorted(model.words.collect())


def test_exchange_recovers_parts_of_speech_with_skewed_word_frequencies(
    spark, limit_tasks
):
    # Synthetic language in which a single word accounts for a third of all tokens.
    rng = random.Random(0)
    pos_tags = ("adj", "noun", "verb", "adverb")

    def generate_sentence() -> str:
        return "the {} {} the {} {}".format(
            *(f"{tag}_{rng.randrange(12)}" for tag in pos_tags)
        )

    rows = [
        (i, " ".join(generate_sentence() for _ in range(8)), None) for i in range(200)
    ]
    limit_tasks(300)
    fitted = fit_class_model(frame(spark, rows), classes=12)
    word_to_class = {row.word: row["class"] for row in fitted.words.collect()}
    class_tag_pairs = {
        (class_id, word.split("_")[0]) for word, class_id in word_to_class.items()
    }
    assert len(class_tag_pairs) == len(set(word_to_class.values()))
    tokens = [token for row in rows for token in tokenize(row[1])]
    assert (count_class_bigrams(tokens, word_to_class, 14) == fitted.counts.pairs).all()


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = ClassModel.load(spark, str(tmp_path / "model"))
    assert loaded.counts == model.counts
    assert sorted(loaded.words.collect()) == sorted(model.words.collect())


def test_empty_tables(spark, model):
    assert model.score(frame(spark, [])).collect() == []
    empty_model = fit_class_model(frame(spark, []), sweeps=1)
    (row,) = empty_model.score(frame(spark, [(1, "two words", None)])).collect()
    assert row[2:] == (3, 0, 0.0, 0.0, 1.0)


def test_tokens_are_never_shuffled(spark, model, capsys):
    vocab = model.words.withColumnRenamed("count", "value")
    TokenBlocks(frame(spark, make_edge_case_rows())).map(
        vocab, 0, print, "x int"
    ).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    assert any("Bucketed: true" in node and "codes" in node for node in plan_nodes)
    assert not any("Exchange" in node and "codes" in node for node in plan_nodes)


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(sample_tables):
    texts = dict(sample_tables.sql("SELECT doc_id, text FROM documents"))
    test_ids = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for i in texts.keys() - test_ids for token in tokenize(texts[i])
    )
    actual = sample_tables.run(queries.class_model_scores)
    total = counts.total()
    expected = []
    for doc_id, text in texts.items():
        freqs = np.array([counts[token] for token in tokenize(text)])
        baseline = np.log10((freqs + 1) / (total + len(counts) + 1)).sum()
        expected.append(
            (
                doc_id,
                doc_id in test_ids,
                len(freqs),
                np.count_nonzero(freqs),
                total,
                baseline,
            )
        )
    assert_same_rows([row[:6] for row in actual], expected)
    assert (
        np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.85
    )
