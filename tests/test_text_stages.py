from collections import Counter
from datetime import datetime
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from emberkit.plans import sentiment
from tests.made_up import write_table
from tests.support import Tables, predict_probabilities, fit_logistic_regression


@pytest.fixture(scope="module")
def posts(tables) -> dict[str, list]:
    """Return ``(body, words, label, fold)`` rows per split, in three folds stratified by label."""
    posts_by_split = {"train": [], "test": []}
    label_counts = Counter()
    for _, split, label, body in tables.sql(
        "SELECT DISTINCT post_id, split, label, body FROM posts "
        "WHERE split IN ('train', 'test') AND label IN ('pos', 'neg') ORDER BY post_id"
    ):
        if words := {word.lower() for word in (body or "").split() if len(word) >= 3}:
            posts_by_split[split].append(
                (body, words, int(label == "pos"), label_counts[split, label] % 3)
            )
            label_counts[split, label] += 1
    return posts_by_split


@pytest.fixture(scope="module")
def stop_words(tables) -> set[str]:
    return {
        line
        for (line,) in tables.sql(
            "SELECT line FROM word_lists WHERE list_name = 'stop'"
        )
    }


@pytest.fixture(scope="module")
def tuned(tables, tmp_path_factory) -> tuple[list, str]:
    output_dir = tmp_path_factory.mktemp("tuned")
    return (
        tables.run(sentiment.sentiment_model_tuning, output_dir),
        f"{output_dir}/models",
    )


def plain_outcome(
    model: str, share: Decimal, train: list, test: list, stop: set
) -> tuple:
    """Fit a reference model on ``train``; count its features and correct ``test`` predictions."""
    doc_freq = Counter(
        (word, label) for _, words, label, _ in train for word in words - stop
    )
    label_counts = Counter(label for _, _, label, _ in train)
    features = [
        word
        for word in {word for word, _ in doc_freq}
        if any(doc_freq[word, label] >= share * label_counts[label] for label in (0, 1))
        and max(doc_freq[word, 0], doc_freq[word, 1])
        >= 2 * min(doc_freq[word, 0], doc_freq[word, 1])
    ]
    x_train, x_test = (
        np.array([[word in post[1] for word in features] for post in split], float)
        for split in (train, test)
    )
    y_train, y_test = (np.array([post[2] for post in split]) for split in (train, test))
    if model == "logistic":
        y_pred = (
            predict_probabilities(x_test, fit_logistic_regression(x_train, y_train))
            > 0.5
        )
    else:
        word_probs = [
            (x_train[y_train == label].sum(axis=0) + 1) / (label_counts[label] + 2)
            for label in (0, 1)
        ]
        neg_loglik, pos_loglik = (
            x_test @ np.log(p) + (1 - x_test) @ np.log(1 - p) for p in word_probs
        )
        y_pred = (
            pos_loglik - neg_loglik + np.log(label_counts[1] / label_counts[0]) > 1e-9
        )
    return len(features), (y_pred == y_test).sum()


def test_tuning_matches_fitting_each_fold_from_scratch(tuned, posts, stop_words):
    rows, (train, test) = tuned[0], posts.values()
    assert len({row[:2] for row in rows}) == len(rows) == 6
    for row in rows:
        evaluate = partial(plain_outcome, row.model, row.min_share, stop=stop_words)
        for fold in range(3):
            fold_val, fold_train = (
                [p for p in train if (p[3] == fold) == held_out]
                for held_out in (True, False)
            )
            assert row.fold_documents[fold] == len(fold_val)
            assert (row.fold_features[fold], row.fold_correct[fold]) == evaluate(
                fold_train, fold_val
            )
        assert row.mean_accuracy == pytest.approx(np.divide(row[4], row[2]).mean())
        candidates = [other for other in rows if other.model == row.model]
        best = max(
            candidates,
            key=lambda candidate: (
                round(candidate.mean_accuracy, 9),
                candidate.min_share,
            ),
        )
        accuracy = pytest.approx(evaluate(train, test)[1] / len(test))
        assert row[-2:] == ((True, accuracy) if row == best else (False, None))


def test_saved_pipeline_gives_same_predictions_for_stream_and_batch(
    spark, tuned, tmp_path
):
    # Synthetic messages.
    (tmp_path / "messages.txt").write_text("good1 good2 good3\nbad1 bad2 bad3\n")
    pipeline_model = PipelineModel.load(f"{tuned[1]}/logistic")
    stream_df = pipeline_model.transform(
        spark.readStream.text(str(tmp_path)).toDF("body")
    )
    writer = stream_df.writeStream.format("memory").queryName("labelled")
    writer.trigger(availableNow=True).start().awaitTermination()
    batch_df = pipeline_model.transform(spark.read.text(str(tmp_path)).toDF("body"))
    assert sorted(spark.table("labelled").collect()) == sorted(batch_df.collect())


@pytest.mark.parametrize(
    "folds, expected", [(3, 0), (2, 2)], ids=["too few posts", "no features"]
)
def test_tuning_handles_uninformative_training_data(spark, tmp_path, folds, expected):
    # Synthetic posts, all with the same text.
    rows = [
        (
            i,
            1,
            datetime(2024, 1, 1),
            None,
            "train",
            ("pos", "neg")[i % 2],
            "same text",
            None,
        )
        for i in range(4)
    ]
    tables = Tables(
        spark, write_table(write_table(tmp_path, "posts", rows), "word_lists", [])
    )
    results = tables.run(
        partial(sentiment.sentiment_model_tuning, shares=[0.0001], folds=folds)
    )
    expected_row = Decimal("0.0001"), [2, 2], [0, 0], [1, 1], 0.5, True, None
    assert [row[1:] for row in results] == [expected_row] * expected
