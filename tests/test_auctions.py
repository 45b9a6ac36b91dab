import math
from statistics import NormalDist

import numpy as np
import pytest
from emberkit.operators.learning.regression import fit_line_by_descent, line_mse
from emberkit.plans import auctions, auctions_sql
from emberkit.runtime import create_local_df
from tests.made_up import write_table
from tests.support import (
    Tables,
    assert_same_rows,
    group_by_key,
    predict_probabilities,
    logistic_objective,
    fit_logistic_regression,
    confusion_counts,
    text_of,
)


class ReferenceAuctionModels:
    """In-memory reference for the features, their chi-squared scores and the three models."""

    def __init__(self, tables: Tables):
        rows = tables.sql(
            f"SELECT auction_no, split = 'train', features, competitive, active "
            f"FROM ({auctions_sql.DUMMY_FEATURES}) JOIN auctions USING (auction_no) ORDER BY 1"
        )
        self.numbers, self.train, self.x, self.y = (
            np.array([r[i] for r in rows]) for i in range(4)
        )
        self.names = [
            *auctions.NUMERIC_COLUMNS,
            *sorted({name for row in rows for name in row[4]}),
        ]
        self.scores = [self._score(i) for i in range(len(self.names))]
        self.columns = {
            "all": list(range(len(self.names))),
            "single": [self.names.index("open_price")],
            "reduced": [i for i, score in enumerate(self.scores) if score[-1]],
        }

    def _score(self, feature_index: int) -> tuple:
        values = self.x[self.train, feature_index]
        labels = self.y[self.train]
        if values.min() < 0:
            return self.names[feature_index], None, None, False
        cells = [
            (values[labels == c].sum(), values.sum() * np.mean(labels == c))
            for c in (0, 1)
        ]
        chi2 = sum(
            (observed - expected) ** 2 / expected for observed, expected in cells
        )
        p_value = round(2 * NormalDist().cdf(-math.sqrt(chi2)), 4)
        return self.names[feature_index], chi2, p_value, p_value <= 0.05

    def examples(self, model: str) -> tuple[np.ndarray, np.ndarray]:
        return self.x[self.train][:, self.columns[model]], self.y[self.train]

    def chances(self, model: str) -> np.ndarray:
        theta = fit_logistic_regression(*self.examples(model))
        return predict_probabilities(self.x[~self.train][:, self.columns[model]], theta)


@pytest.fixture(scope="module")
def study(tables) -> ReferenceAuctionModels:
    return ReferenceAuctionModels(tables)


def test_ordered_split_accounts_for_every_auction(
    spark, tables, tmp_path, many_partitions
):
    tables.check(auctions.auction_ordered_split, auctions_sql.ORDERED_SPLIT, tmp_path)
    paths = [
        f"{tmp_path}/{name}" for name in ("train", "validation", "quarantine/auctions")
    ]
    written = spark.read.parquet(*paths).select("auction_no").collect()
    assert_same_rows(written, tables.sql("SELECT auction_no FROM auctions"))


def test_level_rates(tables):
    tables.check(auctions.auction_level_rates, auctions_sql.LEVEL_RATES)


def test_level_merge(tables):
    tables.check(auctions.auction_level_merge, auctions_sql.MERGED_LEVELS)


def test_dummy_features_and_feature_names(tables, study, tmp_path):
    tables.check(auctions.auction_dummy_features, auctions_sql.DUMMY_FEATURES, tmp_path)
    written = [
        line.split(",", 1)[1].strip('"') for line in text_of(tmp_path / "feature_names")
    ]
    assert written == ["feature", *study.names]


def test_chi2_scores(tables, study):
    assert_same_rows(
        tables.run(auctions.auction_chi2_scores), study.scores, tolerance=1e-7
    )


def test_weights_minimize_logistic_objective(tables, study):
    actual = group_by_key(tables.run(auctions.auction_model_weights))
    for model, columns in study.columns.items():
        weights = {feature: weight for feature, weight, _ in actual[model]}
        names = [study.names[i] for i in columns]
        theta = np.array([weights[name] for name in [*names, "intercept"]])
        examples = study.examples(model)
        min_loss = logistic_objective(*examples, fit_logistic_regression(*examples))
        assert logistic_objective(*examples, theta) == pytest.approx(min_loss, rel=1e-8)
        ranked_names = sorted(names, key=lambda name: (-abs(weights[name]), name))
        ranks = {feature: rank for feature, _, rank in actual[model]}
        assert ranks == {"intercept": None} | {
            name: i + 1 for i, name in enumerate(ranked_names)
        }


def test_model_report(tables, study):
    expected, labels = [], study.y[~study.train]
    for model, columns in study.columns.items():
        predictions = study.chances(model) > 0.5
        metrics = np.mean(predictions == labels), study.y.var(ddof=1), predictions.var()
        expected.append(
            (
                model,
                len(columns),
                len(labels),
                *confusion_counts(labels, predictions),
                *metrics,
            )
        )
    assert_same_rows(tables.run(auctions.auction_model_report), expected)


def test_single_class_training_set_produces_no_models(spark, tmp_path):
    rows = [(i, "Books", "US", 1, 1, "Mon", 2.0, 1.0, int(i > 7)) for i in range(10)]
    tables = Tables(spark, write_table(tmp_path, "auctions", rows))
    assert tables.run(auctions.auction_model_report) == []
    assert tables.run(auctions.auction_validation_scores) == []


def reference_gradient_descent(x: np.ndarray, y: np.ndarray) -> tuple:
    b, m, errors = 0.0, 0.0, [np.mean(y**2)]
    while len(errors) <= 1000 and (
        len(errors) < 3 or abs(errors[-1] - errors[-2]) > 0.0001
    ):
        residual = y - (m * x + b)
        b -= 0.0001 * (0.15 * b * b - 2 * residual.mean())
        m -= 0.0001 * (0.15 * m * m - 2 * (x * residual).mean())
        errors.append(np.mean((y - (m * x + b)) ** 2))
        if not np.isfinite(errors[-1]):
            return len(x), errors[0], len(errors) - 1, False, None, None, None
    converged = bool(abs(errors[-1] - errors[-2]) <= 0.0001)
    return len(x), errors[0], len(errors) - 1, converged, b, m, errors[-1]


def test_line_fit_matches_reference_gradient_descent(tables):
    points = tables.sql(
        "SELECT open_price, close_price FROM auctions WHERE isfinite(open_price + close_price)"
    )
    assert_same_rows(
        tables.run(auctions.line_fit_descent),
        [reference_gradient_descent(*np.array(points).T)],
    )


@pytest.mark.parametrize("scale", [0.1, 1e4], ids=["too slow", "overflows"])
def test_line_fit_reports_non_convergence(spark, scale):
    x = scale * np.array([1.0, 2.0, 4.0])
    y = np.array([3.0, 5.0, 8.0])
    points_df = create_local_df(spark, list(zip(x, y)), "x double, y double")
    with np.errstate(over="ignore"):
        expected = reference_gradient_descent(x, y)
    assert not expected[3]
    assert_same_rows(fit_line_by_descent(points_df, "x", "y").collect(), [expected])
    assert points_df.agg(line_mse("x", "y", 0, 0)).first()[0] == pytest.approx(
        expected[1]
    )
