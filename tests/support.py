"""Helpers for running queries and comparing their rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession


class Tables:
    """A directory of Parquet tables that can be queried from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, data_dir: Path):
        self.spark, self.folder = spark, str(data_dir)
        self._duckdb = duckdb.connect()
        for file in data_dir.glob("*.parquet"):
            self._duckdb.read_parquet(str(file)).create_view(file.stem)

    def sql(self, statement: str) -> list[tuple]:
        return self._duckdb.sql(statement).fetchall()

    def run(self, query: Callable[..., DataFrame], *out_dir: Path) -> list[Row]:
        return query(self.spark, self.folder, *out_dir).collect()

    def check(
        self, query: Callable[..., DataFrame], statement: str, *out_dir: Path
    ) -> list[Row]:
        """Assert that a Spark query returns the same columns and rows as a DuckDB statement."""
        result_df = query(self.spark, self.folder, *out_dir)
        expected = self._duckdb.sql(statement)
        assert result_df.columns == expected.columns
        rows = result_df.collect()
        assert_same_rows(rows, expected.fetchall())
        return rows


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def _sort_key(row: tuple) -> str:
    """Build a sort key from a row's non-float values, which must uniquely identify the row."""
    flattened = (
        x for value in row for x in (value if isinstance(value, list) else [value])
    )
    return " ".join(str(x) for x in flattened if not isinstance(x, float))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert that two sets of rows are equal in any order, with a tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert _is_close(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def group_by_key(rows: Iterable[tuple], width: int = 1) -> dict:
    """Group rows by their first ``width`` columns and collect the remaining values per key."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[:width])
        values = tuple(row[width:])
        groups[key if width > 1 else key[0]].append(
            values if len(values) > 1 else values[0]
        )
    return groups


def text_of(directory: Path) -> list[str]:
    """Read the lines of all Spark part files under ``directory``, in file order."""
    part_files = sorted(directory.rglob("part-*"))
    return [line for file in part_files for line in file.read_text().split("\n")[:-1]]


def l2_normalize(vectors) -> np.ndarray:
    vectors = np.array(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, theta: np.ndarray
) -> float:
    """Return summed log loss plus an L2 penalty on the weights; ``theta[-1]`` is the intercept."""
    margins = features @ theta[:-1] + theta[-1]
    return (np.logaddexp(0, margins) - labels * margins).sum() + theta[:-1] @ theta[
        :-1
    ] / 2


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize :func:`logistic_objective` with damped Newton steps and assert convergence."""
    design = np.column_stack([features, np.ones(len(features))])
    theta = np.zeros(design.shape[1])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    for _ in range(80):
        probs = predict_probabilities(features, theta)
        gradient = design.T @ (probs - labels) + penalty @ theta
        theta -= (
            np.linalg.solve(
                (design.T * probs * (1 - probs)) @ design + penalty, gradient
            )
            / 2
        )
    assert np.abs(gradient).max() < 1e-4
    return theta


def predict_probabilities(features: np.ndarray, theta: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features @ theta[:-1] + theta[-1])))


def confusion_counts(labels, predictions) -> tuple[int, ...]:
    """Return the confusion matrix counts as ``(tp, fn, fp, tn)``."""
    pairs = [
        (bool(label), bool(prediction))
        for label, prediction in zip(labels, predictions)
    ]
    return tuple(pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1), (0, 0)])
