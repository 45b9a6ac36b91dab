import numpy as np
import pytest

from emberkit.operators.prices.kernel import (
    approximate_kernel_estimates,
    kernel_estimates,
)
from emberkit.plans import prices, prices_sql, streams
from emberkit.sources.tables import read_table
from tests.made_up import write_table
from tests.support import assert_same_rows, group_by_key


@pytest.fixture(scope="module")
def blended(tables) -> tuple[list, list]:
    """Compute the expected forecasts and report from the SQL estimates with NumPy least squares."""
    samples = tables.sql(f"""
        SELECT symbol, split, sample_no, list(estimate ORDER BY horizon), arg_max(y, horizon)
        FROM ({prices_sql.KERNEL_ESTIMATES})
        JOIN price_windows USING (symbol, split, horizon, sample_no)
        WHERE horizon IN (90, 180, 360) GROUP BY ALL HAVING count(estimate) = 3
        """)
    samples = group_by_key(samples, 2)
    forecasts = []
    report = []
    for (symbol,) in tables.sql("SELECT DISTINCT symbol FROM price_windows"):
        train = samples[symbol, "train2"]
        test = samples[symbol, "test"]
        coefs = None
        design_matrix = np.array([[1, *estimates] for _, estimates, _ in train])
        if train and np.linalg.matrix_rank(design_matrix, tol=1e-9) == 4:
            coefs = np.linalg.lstsq(design_matrix, [actual for *_, actual in train])[
                0
            ].tolist()
        symbol_forecasts = [
            (symbol, n, *x, y, coefs and float(np.dot(coefs, [1, *x])))
            for n, x, y in test
        ]
        mse = (
            np.mean([(y - y_pred) ** 2 for *_, y, y_pred in symbol_forecasts])
            if coefs and symbol_forecasts
            else None
        )
        forecasts += symbol_forecasts
        report.append((symbol, len(train), len(test), *(coefs or [None] * 4), mse))
    return forecasts, report


def test_validation_keeps_or_quarantines_every_window(spark, tables, tmp_path):
    counts = tables.check(
        prices.price_window_validation, prices_sql.WINDOW_STATUS_COUNTS, tmp_path
    )
    usable_count = sum(row.windows for row in counts if row.status == "usable")
    assert spark.read.parquet(f"{tmp_path}/windows").count() == usable_count
    assert (tmp_path / "windows/split=test/horizon=90").is_dir()


@pytest.mark.parametrize("task_rows", [1_000_000, 6])
def test_kernel_estimates_match_sql_across_tile_sizes(tables, limit_tasks, task_rows):
    limit_tasks(task_rows)
    tables.check(prices.price_kernel_estimates, prices_sql.KERNEL_ESTIMATES)


@pytest.mark.parametrize("task_rows", [1_000_000, 6])
def test_similar_windows_match_sql_across_tile_sizes(tables, limit_tasks, task_rows):
    limit_tasks(task_rows)
    tables.check(prices.price_similar_windows, prices_sql.SIMILAR_WINDOWS)


def test_approximation_is_exact_for_short_histories(tables):
    tables.check(prices.price_kernel_estimates_approx, prices_sql.KERNEL_ESTIMATES)


def test_approximation_is_within_tolerance_for_long_histories(
    spark, tmp_path, limit_tasks
):
    rng = np.random.default_rng(0)
    latent_factors = rng.normal(size=(4200, 12)) * rng.uniform(0, 1, (4200, 1))
    changes = latent_factors @ rng.normal(size=(12, 90)) + rng.normal(size=(4200, 90))
    y = latent_factors[:, 0] + np.abs(latent_factors[:, 1]) + rng.normal(0, 0.2, 4200)
    splits = ["test"] * 200 + ["train1"] * 4000
    rows = [
        (i, "S", split, 90, changes[i].tolist(), y[i]) for i, split in enumerate(splits)
    ]
    windows_df = read_table(
        spark, str(write_table(tmp_path, "price_windows", rows)), "price_windows"
    )
    limit_tasks(1500)
    current_and_history = prices.split_current_and_history(windows_df, "test")
    exact, approximate = (
        sorted(f(*current_and_history).collect())
        for f in (kernel_estimates, approximate_kernel_estimates)
    )
    assert [row[:5] for row in approximate] == [row[:5] for row in exact]
    errors = [abs(a.estimate - b.estimate) for a, b in zip(exact, approximate)]
    assert 0 < np.quantile(errors, 0.95) <= 0.1 * y[200:].std()


def test_forecast(tables, blended):
    assert_same_rows(
        tables.run(prices.price_change_forecast), blended[0], tolerance=1e-7
    )


def test_model_report(tables, blended):
    assert_same_rows(tables.run(prices.price_model_report), blended[1], tolerance=1e-7)


def test_stream_forecast_matches_batch_forecast(tables, blended):
    expected = [
        (symbol, sample_no, predicted)
        for symbol, sample_no, *_, predicted in blended[0]
    ]
    assert_same_rows(
        tables.run(streams.stream_price_forecast), expected, tolerance=1e-7
    )


def test_sliding_windows(tables, many_partitions):
    tables.check(prices.series_sliding_windows, prices_sql.SLIDING_WINDOWS)
