"""Linear regression in a single pass over the data, using only its first and second moments."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, covar_pop, var_pop, when

from emberkit.functions.arrays import to_list_array, to_matrix
from emberkit.functions.numbers import is_finite
from emberkit.functions.vectors import all_finite, dot
from emberkit.runtime import create_local_df

# A predictor is constant if its standard deviation is below this fraction of its mean, and
# predictors are collinear if their correlation matrix has an eigenvalue below this value.
_SINGULARITY_TOLERANCE = 1e-12


def _solve_normal_equations(covariances: pa.Array, means: pa.Array) -> pa.Array:
    """Solve flattened ``[cov(x, x) | cov(x, y)]`` systems for the weights; NaN if singular."""
    flattened = to_matrix(covariances)
    num_predictors = math.isqrt(flattened.shape[1])
    systems = flattened.reshape(-1, num_predictors, num_predictors + 1)
    stddevs = np.sqrt(np.einsum("nii->ni", systems[:, :, :num_predictors]))
    scales = 1 / np.where(
        stddevs > _SINGULARITY_TOLERANCE * np.abs(to_matrix(means)), stddevs, np.inf
    )
    correlations = np.nan_to_num(
        systems[:, :, :num_predictors] * scales[:, :, None] * scales[:, None, :]
    )
    is_full_rank = np.linalg.eigvalsh(correlations)[:, 0] > _SINGULARITY_TOLERANCE
    weights = np.full((len(flattened), num_predictors), np.nan)
    targets = systems[:, :, num_predictors:] * scales[:, :, None]
    weights[is_full_rank] = np.linalg.solve(
        correlations[is_full_rank], targets[is_full_rank]
    )[:, :, 0]
    return to_list_array(weights * scales)


def fit_least_squares(
    df: DataFrame, by: Sequence[str], predictors: Sequence[str], target: str
) -> DataFrame:
    """Fit ordinary least squares per group and return ``(*by, rows, intercept, weights)``.

    The intercept and the weights are null where the fit is not unique.
    """
    covariances = [
        covar_pop(x, other) for x in predictors for other in [*predictors, target]
    ]
    moments = df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        avg(target).alias("level"),
        array(*[avg(x) for x in predictors]).alias("means"),
        array(*covariances).alias("covariances"),
    )
    solve_udf = arrow_udf(_solve_normal_equations, "array<double>")
    solutions = moments.withColumn("solved", solve_udf("covariances", "means"))
    has_unique_fit = (col("rows") > len(predictors)) & all_finite("solved")
    return solutions.withColumn("weights", when(has_unique_fit, col("solved"))).select(
        *by,
        "rows",
        (col("level") - dot("weights", "means")).alias("intercept"),
        "weights"
    )


def linear_prediction(predictors: Sequence[str]) -> Column:
    """Return the predicted value for rows joined to the result of :func:`fit_least_squares`."""
    terms = (col("weights")[i] * col(name) for i, name in enumerate(predictors))
    return sum(terms, col("intercept"))


def _run_gradient_descent(
    moments: Row,
    learning_rate: float,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> tuple:
    """Optimize from b = m = 0 and return ``(start_error, updates, converged, b, m, error)``."""
    _, mean_x, mean_y, var_x, var_y, covariance = moments

    def compute_mse(b: float, m: float) -> float:
        offset = mean_y - m * mean_x - b
        return offset * offset + abs(var_y - 2 * m * covariance + m * m * var_x)

    b = m = 0.0
    start_error = error = compute_mse(b, m)
    for iteration in range(1, max_iterations + 1):
        mean_residual = mean_y - m * mean_x - b
        mean_x_residual = covariance - m * var_x + mean_x * mean_residual
        b -= learning_rate * (penalty * b * b - 2 * mean_residual)
        m -= learning_rate * (penalty * m * m - 2 * mean_x_residual)
        previous_error, error = error, compute_mse(b, m)
        if not math.isfinite(error):
            return start_error, iteration, False, None, None, None
        if iteration > 1 and abs(error - previous_error) <= tolerance:
            return start_error, iteration, True, b, m, error
    return start_error, max_iterations, False, b, m, error


def fit_line_by_descent(
    points: DataFrame,
    x: str,
    y: str,
    learning_rate: float = 0.0001,
    penalty: float = 0.15,
    tolerance: float = 0.0001,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit ``y = m * x + b`` to the finite points by penalised gradient descent.

    ``penalty`` times the square of each parameter is added to its gradient. The fit converges once
    an update changes the mean squared error by at most ``tolerance``. If the error overflows,
    ``b``, ``m`` and ``error`` are null. Returns one row, or none if there are no finite points.
    """
    finite_points = points.filter(is_finite(x) & is_finite(y))
    moments = finite_points.agg(
        F.count("*"), avg(x), avg(y), var_pop(x), var_pop(y), covar_pop(x, y)
    ).first()
    count = moments[0]
    return create_local_df(
        points.sparkSession,
        (
            [
                (
                    count,
                    *_run_gradient_descent(
                        moments, learning_rate, penalty, tolerance, max_iterations
                    ),
                )
            ]
            if count
            else []
        ),
        "points bigint, start_error double, updates int, converged boolean, "
        "b double, m double, error double",
    )


def line_mse(x: str, y: str, b: float, m: float) -> Column:
    """Return an aggregate expression for the mean squared error of ``y = m * x + b``."""
    return avg((col(y) - (m * col(x) + b)) ** 2)
