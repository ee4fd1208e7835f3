"""Least squares from moments: Spark aggregates the rows, and only 4 x 4 systems are solved in Python.

MLlib's regression is not used because features are often constant or collinear while there are few deliveries,
and it does not return the minimum-norm solution in that case. Moments can also be merged across days.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    udf,
)

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Variances and eigenvalues below these relative tolerances are floating-point noise and treated as zero.
_ZERO_VARIANCE_TOLERANCE = 1e-14
_COLLINEARITY_TOLERANCE = 1e-12


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def compute_moments(
    df: DataFrame, variables: Sequence[str], *group_by: str | Column
) -> DataFrame:
    """Compute the row count ``n``, the ``means`` and the upper triangle of the ``covariances`` per group."""
    means = ", ".join(f"avg({name})" for name in variables)
    covariances = ", ".join(
        f"covar_pop({variables[i]}, {variables[j]})"
        for i, j in _upper_triangle_indices(len(variables))
    )
    moments = df.groupBy(*group_by).agg(
        expr("count(*) AS n"),
        expr(f"array({means}) AS means"),
        expr(f"array({covariances}) AS covariances"),
    )
    return moments.where("n > 0")


def cumulative_moments(moments: DataFrame, num_vars: int, *order_by: str) -> DataFrame:
    """Merge each row of moments over ``num_vars`` variables with all preceding rows, sorted by ``order_by``.

    A negative ``n`` retracts observations, and a row without moments receives the running result. Uses the
    weighted Welford update to avoid the precision loss of raw sums of squares. ``moments`` is pre-aggregated
    (for example, one row per day), so it is small enough for an unpartitioned window.
    """
    running_window = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    totals = moments.withColumns(
        {"pooled": coalesce(F.sum("n").over(running_window), lit(0))}
        | {
            f"total_{i}": F.sum(expr(f"n * means[{i}]")).over(running_window)
            for i in range(num_vars)
        }
    )

    def covariance(cov_idx: int, i: int, j: int) -> Column:
        old_mean_delta = (
            f"means[{i}] - try_divide(total_{i} - n * means[{i}], pooled - n)"
        )
        new_mean_delta = f"means[{j}] - try_divide(total_{j}, pooled)"
        comoment_delta = f"n * (covariances[{cov_idx}] + coalesce(({old_mean_delta}) * ({new_mean_delta}), 0))"
        return try_divide(F.sum(expr(comoment_delta)).over(running_window), "pooled")

    cumulative = totals.withColumns(
        {
            "n": col("pooled"),
            "means": array(
                *(try_divide(f"total_{i}", "pooled") for i in range(num_vars))
            ),
            "covariances": array(
                *(
                    covariance(idx, *pair)
                    for idx, pair in enumerate(_upper_triangle_indices(num_vars))
                )
            ),
        }
    )
    return cumulative.select(*moments.columns)


def sufficient_stat_deltas(
    features: Sequence[str], label: str, old_label: str
) -> list[Column]:
    """Return the deltas to the sufficient statistics when a row's label changes from ``old_label`` to ``label``.

    A null label means the row is not in the training set. The statistics are the upper triangle of X'X (X includes
    an intercept, so the first entry is the row count), X'y, and the sums of squares of all feature values ever added
    or removed, which bound the rounding errors of the others.
    """
    terms = ["1D", *features]
    weight = f"(int({label} IS NOT NULL) - int({old_label} IS NOT NULL))"
    xtx = [
        f"{weight} * {terms[i]} * {terms[j]}"
        for i, j in _upper_triangle_indices(len(terms))
    ]
    xty = [
        f"{term} * (coalesce({label}, 0) - coalesce({old_label}, 0))" for term in terms
    ]
    error_scale = [f"abs({weight}) * {name} * {name}" for name in features]
    return [expr(delta) for delta in (*xtx, *xty, *error_scale)]


def solve(means: Sequence[float], covariances: Sequence[float]) -> list[float]:
    """Return the least squares intercept and slopes for predicting the last variable from the others.

    For a rank-deficient system, the slopes with the minimum Euclidean norm are returned.
    """
    return _solve(
        np.array([means]),
        _to_symmetric_matrices(np.array([covariances]), len(means))[:, :-1],
        0.0,
    )[0].tolist()


def solve_from_moments() -> Column:
    """Return a column that applies ``solve`` to each row of moments."""
    return udf(solve, "array<double>", useArrow=True)("means", "covariances")


def solve_from_sums(sums: Column, num_features: int) -> Column:
    """Like ``solve``, but from each row's summed ``sufficient_stat_deltas``. Returns null for null input."""

    @arrow_udf("array<double>")
    def solve_batch(batch: pa.Array) -> pa.Array:
        totals = (
            batch.flatten()
            .to_numpy()
            .reshape(
                -1,
                len(_upper_triangle_indices(num_features + 1)) + 2 * num_features + 1,
            )
        )
        xtx, xty, error_scale = np.split(
            totals / totals[:, :1], [-2 * num_features - 1, -num_features], axis=1
        )
        moments = np.dstack((_to_symmetric_matrices(xtx, num_features + 1), xty))
        means = moments[:, 0, 1:]
        coefs = _solve(
            means,
            moments[:, 1:, 1:] - means[:, :-1, None] * means[:, None],
            _ZERO_VARIANCE_TOLERANCE * error_scale,
        )
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        return pa.array(coefs.tolist(), batch.type).take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )

    return solve_batch(sums)


def _to_symmetric_matrices(upper_triangles: np.ndarray, size: int) -> np.ndarray:
    matrices, (i, j) = np.empty((len(upper_triangles), size, size)), np.triu_indices(
        size
    )
    matrices[:, i, j] = matrices[:, j, i] = upper_triangles
    return matrices


def _solve(
    means: np.ndarray, covariances: np.ndarray, variance_error: np.ndarray | float
) -> np.ndarray:
    """Solve a batch of systems. ``covariances`` has a row per feature; ``variance_error`` is a rounding error bound."""
    cov_xx = covariances[:, :, :-1]
    cov_xy = covariances[:, :, -1]
    variances = cov_xx.diagonal(axis1=1, axis2=2)
    has_variance = (
        variances > _ZERO_VARIANCE_TOLERANCE * (1 + means[:, :-1] ** 2) + variance_error
    )
    scale = np.sqrt(np.where(has_variance, variances, 1))
    inv_scale = has_variance / scale

    # Determine the rank from the correlation matrix so that it does not depend on the features' units.
    eigvals, eigvecs = np.linalg.eigh(
        cov_xx * inv_scale[:, :, None] * inv_scale[:, None]
    )
    is_nonzero = eigvals > _COLLINEARITY_TOLERANCE + (
        variance_error * inv_scale**2
    ).sum(axis=1, keepdims=True)
    projections = np.einsum("nij,ni->nj", eigvecs, cov_xy * inv_scale) / np.where(
        is_nonzero, eigvals, np.inf
    )
    slopes = np.einsum("nij,nj->ni", eigvecs, projections) * inv_scale
    singular = ~is_nonzero.all(axis=1)
    null_space = (eigvecs * ~is_nonzero[:, None] / scale[:, :, None])[singular]
    slopes[singular] -= (
        np.einsum(
            "nij,nj->ni", null_space @ np.linalg.pinv(null_space), slopes[singular]
        )
        * has_variance[singular]
    )
    return np.column_stack(
        (means[:, -1] - (slopes * means[:, :-1]).sum(axis=1), slopes)
    )
