"""Per-group minimum covariance determinant (MCD) estimation, without subsampling.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen, "A Fast Algorithm for the
Minimum Covariance Determinant Estimator" (1999), initialised from medians and quartiles. Each step
needs the moments of the half of a group closest to the current centre. To avoid sorting the group,
one aggregation sums moments into narrow distance buckets (the ``shell`` column), and the nearest
buckets are combined. This reduces any group to at most a few hundred rows before the shuffle.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.operators.lookups import LookupTable

SHELLS_PER_E = 24
GRID_STEPS_PER_RESOLUTION = 4
NORMAL_QUARTILE = 0.6745
REWEIGHTING_QUANTILE = 0.975
CONVERGED_GAIN = 0.01

_ESTIMATE = "group string, centre array<double>, whitening array<double>, log_det double, gain double"


def fit_mcd(
    points: DataFrame,
    resolutions: Sequence[float],
    min_points: int,
    max_steps: int = 30,
) -> LookupTable:
    """Fit a reweighted MCD estimate of ``x`` per non-null ``group`` of at least ``min_points`` rows.

    ``resolutions`` gives the spread considered negligible in each dimension. Its square is added to
    the variance, which keeps the covariance non-singular when a feature is constant for half of a
    group or half of the rows are duplicates. Iteration stops once all log determinants converge.
    """
    estimates = LookupTable(
        _init_from_quartiles(points, resolutions, min_points), ["group"]
    )
    for _ in range(max_steps):
        estimates = _update_estimates(points, estimates, resolutions, reweight=False)
        if not estimates.measure:
            break
    return _update_estimates(points, estimates, resolutions, reweight=True)


def squared_mahalanobis(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from the estimate joined to its row."""

    def whitened_component_sql(row: int) -> str:
        return " + ".join(
            f"whitening[{row * n_dimensions + i}] * (x[{i}] - centre[{i}])"
            for i in range(row + 1)
        )

    return F.expr(
        " + ".join(
            f"power({whitened_component_sql(row)}, 2)" for row in range(n_dimensions)
        )
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile using the Wilson-Hilferty approximation."""
    return dof * _cube_root_normal(dof).inv_cdf(probability) ** 3


def _cube_root_normal(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _consistency_factor(support_fraction: float, n_dimensions: int) -> float:
    """Return the covariance correction for using only the central fraction of a Gaussian."""
    cutoff = chi_square_quantile(support_fraction, n_dimensions)
    dof = n_dimensions + 2
    return support_fraction / _cube_root_normal(dof).cdf((cutoff / dof) ** (1 / 3))


def _init_from_quartiles(
    points: DataFrame, resolutions: Sequence[float], min_points: int
) -> DataFrame:
    """Initialise each group's centre and scale from its medians and quartiles.

    The spread uses the quartile nearer the median, so a cluster of outliers cannot inflate it.
    Quartiles are computed from binned counts, so aggregation state does not grow with group size.
    """
    axes = range(len(resolutions))
    spreads = [
        f"least(q{i}[1] - q{i}[0], q{i}[2] - q{i}[1]) / {NORMAL_QUARTILE}" for i in axes
    ]
    scales = [f"hypot({spreads[i]}, {resolutions[i]})" for i in axes]
    whitening = [f"1 / {scales[i]}" if i == j else "0D" for i in axes for j in axes]
    bin_widths = [
        f"{resolution / GRID_STEPS_PER_RESOLUTION}D" for resolution in resolutions
    ]
    binned = [f"rint(x[{i}] / {bin_widths[i]}) * {bin_widths[i]}" for i in axes]
    quartiles = [
        f"percentile(value, array(0.25, 0.5, 0.75), count) FILTER (WHERE axis = {i}) AS q{i}"
        for i in axes
    ]
    return (
        points.selectExpr(
            "group", f"posexplode(array({', '.join(binned)})) AS (axis, value)"
        )
        .groupBy("group", "axis", "value")
        .count()
        .groupBy("group")
        .agg(F.expr("sum(count) FILTER (WHERE axis = 0) AS n"), *map(F.expr, quartiles))
        .where(F.col("n") >= min_points)
        .selectExpr(
            "group",
            f"array({', '.join(f'q{i}[1]' for i in axes)}) AS centre",
            f"array({', '.join(whitening)}) AS whitening",
            "double('Infinity') AS log_det",
        )
    )


def _update_estimates(
    points: DataFrame,
    estimates: LookupTable,
    resolutions: Sequence[float],
    reweight: bool,
) -> LookupTable:
    """Refit each group on its closest half, or on all inliers in the final reweighting step."""
    d = len(resolutions)
    centred_terms = ["1D", *(f"(x[{i}] - centre[{i}])" for i in range(d))]
    moment_exprs = [
        f"sum({a} * {b})" for a, b in combinations_with_replacement(centred_terms, 2)
    ]
    bucket_cutoff = SHELLS_PER_E * math.log1p(
        chi_square_quantile(REWEIGHTING_QUANTILE, d)
    )

    def estimate_group(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("shell")
        moments = np.array(buckets["moments"].to_pylist())
        counts = moments[:, 0]
        support_size = (counts.sum() + d + 1) // 2
        if reweight:
            support_size = max(
                support_size, counts[buckets["shell"].to_numpy() < bucket_cutoff].sum()
            )
        sums = (
            np.clip((support_size - np.cumsum(counts) + counts) / counts, 0, 1)
            @ moments
        )
        means = np.zeros((d + 1, d + 1))
        means[np.triu_indices(d + 1)] = means.T[np.triu_indices(d + 1)] = sums / sums[0]
        shift = means[0, 1:]
        correction = _consistency_factor(REWEIGHTING_QUANTILE if reweight else 0.5, d)
        covariance = correction * (means[1:, 1:] - np.outer(shift, shift))
        cholesky_factor = np.linalg.cholesky(
            covariance + np.diag(np.square(resolutions))
        )
        previous = buckets.slice(0, 1).to_pylist()[0]
        log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
        return pa.table(
            {
                "group": [previous["group"]],
                "centre": [previous["centre"] + shift],
                "whitening": [np.linalg.inv(cholesky_factor).ravel()],
                "log_det": [log_det],
                "gain": [previous["log_det"] - log_det],
            }
        )

    distance_bucket = F.floor(SHELLS_PER_E * F.log1p(squared_mahalanobis(d)))
    buckets = (
        estimates.attach(points, "inner")
        .groupBy("group", distance_bucket.alias("shell"))
        .agg(F.expr(f"array({', '.join(moment_exprs)}) AS moments"))
    )
    updated = (
        estimates.attach(buckets, "inner")
        .groupBy("group")
        .applyInArrow(estimate_group, _ESTIMATE)
    )
    return LookupTable(updated, ["group"], f"count_if(gain > {CONVERGED_GAIN})")
