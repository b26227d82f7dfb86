"""Quadratic volatility smile fitting in log moneyness, with iterative outlier removal."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    dense_rank,
    greatest,
    inline,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from chainwright.analytics.surface import get_surface_points
from chainwright.schemas import SMILE_KEY
from chainwright.sources.quotes import standard_quotes

SMILE_MONEYNESS = (0.5, 2.0)

# Minimum number of distinct moneyness values for a fit; pruning never leaves fewer.
MIN_LEVELS = 5

# Outlier threshold for the absolute residual, in volatility units.
MAX_RESIDUAL = 0.02

# Between full fits, pruning tracks n**CANDIDATE_EXPONENT candidates for a smile with n points.
# It also refits once the Gram determinant drops to MIN_DETERMINANT, as downdates lose precision.
CANDIDATE_EXPONENT = 0.6
MIN_DETERMINANT = 0.25


def smile_quadratic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the level, slope and curvature of each smile in log moneyness.

    Returns one row per smile with at least five distinct out-of-the-money strikes. ``rmse``
    measures the fit error.
    """
    return fit_smiles(standard_quotes(spark, data_dir))


def smile_outlier_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify outlier quotes in each volatility smile.

    Outliers are removed one at a time because one can skew the fit and mask another. Returns one
    row per removed quote, numbered in removal order.
    """
    return prune_smiles(standard_quotes(spark, data_dir))


def get_smile_points(quotes: DataFrame) -> DataFrame:
    """Filter surface points to ``SMILE_MONEYNESS`` and add log moneyness as ``x``."""
    in_range = get_surface_points(quotes).filter(
        col("moneyness").between(*SMILE_MONEYNESS)
    )
    return in_range.withColumn("x", log("moneyness"))


def fit_smiles(quotes: DataFrame) -> DataFrame:
    """Fit each smile by closed-form least squares using Spark covariance aggregates.

    Each smile is centered on its mean ``x`` to keep narrow smiles well conditioned. The
    coefficients are then shifted back to ``x = 0`` (at the money).
    """
    by_x = Window.partitionBy(*SMILE_KEY).orderBy("x")
    full_window = by_x.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    points = get_smile_points(quotes).select(
        "*",
        avg("x").over(full_window).alias("center"),
        dense_rank().over(by_x).alias("levels"),
    )
    u = col("x") - col("center")
    y = col("implied_volatility")
    uu = var_pop(u)
    uq = covar_pop(u, u * u)
    qq = var_pop(u * u)
    uy, qy = covar_pop(u, y), covar_pop(u * u, y)
    slope = try_divide(uy * qq - qy * uq, uu * qq - uq * uq)
    curvature = try_divide(qy * uu - uy * uq, uu * qq - uq * uq)
    level = avg(y) - curvature * uu
    residual_variance = greatest(var_pop(y) - slope * uy - curvature * qy, lit(0))
    center = F.max("center")
    return (
        points.groupBy(*SMILE_KEY)
        .agg(
            count("*").alias("point_count"),
            (level - (slope - curvature * center) * center).alias("level"),
            (slope - 2 * curvature * center).alias("slope"),
            curvature.alias("curvature"),
            sqrt(residual_variance).alias("rmse"),
            F.max("levels").alias("levels"),
        )
        .filter(col("levels") >= MIN_LEVELS)
        .drop("levels")
    )


def prune_smiles(quotes: DataFrame, max_residual: float = MAX_RESIDUAL) -> DataFrame:
    """Return the outliers found by repeatedly dropping each smile's worst point and refitting.

    Removals are sequential, so each smile (one point per listed strike) is collected into one row.
    Refitting is vectorized across the smiles in an Arrow batch and runs until all have converged.
    """

    def flag_outliers(points: pa.Array) -> pa.Array:
        flat = points.flatten()
        sizes = points.value_lengths().to_numpy()
        columns = (
            flat.field(name).to_numpy()
            for name in ("x", "implied_volatility", "strike")
        )
        smile_ids = np.repeat(np.arange(len(points)), sizes)
        removal_step, fitted_iv = prune_points(smile_ids, *columns, max_residual)
        flags = pa.StructArray.from_arrays(
            [removal_step, fitted_iv], ["round_no", "fitted_iv"]
        )
        return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), flags)

    outlier_udf = arrow_udf(
        flag_outliers, "array<struct<round_no: int, fitted_iv: double>>"
    )
    point = struct("x", "strike", "implied_volatility", "contract_symbol")
    return (
        get_smile_points(quotes)
        .groupBy(*SMILE_KEY)
        .agg(sort_array(collect_list(point)).alias("point"))
        .filter(size("point") > MIN_LEVELS)
        .withColumn("mark", outlier_udf("point"))
        .select("fetched_at", inline(arrays_zip("point", "mark")))
        .filter(col("mark.round_no") > 0)
        .select(
            "point.contract_symbol",
            "fetched_at",
            "mark.round_no",
            "point.implied_volatility",
            "mark.fitted_iv",
        )
    )


def prune_points(smile_ids, x, y, strike, max_residual):
    """Return each point's removal step (0 if retained) and its fitted value at removal.

    Points must be sorted by smile ID and ``x``.
    """
    removal_step = np.zeros(len(x), np.int32)
    fit_at_removal = np.zeros(len(x))
    active, steps = np.arange(len(x)), np.zeros(smile_ids.max(initial=0) + 1, np.int32)
    while (
        active := active[
            _count_distinct_levels(smile_ids[active], x[active]) > MIN_LEVELS
        ]
    ).size:
        reduce_by_smile = _make_group_reducer(smile_ids[active])
        basis = _orthonormal_basis(reduce_by_smile, x[active])
        residual = y[active] - sum(
            reduce_by_smile(np.add, y[active] * vector) * vector for vector in basis
        )
        max_removals = _count_distinct_levels(smile_ids[active], x[active]) - MIN_LEVELS
        removals = _iter_removals(
            smile_ids[active],
            basis,
            residual,
            strike[active],
            max_removals,
            max_residual,
        )
        for positions, error in removals:
            outliers = active[positions]
            steps[smile_ids[outliers]] += 1
            removal_step[outliers], fit_at_removal[outliers] = (
                steps[smile_ids[outliers]],
                y[outliers] - error,
            )
        has_outliers = reduce_by_smile(np.maximum, np.abs(residual)) > max_residual
        active = active[has_outliers & (removal_step[active] == 0)]
    return removal_step, fit_at_removal


def _iter_removals(smile_ids, basis, residual, strike, max_removals, max_residual):
    """Yield the indices and residuals of each step's outliers until a full refit is needed.

    Only the points with the largest residuals are tracked, and each removal downdates the normal
    equations. A smile stops once an untracked point could have the largest residual.
    """
    reduce_by_smile, abs_residual = _make_group_reducer(smile_ids), np.abs(residual)
    group = np.cumsum(np.diff(smile_ids, prepend=smile_ids[0]) > 0)
    counts = np.bincount(group)
    cutoff_idx = np.cumsum(counts) - np.ceil(counts**CANDIDATE_EXPONENT).astype(int)
    cutoff = abs_residual[np.lexsort((abs_residual, group))[cutoff_idx]]
    basis_max = np.transpose(
        [reduce_by_smile(np.maximum, np.abs(vector))[cutoff_idx] for vector in basis]
    )
    gram = np.tile(np.eye(3), (len(counts), 1, 1))
    rhs = np.zeros((len(counts), 3))
    coef_delta = np.zeros_like(rhs)
    candidates = np.flatnonzero(abs_residual >= cutoff[group])

    for step in itertools.count(1):
        group_idx, reduce_by_smile = group[candidates], _make_group_reducer(
            smile_ids[candidates]
        )
        error = residual[candidates] - np.einsum(
            "kn,nk->n", basis[:, candidates], coef_delta[group_idx]
        )
        max_error = reduce_by_smile(np.maximum, np.abs(error))
        can_prune = (max_error > max_residual) & (
            max_error >= (cutoff + (basis_max * np.abs(coef_delta)).sum(1))[group_idx]
        )
        tied_strike = np.where(np.abs(error) == max_error, strike[candidates], np.inf)
        is_removed = can_prune & (
            tied_strike == reduce_by_smile(np.minimum, tied_strike)
        )
        yield candidates[is_removed], error[is_removed]

        changed = group_idx[is_removed]
        terms = basis[:, candidates[is_removed]].T
        gram[changed] -= terms[:, :, None] * terms[:, None, :]
        rhs[changed] -= terms * residual[candidates[is_removed], None]
        is_stable = np.linalg.det(gram) > MIN_DETERMINANT
        changed = changed[is_stable[changed]]
        coef_delta[changed] = np.linalg.solve(gram[changed], rhs[changed, :, None])[
            ..., 0
        ]
        candidates = candidates[
            can_prune
            & ~is_removed
            & is_stable[group_idx]
            & (max_removals[candidates] > step)
        ]
        if not candidates.size:
            return


def _make_group_reducer(smile_ids):
    """Return a function that reduces values per smile and repeats the result for each point."""
    starts = np.flatnonzero(np.diff(smile_ids, prepend=-1))
    sizes = np.diff(starts, append=len(smile_ids))
    return lambda ufunc, values: np.repeat(ufunc.reduceat(values, starts), sizes)


def _count_distinct_levels(smile_ids, x):
    """Return the number of distinct ``x`` values in each point's smile."""
    is_new = (np.diff(x, prepend=np.nan) != 0) | (np.diff(smile_ids, prepend=-1) != 0)
    return _make_group_reducer(smile_ids)(np.add, is_new.astype(int))


def _orthonormal_basis(reduce_by_smile, x):
    """Evaluate each smile's orthonormal polynomial basis (degrees 0 to 2) using Gram-Schmidt."""
    basis, vector = [], np.ones_like(x)
    for _ in range(3):
        for basis_vector in basis:
            vector = (
                vector - reduce_by_smile(np.add, vector * basis_vector) * basis_vector
            )
        basis.append(vector / np.sqrt(reduce_by_smile(np.add, vector * vector)))
        vector = basis[-1] * x
    return np.array(basis)
