"""Fit an arbitrage-free SSVI volatility surface (Gatheral and Jacquier, 2014) to each snapshot.

With ``k = log(strike / forward)``, an expiry with at-the-money total variance ``theta`` has total
variance

    w(k) = theta / 2 * (1 + rho * z + sqrt(z**2 + 2 * rho * z + 1)),  z = eta * k / sqrt(theta)

where the skew ``rho`` and the curvature ``eta`` are shared across the snapshot (``PULL_KEY``).
There is no calendar arbitrage if ``theta`` is non-decreasing, and no butterfly arbitrage if both
``eta**2 * (1 + |rho|) <= 4`` and ``eta * sqrt(theta) * (1 + |rho|) < 4``.

Squaring to eliminate the square root gives an equation that is linear in ``slope`` and
``convexity``:

    w = theta + slope * sqrt(theta) * k + convexity * theta * q,  q = k**2 / w
    slope = rho * eta,  convexity = (1 - rho**2) * eta**2 / 4

Calibration therefore needs no optimizer. One aggregation reduces each smile to its weighted
moments, and a few closed-form iterations over those give every snapshot's parameters at once.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from chainwright.analytics.smile import get_smile_points
from chainwright.functions.numbers import clamp
from chainwright.schemas import PULL_KEY, SMILE_KEY
from chainwright.settings import DAYS_PER_YEAR, RISK_FREE_RATE
from chainwright.sources.quotes import standard_quotes
from chainwright.sources.workspace import materialize, staged

REFINEMENTS = 3
MAX_SKEW = 0.99
WING_LIMIT = 3.99

# Regularize towards a flat smile when there are too few strikes to determine the shape.
RIDGE = 1e-6

# A point's weight halves at this relative spread, and again at this relative first-fit residual.
HALF_WEIGHT_SPREAD = 0.3
HALF_WEIGHT_MISS = 0.05


def arbitrage_free_surface_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each snapshot with an SSVI surface, which admits no static arbitrage.

    Unlike interpolated quotes, it can safely price any strike; see ``surface_volatility``. Returns
    one row per smile with the parameters and fit error, and one row with the failure reason for
    each snapshot that cannot be fitted.
    """
    return calibrate(standard_quotes(spark, data_dir))


def surface_volatility(moneyness: Column) -> Column:
    """Return the volatility at ``moneyness`` (strike / spot) for a row of ``calibrate`` output."""
    rho = col("rho")
    z = col("eta") * _log_strike(moneyness) / sqrt("theta")
    return sqrt(
        col("theta") / 2 * (1 + rho * z + sqrt(z * z + 2 * rho * z + 1)) / _years()
    )


def calibrate(quotes_df: DataFrame) -> DataFrame:
    """Return the SSVI parameters and volatility RMSE for each snapshot and expiry.

    A snapshot with no usable points gets a single row with the failure reason in ``unfitted``.
    """
    input_cols = (
        "dte",
        "moneyness",
        "implied_volatility",
        "is_put",
        "bid",
        "ask",
        "bid_ask_spread_pct",
    )
    reason = (
        when(count("moneyness") == 0, "no_spot_price")
        .when(count("implied_volatility") == 0, "no_volatility")
        .otherwise("no_usable_quote")
    )
    with staged(quotes_df.select(*SMILE_KEY, *input_cols)) as staged_df:
        snapshots_df = staged_df.groupBy(*PULL_KEY).agg(reason.alias("reason"))
        fits_df = snapshots_df.join(_robust_fit(staged_df), list(PULL_KEY), "left")
        failure_reason = when(col("theta").isNull(), col("reason"))
        return materialize(
            fits_df.withColumn("unfitted", failure_reason).drop("reason")
        )


def _robust_fit(quotes_df: DataFrame) -> DataFrame:
    spread = col("bid_ask_spread_pct") / HALF_WEIGHT_SPREAD
    iv = col("implied_volatility")
    points_df = (
        get_smile_points(quotes_df)
        .filter(iv > 0)
        .withColumn("trust", 1 / (1 + spread * spread))
    )
    join_keys = [*SMILE_KEY, "dte"]
    fitted_iv = surface_volatility(col("moneyness"))

    # Stale and erroneous quotes have large first-fit residuals, so the refit downweights them.
    residual = log(iv / fitted_iv) / HALF_WEIGHT_MISS
    reweighted_df = points_df.join(_fit(points_df), join_keys).withColumn(
        "trust", col("trust") / (1 + residual * residual)
    )
    return (
        points_df.join(_fit(reweighted_df), join_keys)
        .groupBy(*join_keys, "theta", "rho", "eta")
        .agg(
            sqrt(col("theta") / _years()).alias("atm_iv"),
            count("*").alias("point_count"),
            sqrt(avg((iv - fitted_iv) ** 2)).alias("rmse"),
        )
    )


def _fit(points_df: DataFrame) -> DataFrame:
    smiles_df = _weighted_moments(points_df).withColumn("theta", col("w"))
    for _ in range(REFINEMENTS):
        smiles_df = _with_shape(smiles_df).withColumn("theta", _theta_for_shape())

    asc_window = Window.partitionBy(*PULL_KEY).orderBy("expiry")
    desc_window = Window.partitionBy(*PULL_KEY).orderBy(desc("expiry"))
    # Both envelopes are non-decreasing, and both equal theta wherever it is already monotonic.
    monotonic_theta = (
        F.max("theta").over(asc_window) + F.min("theta").over(desc_window)
    ) / 2
    wing_scale = sqrt(F.max("theta").over(Window.partitionBy(*PULL_KEY))) * (
        1 + F.abs("rho")
    )
    eta = least("eta", WING_LIMIT / wing_scale)
    return smiles_df.select(
        *SMILE_KEY, "dte", monotonic_theta.alias("theta"), "rho", eta.alias("eta")
    )


def _weighted_moments(points_df: DataFrame) -> DataFrame:
    """Compute the weighted means and centered cross-product sums of k, q and w for each smile."""
    k = _log_strike(col("moneyness"))
    w = col("implied_volatility") ** 2 * _years()
    df = points_df.withColumns(
        {"k": k, "q": k * k / w, "w": w, "weight": col("trust") / w}
    )
    weight = col("weight")
    means = {name: F.sum(weight * col(name)) / F.sum(weight) for name in "kqw"}
    cross_products = {
        a + b: F.sum(weight * col(a) * col(b)) - F.sum(weight) * means[a] * means[b]
        for a, b in combinations_with_replacement("kqw", 2)
    }
    moments = (value.alias(name) for name, value in (means | cross_products).items())
    return df.groupBy(*SMILE_KEY, "dte").agg(*moments)


def _with_shape(smiles_df: DataFrame) -> DataFrame:
    """Add each snapshot's least-squares ``rho`` and ``eta``, clamped to the no-arbitrage bounds."""

    def pool_moment(moment: str, power: float) -> Column:
        return F.sum(col(moment) * col("theta") ** power).over(
            Window.partitionBy(*PULL_KEY)
        )

    kk = pool_moment("kk", 0) + RIDGE
    kq = pool_moment("kq", 0.5)
    qq = pool_moment("qq", 1) + RIDGE
    kw = pool_moment("kw", -0.5)
    qw = pool_moment("qw", 0)
    sums_df = smiles_df.withColumn("sums", array(kk, kq, qq, kw, qw))
    kk, kq, qq, kw, qw = (col("sums")[index] for index in range(5))
    convexity = greatest(try_divide(qw * kk - kw * kq, kk * qq - kq * kq), lit(RIDGE))
    slope = (kw - convexity * kq) / kk
    eta = sqrt(slope * slope + 4 * convexity)
    return (
        sums_df.withColumns({"rho": slope / eta, "eta": eta})
        .withColumn("rho", clamp(col("rho"), -MAX_SKEW, MAX_SKEW))
        .withColumn("eta", least("eta", 2 / sqrt(1 + F.abs("rho"))))
    )


def _theta_for_shape() -> Column:
    """Solve a quadratic in sqrt(theta) for the theta that gives the smile a zero mean residual."""
    rho = col("rho")
    eta = col("eta")
    w = col("w")
    linear = rho * eta * col("k")
    quadratic = 1 + (1 - rho * rho) * eta * eta / 4 * col("q")
    return ((sqrt(linear * linear + 4 * quadratic * w) - linear) / (2 * quadratic)) ** 2


def _log_strike(moneyness: Column) -> Column:
    return log(moneyness) - RISK_FREE_RATE * _years()


def _years() -> Column:
    return col("dte") / DAYS_PER_YEAR
