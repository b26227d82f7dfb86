"""Implied volatility term structure and surface for each pull."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, sqrt, struct, when

from chainwright.functions.metrics import is_out_of_the_money, is_two_sided
from chainwright.operators.interpolate import interpolate
from chainwright.schemas import PULL_KEY, SMILE_KEY
from chainwright.sources.quotes import standard_quotes

GRID_MONEYNESS_PCT = (90, 95, 100, 105, 110)
GRID_TENOR_DAYS = (30, 60, 90)


def atm_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the at-the-money volatility term structure for each pull.

    Returns one row per smile. The forward volatility between consecutive expiries indicates when
    the market expects an event.
    """
    return compute_term_structure(standard_quotes(spark, data_dir))


def iv_surface_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each pull's implied volatilities onto a fixed moneyness and tenor grid.

    Listed strikes and expiries change over time, so a fixed grid makes pulls and tickers
    comparable. Grid points outside the quoted range are omitted.
    """
    return interpolate_surface(standard_quotes(spark, data_dir))


def filter_solved_quotes(quotes: DataFrame) -> DataFrame:
    """Return two-sided quotes with a non-null implied volatility."""
    return quotes.filter(is_two_sided() & col("implied_volatility").isNotNull())


def get_surface_points(quotes: DataFrame) -> DataFrame:
    """Return solved out-of-the-money quotes, whose prices consist entirely of time value."""
    return filter_solved_quotes(quotes).filter(is_out_of_the_money())


def compute_term_structure(quotes: DataFrame) -> DataFrame:
    """Compute each smile's implied volatility at the strike nearest the spot price.

    ``forward_iv`` is the volatility implied between the previous expiry and this one. It is null
    where total variance decreases.
    """
    distance = F.abs(col("strike") - col("spot_price"))
    nearest = F.min(struct("distance", "strike", "iv"))
    by_expiry = Window.partitionBy(*PULL_KEY).orderBy("expiry")
    dte = col("dte")
    variance = col("atm_iv") * col("atm_iv") * dte
    forward_var = (variance - lag(variance).over(by_expiry)) / (
        dte - lag(dte).over(by_expiry)
    )
    return (
        filter_solved_quotes(quotes)
        .groupBy(*SMILE_KEY, "dte", "strike")
        .agg(F.min(distance).alias("distance"), avg("implied_volatility").alias("iv"))
        .groupBy(*SMILE_KEY, "dte")
        .agg(nearest["strike"].alias("atm_strike"), nearest["iv"].alias("atm_iv"))
        .withColumn("forward_iv", when(forward_var >= 0, sqrt(forward_var)))
    )


def interpolate_surface(
    quotes: DataFrame,
    moneyness_pcts: Sequence[int] = GRID_MONEYNESS_PCT,
    tenors: Sequence[int] = GRID_TENOR_DAYS,
) -> DataFrame:
    """Linearly interpolate volatility across strikes, then total variance across tenors."""
    points = (
        get_surface_points(quotes)
        .groupBy(*PULL_KEY, "dte", "moneyness")
        .agg(avg("implied_volatility").alias("iv"))
    )
    moneyness_grid = {pct: pct / 100 for pct in moneyness_pcts}
    smiles = interpolate(
        points, [*PULL_KEY, "dte"], "moneyness", "iv", "moneyness_pct", moneyness_grid
    )
    variances = smiles.withColumn("variance", col("iv") * col("iv") * col("dte"))
    tenor_grid = {tenor: tenor for tenor in tenors}
    grid = interpolate(
        variances,
        [*PULL_KEY, "moneyness_pct"],
        "dte",
        "variance",
        "tenor_days",
        tenor_grid,
    )
    volatility = sqrt(col("variance") / col("tenor_days"))
    return grid.select(*PULL_KEY, "tenor_days", "moneyness_pct", volatility.alias("iv"))
