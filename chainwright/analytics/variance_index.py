"""Model-free 30-day volatility index based on variance replication with option strips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, sqrt, struct, when

from chainwright.analytics.arbitrage import check_put_call_parity
from chainwright.functions.black_scholes import Option
from chainwright.functions.metrics import is_two_sided
from chainwright.schemas import PULL_KEY, SMILE_KEY
from chainwright.settings import DAYS_PER_YEAR
from chainwright.sources.quotes import standard_quotes
from chainwright.sources.workspace import materialize, staged

INDEX_DAYS = 30
MIN_STRIP_OPTIONS = 3

STRIP_INPUT_COLUMNS = (
    "dte",
    "strike",
    "is_put",
    "spot_price",
    "bid",
    "ask",
    "mid_price",
    "implied_volatility",
)


def model_free_volatility_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-day volatility index per pull from out-of-the-money option prices.

    The index needs no pricing model and reflects the whole smile. The strips bracketing 30 days are
    interpolated in total variance; if only one is available, it is scaled to 30 days.
    """
    quotes = standard_quotes(spark, data_dir).filter(is_two_sided())
    with staged(quotes.select(*SMILE_KEY, *STRIP_INPUT_COLUMNS)) as staged_quotes:
        return materialize(compute_index_values(compute_strip_variances(staged_quotes)))


def compute_strip_variances(quotes: DataFrame) -> DataFrame:
    """Compute total variance per smile from solved puts below the forward and calls at or above it.

    Only two-sided quotes are used. Unsolved quotes still contribute to the implied forward.
    """
    quotes = quotes.filter(" AND ".join(f"{key} IS NOT NULL" for key in SMILE_KEY))
    # A boolean flag is cheaper to shuffle than the volatility column.
    quotes = quotes.withColumn("is_solved", col("implied_volatility").isNotNull())
    strike = col("strike")
    by_strike = Window.partitionBy(*SMILE_KEY).orderBy("strike")
    prev_strike = lag(strike).over(by_strike)
    next_strike = lead(strike).over(by_strike)
    width = coalesce(
        (next_strike - prev_strike) / 2, next_strike - strike, strike - prev_strike
    )
    contribution = (
        2 * width * col("mid_price") / (strike * strike) / Option.of_row().discount
    )
    return (
        check_put_call_parity(quotes, keep_quotes=True)
        .filter("is_solved")
        .filter((strike < col("implied_forward")) == (col("is_put") == 1))
        .withColumn("share", contribution)
        .groupBy(*SMILE_KEY, "dte")
        .agg(count("*").alias("options"), F.sum("share").alias("variance"))
        .filter(col("options") >= MIN_STRIP_OPTIONS)
    )


def compute_index_values(strips: DataFrame, target_dte: int = INDEX_DAYS) -> DataFrame:
    """Compute annualized volatility (%) at ``target_dte`` from each pull's nearest strips."""
    strip = struct("dte", "options", "variance")
    is_near = col("dte") <= target_dte
    near = F.max(when(is_near, strip))
    far = F.min(when(~is_near, strip))
    slope = (far.variance - near.variance) / (far.dte - near.dte)
    fallback = coalesce(near, far)
    interpolated = near.variance + slope * (target_dte - near.dte)
    variance = coalesce(interpolated, fallback.variance * target_dte / fallback.dte)
    return strips.groupBy(*PULL_KEY).agg(
        near.dte.alias("near_dte"),
        far.dte.alias("far_dte"),
        coalesce(near.options + far.options, fallback.options).alias("option_count"),
        (100 * sqrt(variance * DAYS_PER_YEAR / target_dte)).alias("index_value"),
    )
