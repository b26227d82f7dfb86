"""Daily volatility history per ticker. Windows run over daily aggregates, never over quotes."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    last,
    lit,
    size,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from chainwright.functions.metrics import is_near_the_money
from chainwright.functions.numbers import positive_or_null
from chainwright.operators.median import lower_median, build_ranked_histogram
from chainwright.settings import TRADING_DAYS_PER_YEAR
from chainwright.sources.feed import daily_returns
from chainwright.sources.quotes import history
from chainwright.sources.tables import read_table

TICKER_DAY_KEY = ["ticker", "trade_date"]
REPRESENTATIVE_DTE = (7, 60)
LOOKBACK_DAYS = 20
MIN_RETURNS = 5


def iv_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily implied volatility rank and percentile for each ticker.

    Returns one row per ticker and day, ranked against that ticker's last twenty quoted days.
    """
    return rank_volatility(compute_daily_volatility(history(spark, data_dir)))


def realized_vs_implied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare implied volatility with the realized volatility of the underlying.

    Returns one row per ticker and day. A ratio above 1 means options are expensive relative to the
    last twenty daily returns.
    """
    returns = daily_returns(read_table(spark, data_dir, "spot_ticks"))
    return compare_with_realized(
        compute_daily_volatility(history(spark, data_dir)), returns
    )


def compute_daily_volatility(quotes: DataFrame) -> DataFrame:
    """Compute ``day_iv``, the exact lower median IV of near-the-money quotes that have a bid."""
    iv_col = "implied_volatility"
    eligible_quotes = quotes.filter(
        (col("bid") > 0) & is_near_the_money() & col("dte").between(*REPRESENTATIVE_DTE)
    ).dropna(subset=["ticker", iv_col])
    histogram = build_ranked_histogram(eligible_quotes, TICKER_DAY_KEY, iv_col)
    return histogram.groupBy(*TICKER_DAY_KEY).agg(lower_median(iv_col).alias("day_iv"))


def rank_volatility(daily_iv: DataFrame) -> DataFrame:
    """Compute each day's IV rank (min-max scaled) and percentile within the lookback window."""
    day_iv, recent = col("day_iv"), col("recent")
    low = array_min(recent)
    high = array_max(recent)
    return daily_iv.withColumn(
        "recent", collect_list(day_iv).over(_lookback_window())
    ).select(
        *TICKER_DAY_KEY,
        day_iv,
        size(recent).alias("day_count"),
        low.alias("low_iv"),
        high.alias("high_iv"),
        try_divide(day_iv - low, high - low).alias("iv_rank"),
        (size(F.filter(recent, lambda iv: iv < day_iv)) / size(recent)).alias(
            "iv_percentile"
        ),
    )


def compare_with_realized(daily_iv: DataFrame, returns: DataFrame) -> DataFrame:
    """Join daily implied volatility to the latest rolling realized volatility as of each day."""
    count = F.count("*").over(_lookback_window()).cast("int")
    annualized_vol = stddev_samp("log_return").over(_lookback_window()) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    stats = struct(
        count.alias("count"), when(count >= MIN_RETURNS, annualized_vol).alias("vol")
    )
    realized = returns.filter(col("log_return").isNotNull()).select(
        *TICKER_DAY_KEY, stats.alias("latest")
    )

    # Realized rows have a null ``day_iv``, so they sort before the IV row for the same date.
    as_of_window = (
        Window.partitionBy("ticker")
        .orderBy("trade_date", "day_iv")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_iv.unionByName(realized, allowMissingColumns=True)
        .withColumn("latest", last("latest", ignorenulls=True).over(as_of_window))
        .filter(col("day_iv").isNotNull())
        .select(
            *TICKER_DAY_KEY,
            "day_iv",
            coalesce("latest.count", lit(0)).alias("return_count"),
            col("latest.vol").alias("realized_vol"),
            (col("day_iv") / positive_or_null(col("latest.vol"))).alias(
                "iv_to_realized"
            ),
        )
    )


def _lookback_window():
    return (
        Window.partitionBy("ticker")
        .orderBy("trade_date")
        .rowsBetween(1 - LOOKBACK_DAYS, 0)
    )
