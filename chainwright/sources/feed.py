"""Read the fetch log and prepare the underlyings' trade ticks for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, log, max_by, struct

from chainwright.functions.times import utc_date
from chainwright.sources.tables import read_table


def read_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetch log, deduplicated to one row per attempted pull."""
    return read_table(spark, data_dir, "fetch_log").dropDuplicates(["fetch_id"])


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a positive, finite price. Columns are ordered so rows sort by recency."""
    has_valid_price = (col("price") > 0) & (col("price") < float("inf"))
    return ticks.filter(has_valid_price).select(
        "ticker", "tick_time", "tick_id", "price"
    )


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Return the last valid price as ``close`` for each ticker and UTC date with a trade."""
    ticks_by_day = priced_ticks(ticks).groupBy(
        "ticker", utc_date(col("tick_time")).alias("trade_date")
    )
    return ticks_by_day.agg(
        max_by("price", struct("tick_time", "tick_id")).alias("close")
    )


def daily_returns(ticks: DataFrame) -> DataFrame:
    """Compute each ticker's close-to-close ``log_return``, which is null for its first close."""
    previous_close = lag("close").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    log_return = log(col("close") / previous_close)
    return daily_closes(ticks).select(
        "ticker", "trade_date", log_return.alias("log_return")
    )
