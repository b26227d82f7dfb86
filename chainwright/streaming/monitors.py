"""Streaming aggregations of quotes, each upserted into its own table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window
from pyspark.sql.streaming import StreamingQuery

from chainwright.functions.metrics import (
    has_unusual_volume,
    is_near_the_money,
    is_two_sided,
)
from chainwright.operators.enrich import enrich_history, with_metrics
from chainwright.operators.standardize import latest_per_group, filter_well_formed
from chainwright.quality.checks import STANDARD_CHECKS
from chainwright.quality.report import dashboard_counts
from chainwright.sources.keyed_table import KeyedTable
from chainwright.sources.tables import QUOTE_TABLE, stream_table
from chainwright.sources.workspace import new_temp_path
from chainwright.streaming.runner import with_optional_watermark, start

BOARD_COLUMNS = (
    "contract_symbol",
    "ticker",
    "first_seen_at",
    "fetched_at",
    "bid",
    "ask",
    "mid_price",
    "implied_volatility",
)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run data quality checks on the quote stream per ticker and two-hour fetch time window.

    Feed problems surface during the trading session instead of after the daily run. Late quotes
    update their window.
    """
    root = _run_monitor(start_quality_monitor, spark, data_dir, output_dir, every)
    return window_table(spark, root).read()


def stream_rolling_iv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute rolling averages of each ticker's near-the-money implied volatility and spread.

    Return one row per ticker and one-hour window. Windows slide every 15 minutes.
    """
    root = _run_monitor(start_rolling_volatility, spark, data_dir, output_dir, every)
    return window_table(spark, root).read()


def stream_latest_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table with the latest quote for each standard contract.

    Quotes are ordered by fetch time, not arrival time, so a late quote never replaces a newer one.
    """
    root = _run_monitor(start_board, spark, data_dir, output_dir, every)
    return board_table(spark, root).read()


def stream_unusual_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert as soon as a contract's volume exceeds ten times its open interest.

    Alerts are keyed by contract and day. Subsequent quotes update the existing alert to avoid
    duplicate notifications.
    """
    root = _run_monitor(start_alerts, spark, data_dir, output_dir, every)
    return alert_table(spark, root).read()


def window_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the output table of a windowed monitor (data quality or rolling volatility)."""
    return KeyedTable(spark, f"{root}/windows", ["ticker", "window_start"])


def board_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the output table of ``start_board``."""
    return KeyedTable(spark, f"{root}/board", ["contract_symbol"])


def alert_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the output table of ``start_alerts``."""
    return KeyedTable(spark, f"{root}/alerts", ["contract_symbol", "trade_date"])


def start_quality_monitor(
    raw: DataFrame, root: str, every: str | None = None, lateness: str | None = None
) -> StreamingQuery:
    """Upsert flagged row counts and status per ticker and window, aligned to even UTC hours."""
    quotes_df = with_optional_watermark(
        enrich_history(raw).dropna(subset=["ticker", "trade_date"]), lateness
    )
    windowed_df = STANDARD_CHECKS.count(
        quotes_df, "ticker", window("fetched_at", "2 hours")
    ).select(
        "ticker",
        col("window.start").alias("window_start"),
        *dashboard_counts(),
        STANDARD_CHECKS.status().alias("status"),
    )
    return start(windowed_df, window_table(raw.sparkSession, root).upsert, root, every)


def start_rolling_volatility(
    raw: DataFrame, root: str, every: str | None = None, lateness: str | None = None
) -> StreamingQuery:
    """Average two-sided, near-the-money quotes with non-null IV over one hour, every 15 minutes."""
    quotes_df = enrich_history(raw).filter(is_two_sided() & is_near_the_money())
    windowed_df = (
        with_optional_watermark(
            quotes_df.dropna(subset=["ticker", "implied_volatility"]), lateness
        )
        .groupBy("ticker", window("fetched_at", "60 minutes", "15 minutes"))
        .agg(
            count("*").alias("quote_count"),
            avg("implied_volatility").alias("avg_iv"),
            avg("bid_ask_spread_pct").alias("avg_spread_pct"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    return start(windowed_df, window_table(raw.sparkSession, root).upsert, root, every)


def start_board(raw: DataFrame, root: str, every: str | None = None) -> StreamingQuery:
    """Upsert each standard contract's latest quote. Superseded quotes skip the IV solver."""
    first_seen_at = F.min("fetched_at").alias("first_seen_at")
    latest_df = with_metrics(
        latest_per_group(filter_well_formed(raw), ["contract_symbol"], first_seen_at)
    )
    table = board_table(raw.sparkSession, root)
    return start(latest_df.select(*BOARD_COLUMNS), table.upsert, root, every)


def start_alerts(
    raw: DataFrame, root: str, every: str | None = None, lateness: str | None = None
) -> StreamingQuery:
    """Upsert one alert per contract and UTC day. Late quotes update the existing alert."""
    quotes_df = enrich_history(raw).dropna(subset=["contract_symbol", "trade_date"])
    alerts_df = (
        with_optional_watermark(quotes_df.filter(has_unusual_volume()), lateness)
        .groupBy("contract_symbol", "trade_date", window("fetched_at", "1 day"))
        .agg(
            F.min("fetched_at").alias("first_flagged_at"),
            F.max("fetched_at").alias("last_flagged_at"),
            F.max("volume_oi_ratio").alias("peak_ratio"),
        )
        .drop("window")
    )
    return start(alerts_df, alert_table(raw.sparkSession, root).upsert, root, every)


def _run_monitor(
    start_monitor: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    every: str | None,
) -> str:
    """Run a monitor over the quote table until it terminates, and return its root directory."""
    root = output_dir or new_temp_path(spark, "monitor")
    start_monitor(
        stream_table(spark, data_dir, QUOTE_TABLE), root, every
    ).awaitTermination()
    return root
