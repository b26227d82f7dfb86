"""Run the pipeline for only the tickers on a user's watchlist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper, when

from chainwright.operators.enrich import enrich_history
from chainwright.operators.tickers import Tickers, filter_tickers, normalize_tickers
from chainwright.quality.checks import STANDARD_CHECKS, CheckSuite
from chainwright.sources.chain_table import read_chain_table, rebuild_table
from chainwright.sources.tables import read_quotes, read_table
from chainwright.sources.workspace import new_temp_path


def watchlist_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Tickers | None = None,
) -> DataFrame:
    """Build the history for the requested tickers and return a status for each.

    ``tickers`` defaults to the watchlist. Matching is case-insensitive, and a ticker without
    quotes is reported as ``NO_DATA`` so that typos do not go unnoticed.
    """
    if tickers is None:
        tickers = read_table(spark, data_dir, "watchlist")
    output_dir = output_dir or new_temp_path(spark, "watchlist")
    return run_for_tickers(
        read_quotes(spark, data_dir), tickers, f"{output_dir}/watchlist_history"
    )


def run_for_tickers(
    raw: DataFrame, tickers: Tickers, path: str, checks: CheckSuite = STANDARD_CHECKS
) -> DataFrame:
    """Write the tickers' history to ``path``; return a status for each, even if it has no data."""
    requested = normalize_tickers(raw.sparkSession, tickers)
    rebuild_table(filter_tickers(raw, requested), enrich_history, path)
    table = read_chain_table(raw.sparkSession, path)
    counts = checks.count(table, upper("ticker").alias("ticker"))
    return (
        requested.join(counts, "ticker", "left")
        .fillna(0)
        .select(
            "ticker",
            "row_count",
            col("bid_ask_inversion").alias("crossed_count"),
            col("iv_null_rate").alias("iv_null_count"),
            when(col("row_count") == 0, "NO_DATA")
            .otherwise(checks.status())
            .alias("status"),
        )
    )
