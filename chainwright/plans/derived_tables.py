"""Compact tables derived from the history: end-of-day quotes and bid/ask change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainwright.operators.runs import summarize_runs
from chainwright.operators.standardize import last_of_day_with_count
from chainwright.session import SMALL_SPLIT_SETTINGS, lent_settings
from chainwright.sources.quotes import standard_quotes
from chainwright.sources.tables import read_quotes
from chainwright.sources.workspace import new_temp_path, replace_table, staged

PRICE_COLUMNS = ("contract_symbol", "fetched_at", "bid", "ask")


def closing_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each contract's end-of-day quotes, partitioned by date.

    Volume is cumulative, so daily totals must come from these rows and never from a sum over
    pulls. ``quote_count`` is the number of pulls that included the contract that day.
    """
    output_dir = output_dir or new_temp_path(spark, "closes")
    closing_df = last_of_day_with_count(read_quotes(spark, data_dir))
    return replace_table(closing_df, f"{output_dir}/closing_quotes", "trade_date")


def quote_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each contract's bid/ask changes as an SCD Type 2 table with validity intervals.

    Consecutive identical snapshots are collapsed into one version, so a point-in-time price query
    is a single-row lookup.
    """
    output_dir = output_dir or new_temp_path(spark, "versions")
    prices_df = standard_quotes(spark, data_dir).select(*PRICE_COLUMNS)
    with lent_settings(spark, SMALL_SPLIT_SETTINGS), staged(prices_df) as prices_df:
        return replace_table(quote_versions(prices_df), f"{output_dir}/quote_versions")


def quote_versions(quotes: DataFrame) -> DataFrame:
    """Collapse standard quotes into contiguous, non-overlapping versions.

    Overnight gaps and missed pulls do not end a version. A contract's latest version has a null
    ``valid_to``.
    """
    prices_df = quotes.select(*PRICE_COLUMNS)
    return summarize_runs(
        prices_df, "contract_symbol", ["fetched_at"], ["bid", "ask"]
    ).select(
        "contract_symbol",
        col("run_no").cast("int").alias("version_no"),
        "bid",
        "ask",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("row_count").alias("quote_count"),
    )
