"""Build and query the history table: all fetched quotes, each enriched as of its fetch date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chainwright.schemas import HISTORY_SCHEMA, PARTITION_COLUMNS
from chainwright.settings import HISTORY_TABLE
from chainwright.sources.chain_table import read_chain_table, read_partition
from chainwright.sources.quotes import is_current, store_history
from chainwright.sources.workspace import new_temp_path


def history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the history table from all raw quotes, with point-in-time metrics.

    Days to expiration are computed from each quote's own date, so the result does not depend on
    the run date. Returns the table as read back, including duplicates.
    """
    path = f"{output_dir or new_temp_path(spark, 'history')}/{HISTORY_TABLE}"
    store_history(spark, data_dir, path)
    return read_chain_table(spark, path, HISTORY_SCHEMA)


def partition_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ticker: str = "ZQVX",
    expiration: str = "2025-07-18",
) -> DataFrame:
    """Read one partition of the history table, scanning only its directory.

    ``ticker`` and ``expiration`` must match exactly; an unknown pair returns no rows. Uses the
    table in ``output_dir``, building it first if missing or stale.
    """
    path = history_table_path(spark, data_dir, output_dir)
    return read_partition(spark, path, ticker, expiration, HISTORY_SCHEMA)


def partition_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report row, file and byte counts for each partition of the history table.

    Shows partition skew, small-file problems, and how much partition pruning saves over a
    full scan.
    """
    return measure_partitions(spark, history_table_path(spark, data_dir, output_dir))


def history_table_path(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Return the history table path in ``output_dir``, building the table if missing or stale."""
    path = f"{output_dir or new_temp_path(spark, 'history')}/{HISTORY_TABLE}"
    if not is_current(spark, path, data_dir):
        store_history(spark, data_dir, path)
    return path


def measure_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Return partition sizes and ``skipped_share``, the byte fraction pruned when reading each.

    No quote data is scanned: the statistics come from the file listing and Parquet footers.
    """
    history_df = read_chain_table(
        spark, path, HISTORY_SCHEMA, "_metadata.file_path", "_metadata.file_size"
    )
    file_stats_df = history_df.groupBy(
        *PARTITION_COLUMNS, "file_path", "file_size"
    ).count()
    table_bytes = file_stats_df.select(F.sum("file_size")).scalar()
    partition_stats_df = file_stats_df.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("byte_count"),
    )
    return partition_stats_df.withColumn(
        "skipped_share", 1 - col("byte_count") / table_bytes
    )
