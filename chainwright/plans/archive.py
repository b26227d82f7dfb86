"""Move partitions of expired contracts from the live table to a compacted archive.

A tombstone marker in the live table atomically hides the partitions from all of this library's
readers, in any session. No files are deleted here; that is left to the storage retention policy.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from chainwright.plans.backfill import history_table_path
from chainwright.schemas import HISTORY_SCHEMA, PARTITION_COLUMNS
from chainwright.sources.chain_table import (
    RowCountMismatch,
    expires_before,
    read_chain_table,
    retire_partitions,
)
from chainwright.sources.commits import CommitLog
from chainwright.sources.workspace import new_temp_path, staged
from chainwright.timeline import LANDING_DAY

ARCHIVE_TABLE = "quotes"


def expired_partition_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: dt.date = LANDING_DAY,
) -> DataFrame:
    """Archive expired partitions into a few large files to keep the live table small.

    Returns the row count and latest fetch time of each live and archived partition. The live table
    is the history table in ``output_dir``, which is built first if missing or stale.
    """
    output_dir = output_dir or new_temp_path(spark, "archive")
    live_path = history_table_path(spark, data_dir, output_dir)
    archive = Archive(spark, f"{output_dir}/archive")
    archive.take_expired(live_path, before)
    return list_partitions(
        read_chain_table(spark, live_path, HISTORY_SCHEMA), archive.read()
    )


class Archive:
    """Expired quotes stored in a few large files, sorted by expiry for data skipping."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.commits = CommitLog(spark, root)

    def read(self) -> DataFrame:
        """Read the archived rows."""
        return self.commits.read(ARCHIVE_TABLE, self.commits.names(), HISTORY_SCHEMA)

    def take_expired(self, live_path: str, before: dt.date) -> None:
        """Archive partitions that expire before the given date. Safe to rerun if interrupted."""
        expired_df = read_chain_table(self.spark, live_path, HISTORY_SCHEMA).filter(
            expires_before(before)
        )
        min_expiry = expired_df.agg(F.min("expiry")).first()[0]
        if min_expiry is None:
            return
        in_expiry_range = col("expiry") >= lit(min_expiry)
        self._copy(expired_df, self.read().filter(in_expiry_range))
        by_partition = list_partitions(
            expired_df, self.read().filter(in_expiry_range)
        ).groupBy(*PARTITION_COLUMNS)
        if (
            mismatch := by_partition.agg(_live_minus_archive("row_count"))
            .filter("surplus > 0")
            .first()
        ):
            raise RowCountMismatch(
                f"not all of {mismatch.ticker} {mismatch.expiration} is archived"
            )
        retire_partitions(self.spark, live_path, before)

    def _copy(self, expired_df: DataFrame, archived_df: DataFrame) -> None:
        """Append missing rows, diffing only if expiries overlap after an interruption or rebuild."""
        if archived_df.isEmpty():
            self._append(expired_df)
            return
        with staged(expired_df.exceptAll(archived_df)) as missing_df:
            if not missing_df.isEmpty():
                self._append(missing_df)

    def _append(self, df: DataFrame) -> None:
        clustered_df = df.hint("rebalance", "expiry").sortWithinPartitions(
            "expiry", "ticker"
        )
        with self.commits.attempt() as commit_name:
            clustered_df.write.parquet(self.commits.path(ARCHIVE_TABLE, commit_name))


def list_partitions(live_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Return the row count and latest fetch time of each live and archived partition."""
    combined_df = live_df.withColumn("store", lit("live")).unionByName(
        archive_df.withColumn("store", lit("archive"))
    )
    return combined_df.groupBy("store", *PARTITION_COLUMNS).agg(
        count("*").alias("row_count"), F.max("fetched_at").alias("last_fetched_at")
    )


def _live_minus_archive(count_col: str) -> Column:
    """Build an aggregate expression for the live count minus the archived count."""
    sign = when(col("store") == "live", 1).otherwise(-1)
    return F.sum(sign * col(count_col)).alias("surplus")
