"""Compact the small files that appends create in each partition."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from chainwright.operators.enrich import enrich_history
from chainwright.schemas import PARTITION_COLUMNS, LINEAGE_SCHEMA
from chainwright.sources.chain_table import (
    RowCountMismatch,
    cluster_by_partition,
    partitioned_writer,
    read_committed,
)
from chainwright.sources.commits import CommitLog
from chainwright.sources.folders import decode_path, escape_glob
from chainwright.sources.landing import parse_delivered_quotes, read_deliveries
from chainwright.sources.workspace import new_temp_path, staged
from chainwright.timeline import APPEND_TIMESTAMPS

# A compacted partition has at most ceil(partition bytes / TARGET_FILE_BYTES) files.
TARGET_FILE_BYTES = 128 * 2**20

# Manifest entry per commit and partition. A compaction's folder supersedes the earlier ones.
FOLDER_SCHEMA = (
    "partition struct<ticker: string, expiration: string>, row_count bigint, file_count bigint, "
    "byte_count bigint, is_compaction boolean, folder string, commit string"
)
FOLDER_PATTERN = r"/([^/]*/[^/]*)/[^/]*\z"


def chain_table_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    append_times: Sequence[dt.datetime] = APPEND_TIMESTAMPS,
) -> DataFrame:
    """Compact the small files from a day's appends in each partition, leaving the data unchanged.

    Deliveries are appended in batches ending at ``append_times``, plus a final batch. Returns one
    row per partition with summary counts, including file counts before and after compaction.
    """
    table = AppendedTable(
        spark, f"{output_dir or new_temp_path(spark, 'compaction')}/appended_chain"
    )
    batch_no_col = sum(
        ((col("landed_at") >= cutoff).cast("int") for cutoff in append_times), lit(0)
    )
    for batch_no in range(len(append_times) + 1):
        batch_df = read_deliveries(spark, data_dir).filter(batch_no_col == batch_no)
        table.append(
            enrich_history(
                cluster_by_partition(parse_delivered_quotes(batch_df, "file_id"))
            ),
            batch_no,
        )
    table.compact()
    return table.account()


class AppendedTable:
    """The enriched table as a series of commits, each appending to or rewriting partitions."""

    def __init__(self, spark: SparkSession, root: str):
        self.commits = CommitLog(spark, root)

    def rows(self, *extra_cols: str) -> DataFrame:
        """Read the current rows, without listing folders superseded by compaction."""
        # Only folder names are collected, which Spark's file listing has to hold anyway.
        live_folders = (
            self._live_folders().select(concat_ws("/", "commit", "folder")).collect()
        )
        paths = [escape_glob(folder) for (folder,) in live_folders]
        return read_committed(
            self.commits,
            "quotes",
            paths or self.commits.names(),
            LINEAGE_SCHEMA,
            *extra_cols,
        )

    def append(self, quotes_df: DataFrame, commit_no: int | None = None) -> None:
        """Append enriched quotes as the next commit, or as ``commit_no`` if not yet committed."""
        if commit_no is None or not self.commits.has_reached(commit_no):
            with self.commits.attempt(commit_no) as commit_name:
                self._write(quotes_df, commit_name, is_compaction=False)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite partitions with too many files, repeating if they shrink enough to need fewer."""
        totals = [F.sum(name).alias(name) for name in ("row_count", "file_count")]
        max_files = ceil(F.sum("byte_count") / target_file_bytes).alias("allowed")
        while True:
            partition_stats_df = (
                self._live_folders().groupBy("partition").agg(*totals, max_files)
            )
            with staged(
                partition_stats_df.filter("file_count > allowed")
            ) as fragmented_df:
                if fragmented_df.isEmpty():
                    return
                self._rewrite(fragmented_df)

    def account(self) -> DataFrame:
        """Return each partition's current row and file counts, with its append statistics."""
        by_partition = self.rows("_metadata.file_path").groupBy(_partition_key())
        current_stats_df = by_partition.agg(
            count("*").alias("row_count"),
            count_distinct("file_id").alias("delivery_count"),
            count("implied_volatility").alias("iv_count"),
            count_distinct("file_path").alias("files_after"),
        )
        appends_df = self._folders(self.commits.names()).filter("NOT is_compaction")
        append_stats_df = appends_df.groupBy("partition").agg(
            count("*").cast("int").alias("append_count"),
            F.sum("file_count").alias("files_before"),
        )
        count_cols = "row_count", "delivery_count", "iv_count", "append_count"
        return current_stats_df.join(append_stats_df, "partition").select(
            "partition.*", *count_cols, "files_before", "files_after"
        )

    def _rewrite(self, fragmented_df: DataFrame) -> None:
        """Rewrite each partition, hashing whole input files into at most ``allowed`` new files."""
        quotes_df = self.rows("_metadata.file_path").join(
            fragmented_df, _partition_key() == col("partition")
        )
        repartitioned_df = quotes_df.repartition(
            *PARTITION_COLUMNS, pmod(xxhash64("file_path"), "allowed")
        )
        with self.commits.attempt() as commit_name:
            self._write(repartitioned_df, commit_name, is_compaction=True)
            manifest_df = self._folders([commit_name])
            if mismatch := fragmented_df.join(
                manifest_df, ["partition", "row_count"], "left_anti"
            ).first():
                raise RowCountMismatch(
                    f"compacting {tuple(mismatch.partition)} changed its row count"
                )

    def _write(self, df: DataFrame, commit_name: str, is_compaction: bool) -> None:
        partitioned_writer(df.select(*LINEAGE_SCHEMA.names)).parquet(
            self.commits.path("quotes", commit_name)
        )
        metadata_cols = "_metadata.file_path", "_metadata.file_size"
        written_df = read_committed(
            self.commits, "quotes", [commit_name], LINEAGE_SCHEMA, *metadata_cols
        )
        file_stats_df = written_df.groupBy(
            *PARTITION_COLUMNS, "file_path", "file_size"
        ).count()
        manifest_df = file_stats_df.groupBy(_partition_key()).agg(
            F.sum("count").alias("row_count"),
            count("*").alias("file_count"),
            F.sum("file_size").alias("byte_count"),
            lit(is_compaction).alias("is_compaction"),
            decode_path(regexp_extract(F.min("file_path"), FOLDER_PATTERN, 1)).alias(
                "folder"
            ),
        )
        manifest_df.write.parquet(self.commits.path("folders", commit_name))

    def _folders(self, commit_names: list[str]) -> DataFrame:
        return self.commits.read(
            "folders", commit_names, StructType.fromDDL(FOLDER_SCHEMA)
        )

    def _live_folders(self) -> DataFrame:
        manifest_df = self._folders(self.commits.names())
        last_compaction = F.max(when(col("is_compaction"), col("commit")).otherwise(""))
        last_compaction_df = manifest_df.groupBy("partition").agg(
            last_compaction.alias("since")
        )
        return manifest_df.join(last_compaction_df, "partition").filter(
            "commit >= since"
        )


def _partition_key() -> Column:
    """Combine the partition columns into a struct for use as a null-safe key."""
    return struct(*PARTITION_COLUMNS).alias("partition")
