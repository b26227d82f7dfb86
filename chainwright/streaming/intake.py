"""Streaming ingestion into the raw store and the enriched table."""

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from chainwright.functions.times import parse_fetch_time
from chainwright.operators.enrich import enrich_history
from chainwright.schemas import RAW_SCHEMA, LINEAGE_SCHEMA
from chainwright.session import lent_settings
from chainwright.sources import csv_lines, landing
from chainwright.sources.chain_table import (
    cluster_by_partition,
    partitioned_writer,
    read_committed,
)
from chainwright.sources.commits import CommitLog
from chainwright.sources.tables import QUOTE_TABLE, STREAM_OPTIONS, stream_table
from chainwright.sources.workspace import new_temp_path, staged
from chainwright.streaming.first_seen import DeduplicatedTable
from chainwright.streaming.runner import start

log = logging.getLogger(__name__)

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# The feed reuses file names, so a delivery is identified by a specific version of a file.
DELIVERY_KEY = ["file_path", "modified_at", "file_size"]

# Polling interval for overwritten files, which Spark's file source does not detect.
SWEEP_SECONDS = 10.0

# By default, Spark launches one listing task per file in a micro-batch, up to 10,000.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# One lock per table, since a stopped stream's last poll may still be running when the next starts.
_WRITERS = {}


def stream_landing_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich each raw file as it arrives and append it to a partitioned table exactly once.

    Metrics are computed as of each quote's fetch date, since a stream has no run date. Return the
    table, including each row's ``file_id``.
    """
    root = output_dir or new_temp_path(spark, "landing-stream")
    landing_dir = landing.unpack_deliveries(
        landing.read_deliveries(spark, data_dir), f"{root}/landing"
    )
    listing_conf = {LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)}
    with landing.pack_small_files(spark), lent_settings(spark, listing_conf):
        start_landing_transform(spark, landing_dir, root, every).awaitTermination()
    return read_streamed_chain(spark, root)


def stream_quote_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the quote stream into the raw store.

    The feed resends entire pulls, sometimes days later, so duplicates are dropped no matter how
    late they arrive.
    """
    root = output_dir or new_temp_path(spark, "raw-store")
    start_quote_dedup(
        stream_table(spark, data_dir, QUOTE_TABLE), root, every
    ).awaitTermination()
    return read_raw_store(spark, root)


def start_landing_transform(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    every: str | None = None,
    sweep_seconds: float = SWEEP_SECONDS,
) -> StreamingQuery:
    """Start a query that ingests each new file, or new version of a file, exactly once.

    The file source detects new files. Overwritten files are found by rescanning the directory on
    each restart, and every ``sweep_seconds`` while the stream runs with a trigger interval.
    """
    write_lock = _WRITERS.setdefault(root, threading.Lock())

    def ingest_batch(files_df: DataFrame, batch_id: int | None = None) -> None:
        with write_lock:
            _ingest_new_deliveries(
                files_df, landing_dir, _chain_commits(files_df.sparkSession, root)
            )

    def poll_modified_files() -> None:
        while not query.awaitTermination(sweep_seconds):
            try:
                ingest_batch(_list_deliveries(spark.read, landing_dir))
            except Exception:
                log.exception(
                    "could not take the rewritten files of %s; will retry", landing_dir
                )

    if _chain_commits(spark, root).names():
        ingest_batch(_list_deliveries(spark.read, landing_dir))
    files_df = _list_deliveries(spark.readStream.options(**STREAM_OPTIONS), landing_dir)
    query = start(files_df, ingest_batch, root, every)
    if every:
        threading.Thread(target=poll_modified_files, daemon=True).start()
    return query


def read_streamed_chain(spark: SparkSession, root: str) -> DataFrame:
    """Read the enriched quotes from all ingested deliveries, each with its ``file_id``."""
    commits = _chain_commits(spark, root)
    return read_committed(commits, "quotes", commits.names(), LINEAGE_SCHEMA)


def start_quote_dedup(
    raw_df: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct raw quote once. Comparison is null-safe and treats NaNs as equal."""
    store = _raw_store(raw_df.sparkSession, root)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.add(
            batch_df,
            batch_id,
            RAW_SCHEMA.names,
            parse_fetch_time(col("fetch_timestamp")),
        )

    return start(raw_df, write_batch, root, every)


def read_raw_store(spark: SparkSession, root: str) -> DataFrame:
    """Read the deduplicated raw quotes ingested so far."""
    return _raw_store(spark, root).read().select(*RAW_SCHEMA.names)


def _raw_store(spark: SparkSession, root: str) -> DeduplicatedTable:
    return DeduplicatedTable(spark, f"{root}/quotes", RAW_SCHEMA)


def _chain_commits(spark: SparkSession, root: str) -> CommitLog:
    return CommitLog(spark, f"{root}/streamed_chain")


def _list_deliveries(reader, landing_dir: str) -> DataFrame:
    """List raw files without opening them, using ``spark.read`` or ``spark.readStream``."""
    files_df = reader.schema(FILE_SCHEMA).load(
        landing_dir, "binaryFile", recursiveFileLookup=True
    )
    metadata_df = files_df.select(
        "_metadata.file_path", "modificationTime", "length"
    ).toDF(*DELIVERY_KEY)
    return metadata_df.filter(col("file_path").rlike(landing.RAW_PATH_PATTERN))


def _ingest_new_deliveries(
    files_df: DataFrame, landing_dir: str, commits: CommitLog
) -> None:
    """Ingest new deliveries, committing their quotes, rejects and file metadata atomically."""
    ingested_df = commits.read("deliveries", commits.names(), files_df.schema)
    with staged(files_df.join(ingested_df, DELIVERY_KEY, "left_anti")) as new_files_df:
        min_modified_micros = new_files_df.agg(
            F.min(unix_micros("modified_at"))
        ).first()[0]
        if min_modified_micros is None:
            return
        _, lines_df = landing.scan_folder(files_df.sparkSession, landing_dir)
        recent_df = lines_df.filter(
            col("modified_at") >= timestamp_micros(lit(min_modified_micros))
        )
        with landing.judged_lines(
            new_files_df, recent_df
        ) as validated_df, commits.attempt() as commit_name:
            quotes_df = enrich_history(
                cluster_by_partition(csv_lines.accepted_quotes(validated_df, "file_id"))
            )
            partitioned_writer(quotes_df.select(*LINEAGE_SCHEMA.names)).parquet(
                commits.path("quotes", commit_name)
            )
            rejected_df = landing.rejected_lines(validated_df, landing_dir)
            rejected_df.write.parquet(commits.path("rejected_lines", commit_name))
            new_files_df.write.parquet(commits.path("deliveries", commit_name))
