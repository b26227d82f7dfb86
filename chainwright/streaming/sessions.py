"""Sessionize fetches into refresh sessions: periods when a ticker was fetched with no long gap.

Spark's session windows either need a watermark, which would drop late fetches, or rewrite the full
output from state. Instead, the session table acts as the state and each batch is merged into it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, unix_micros, upper
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chainwright.functions.times import HOUR, period_number
from chainwright.operators.ranking import first_per_group
from chainwright.sources.keyed_table import KeyedTable
from chainwright.sources.tables import create_empty_df, stream_table
from chainwright.sources.workspace import new_temp_path
from chainwright.streaming.first_seen import DeduplicatedTable
from chainwright.streaming.runner import start

MAX_GAP = 2 * HOUR

SESSION_KEY = ("ticker", "first_pull_at")
SESSION_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("first_pull_at", TimestampType()),
        StructField("last_pull_at", TimestampType()),
        StructField("pull_count", LongType()),
    ]
)


def stream_refresh_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the periods in which each ticker was fetched at least every two hours.

    Returns one row per session, including open ones. A ticker's data is stale between sessions.
    """
    root = output_dir or new_temp_path(spark, "sessions")
    fetch_log = stream_table(spark, data_dir, "fetch_log")
    start_refresh_sessions(fetch_log, root, every).awaitTermination()
    return read_sessions(spark, root)


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all sessions as of the last completed batch, including open ones."""
    table = _session_table(spark, output_dir)
    return (
        table.read().filter("pull_count > 0")
        if table.exists()
        else create_empty_df(spark, SESSION_SCHEMA)
    )


def start_refresh_sessions(
    fetch_log: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start the query that upserts sessions. A late fetch may extend a session or merge two."""
    spark = fetch_log.sparkSession
    ticker = upper("ticker").alias("ticker")
    fetches = fetch_log.filter("succeeded").select("fetch_id", ticker, "started_at")
    fetch_table = DeduplicatedTable(spark, f"{output_dir}/pulls", fetches.schema)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        fetch_table.add(batch_df, batch_id, ["fetch_id"], col("started_at"))
        new_sessions = _sessionize_by_bucket(
            fetch_table.read().filter(col("batch_id") == batch_id)
        )
        _session_table(spark, output_dir).upsert(
            _session_updates(read_sessions(spark, output_dir), new_sessions), batch_id
        )

    return start(fetches, upsert_sessions, output_dir, every)


def _session_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/sessions", SESSION_KEY)


def _session_updates(stored_sessions: DataFrame, new_sessions: DataFrame) -> DataFrame:
    """Merge new sessions with nearby stored ones. Superseded sessions get ``pull_count = 0``."""
    cutoff = (unix_micros(F.min("first_pull_at")) - MAX_GAP).alias("reach")
    candidates = (
        stored_sessions.join(new_sessions.groupBy("ticker").agg(cutoff), "ticker")
        .filter(unix_micros("last_pull_at") >= col("reach"))
        .select(*SESSION_SCHEMA.names)
    )
    tombstones = candidates.withColumn("pull_count", lit(0))
    merged = _merge_sessions(candidates.unionByName(new_sessions))
    return first_per_group(
        merged.unionByName(tombstones), SESSION_KEY, [desc("pull_count")]
    )


def _sessionize_by_bucket(fetches: DataFrame) -> DataFrame:
    """Pre-aggregate by ticker and ``MAX_GAP`` time bucket, whose fetches always share a session."""
    return (
        fetches.groupBy("ticker", period_number(col("started_at"), MAX_GAP))
        .agg(
            F.min("started_at").alias("first_pull_at"),
            F.max("started_at").alias("last_pull_at"),
            count("*").alias("pull_count"),
        )
        .select(*SESSION_SCHEMA.names)
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each ticker's sessions that overlap or are at most ``MAX_GAP`` apart.

    Window partitions stay small because a ticker has at most a few sessions per day.
    """
    ticker_window = Window.partitionBy("ticker").orderBy(
        "first_pull_at", "last_pull_at"
    )
    max_prev_end = F.max("last_pull_at").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = unix_micros("first_pull_at") - unix_micros(max_prev_end)
    return (
        sessions.withColumn("is_apart", gap > MAX_GAP)
        .withColumn("session_no", count_if("is_apart").over(ticker_window))
        .groupBy("ticker", "session_no")
        .agg(
            F.min("first_pull_at").alias("first_pull_at"),
            F.max("last_pull_at").alias("last_pull_at"),
            F.sum("pull_count").alias("pull_count"),
        )
        .select(*SESSION_SCHEMA.names)
    )
