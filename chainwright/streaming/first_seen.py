"""A table that deduplicates a stream, no matter how late the duplicates arrive."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_from_unix_date,
    expr,
    floor,
    lit,
    log2,
    pmod,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import DateType, LongType, StructField, StructType

from chainwright.functions.times import DAY, MINUTE, period_number, utc_date
from chainwright.operators.columns import with_costly_columns
from chainwright.sources.folders import list_child_names
from chainwright.sources.workspace import staged

# The event time in microseconds, followed by the two partition columns.
POSITION_FIELDS = (
    StructField("micros", LongType()),
    StructField("day", DateType()),
    StructField("batch_id", LongType()),
)

# Approximate maximum number of distinct rows per task. Larger batches get more tasks.
ROWS_PER_TASK = 250_000

# Inclusive time ranges in microseconds. Rows with a null event time have the range (None, None).
Spans = list[tuple[int | None, int | None]]


class DeduplicatedTable:
    """A Parquet table, partitioned by day and micro-batch, that is its own deduplication state.

    A streaming ``dropDuplicates`` without a watermark would keep a second copy of all history as
    state, and shuffle every duplicate of a row to one task. Instead, each batch is split into
    fixed-size partitions, heavily duplicated keys are partially deduplicated first to limit skew,
    and the batch is compared only with stored rows in the time spans it covers.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        """Return the stored rows, including the ``POSITION_FIELDS`` columns."""
        return self.spark.read.schema(
            StructType([*self.schema, *POSITION_FIELDS])
        ).parquet(self.path)

    def around(self, spans: Spans, margin: int = 0) -> DataFrame:
        """Return stored rows within ``margin`` microseconds of the spans, pruning other files."""

        def build_span_filter(start: int | None, end: int | None) -> Column:
            if start is None:
                return col("day").isNull() & col("micros").isNull()
            bounds = start - margin, end + margin
            day_bounds = (date_from_unix_date(lit(bound // DAY)) for bound in bounds)
            return col("day").between(*day_bounds) & col("micros").between(*bounds)

        return self.read().filter(
            reduce(or_, (build_span_filter(*span) for span in spans), lit(False))
        )

    def add(
        self,
        batch_df: DataFrame,
        batch_id: int,
        key_cols: Sequence[str],
        event_time: Column,
    ) -> Spans:
        """Write one row for each new key in ``key_cols``, and return the batch's time spans.

        Duplicates must have the same ``event_time``. A replayed batch overwrites only its own files.
        """
        timed_df = with_costly_columns(batch_df, {"micros": unix_micros(event_time)})
        timestamp = timestamp_micros("micros")
        df = timed_df.select(
            *self.schema.names, "micros", utc_date(timestamp).alias("day")
        )
        minute_stats = df.groupBy(
            "day", period_number(timestamp, MINUTE).alias("minute")
        ).agg(
            F.min("micros").alias("first"),
            F.max("micros").alias("last"),
            count("*").alias("size"),
        )
        with staged(minute_stats) as minute_stats:
            max_micros, size, max_minute_size = minute_stats.agg(
                F.max("last"), F.sum("size"), F.max("size")
            ).first()
            spans = _build_time_spans(minute_stats, max_micros)
            if list_child_names(self.spark, self.path, "day=*"):
                existing_df = self.around(spans).filter(col("batch_id") < batch_id)
                seen_keys = existing_df.select(struct(*key_cols).alias("seen"))
                df = df.join(seen_keys, struct(*key_cols) == col("seen"), "left_anti")
            # Duplicates fall in the same minute, so a key can exceed ROWS_PER_TASK only if its minute does.
            if size and max_minute_size > ROWS_PER_TASK:
                split_df = df.withColumn("_split", spark_partition_id())
                df = _deduplicate(
                    split_df, [*key_cols, "_split"], minute_stats, size
                ).drop("_split")
            (
                _deduplicate(df, key_cols, minute_stats, size or 1)
                .withColumn("batch_id", lit(batch_id))
                .write.partitionBy("day", "batch_id")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.path, mode="overwrite")
            )
        return spans


def _deduplicate(
    df: DataFrame, key_cols: Sequence[str], minute_stats: DataFrame, size: int
) -> DataFrame:
    """Return one row per key, using evenly sized partitions that each cover few days.

    Days get consecutive offset ranges sized by row count, and the full range is split evenly into
    partitions. A row's key hash is its offset within its day, so duplicates are co-located and a
    high-volume day is spread across partitions.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(size / ROWS_PER_TASK)
    )
    # One row per day, so this stays small enough for an unpartitioned window and a broadcast.
    day_counts = minute_stats.groupBy(col("day").alias("_day")).agg(
        F.sum("size").alias("_length")
    )
    day_offset = F.sum("_length").over(Window.orderBy("_day")) - col("_length")
    row_offset = col("_start") + pmod(xxhash64(*key_cols), "_length")
    return (
        df.join(
            broadcast(day_counts.withColumn("_start", day_offset)),
            expr("day <=> _day"),
            "left",
        )
        .select(
            *df.columns, (row_offset / size * num_partitions).cast("int").alias("_task")
        )
        .repartitionById(num_partitions, "_task")
        .dropDuplicates(["_task", *key_cols])
        .drop("_task")
    )


def _build_time_spans(minute_stats: DataFrame, max_micros: int | None) -> Spans:
    """Bucket event times by log2 of age into at most 35 spans, so late rows get separate spans."""
    age_bucket = floor(log2((lit(max_micros) - col("last")) / MINUTE + 1))
    spans_df = minute_stats.groupBy(age_bucket).agg(F.min("first"), F.max("last"))
    return [(start, end) for _, start, end in spans_df.collect()]
