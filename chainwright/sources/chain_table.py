"""Read and write the enriched table, stored as Parquet partitioned by ticker and expiration.

A partition value that is unsafe as a directory name, such as a very long one, is replaced by its
digest. The original value is stored in the data files and restored by this module's readers.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    Row,
    SparkSession,
)
from pyspark.sql.functions import coalesce, col, count, lit, nullif
from pyspark.sql.types import StringType, StructField, StructType

from chainwright.functions.times import parse_expiry
from chainwright.schemas import ENRICHED_SCHEMA, PARTITION_COLUMNS
from chainwright.sources.commits import CommitLog
from chainwright.sources.folders import (
    DIGEST_MARKER,
    list_child_names,
    create_marker,
    safe_folder_name,
    escape_glob,
    replacing,
)
from chainwright.sources.tables import create_empty_df

# Maps each partition column to the column that stores its original value when it is hashed.
FULL_VALUE_COLUMNS = {name: f"{name}_in_full" for name in PARTITION_COLUMNS}

# A marker file with this prefix and a date hides the partitions that expire before that date.
RETIRED_MARKER = "_retired-before-"


class RowCountMismatch(RuntimeError):
    """Raised when the number of rows written differs from the number of input rows."""


def read_chain_table(
    spark: SparkSession,
    path: str,
    schema: StructType = ENRICHED_SCHEMA,
    *extra_cols: str,
) -> DataFrame:
    """Read live partitions with an explicit schema; inference would cast expirations to dates."""
    stored_df = spark.read.schema(_storage_schema(schema)).parquet(path)
    return _restore_partition_values(
        _filter_live_partitions(stored_df, path), [*schema.names, *extra_cols]
    )


def read_partition(
    spark: SparkSession,
    path: str,
    ticker: str,
    expiration: str,
    schema: StructType = ENRICHED_SCHEMA,
) -> DataFrame:
    """Read the partition for this exact ticker and expiration; empty if it is missing or retired.

    Filtering the full table would read the same files, but would list every partition first.
    """
    one_row = spark.sql("VALUES (0)")
    partition_values = one_row.select(
        safe_folder_name(lit(ticker)), safe_folder_name(lit(expiration))
    ).first()
    partition_dir = path
    for column, value in zip(PARTITION_COLUMNS, partition_values):
        child_names = {
            unquote(name): name for name in list_child_names(spark, partition_dir)
        }
        if (name := child_names.get(f"{column}={value}")) is None:
            return create_empty_df(spark, schema)
        partition_dir = f"{partition_dir}/{name}"
    reader = spark.read.schema(_storage_schema(schema)).option("basePath", path)
    return _restore_partition_values(
        _filter_live_partitions(reader.parquet(escape_glob(partition_dir)), path),
        schema.names,
    )


def read_committed(
    commit_log: CommitLog,
    table: str,
    commit_names: Sequence[str],
    schema: StructType,
    *extra_cols: str,
) -> DataFrame:
    """Read the rows that the given commits wrote to a table with this partition layout."""
    stored_df = commit_log.read(table, commit_names, _storage_schema(schema))
    return _restore_partition_values(stored_df, [*schema.names, *extra_cols])


def get_retirement_cutoff(spark: SparkSession, path: str) -> dt.date | None:
    """Return the expiry date before which partitions are retired, or None if there is no cutoff."""
    markers = list_child_names(spark, path, f"{RETIRED_MARKER}*")
    return (
        dt.date.fromisoformat(markers[-1].removeprefix(RETIRED_MARKER))
        if markers
        else None
    )


def retire_partitions(spark: SparkSession, path: str, cutoff: dt.date) -> None:
    """Atomically and permanently hide partitions expiring before ``cutoff`` from all readers."""
    create_marker(spark, f"{path}/{RETIRED_MARKER}{cutoff.isoformat()}")


def expires_before(cutoff: dt.date) -> Column:
    """Return a partition-pruning predicate for expirations before ``cutoff``. It is never null."""
    return (parse_expiry(col("expiration")) < lit(cutoff)).eqNullSafe(True)


def cluster_by_partition(df: DataFrame) -> DataFrame:
    """Rebalance so that each small partition goes to one task and large ones are split up."""
    return df.hint("rebalance", *PARTITION_COLUMNS)


def partitioned_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for the table's partition layout.

    Apply ``cluster_by_partition`` first to avoid both many small files and oversized ones.
    """
    partition_exprs = {name: safe_folder_name(col(name)) for name in PARTITION_COLUMNS}
    full_values = {
        FULL_VALUE_COLUMNS[name]: nullif(col(name), partition_exprs[name])
        for name in PARTITION_COLUMNS
    }
    return df.withColumns(partition_exprs | full_values).write.partitionBy(
        *PARTITION_COLUMNS
    )


def replace_partitions(df: DataFrame, path: str) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all others untouched."""
    writer = partitioned_writer(cluster_by_partition(df)).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")


def rebuild_table(
    raw_df: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    path: str,
    inspect: Callable[[DataFrame], DataFrame] | None = None,
    marker: str | None = None,
) -> Row:
    """Enrich the raw rows and replace the whole table, after validating the row count.

    Rows are shuffled before enrichment, while they are still narrow. The staged table is read back
    once and passed to ``inspect``, which must produce a single row with a ``row_count``; that row
    is returned. If ``marker`` is given, a file with that name is published with the table.
    """
    spark = raw_df.sparkSession
    input_metrics = Observation()
    enriched_df = enrich(
        cluster_by_partition(raw_df.observe(input_metrics, count("*").alias("rows")))
    )
    with replacing(spark, path) as staging_dir:
        partitioned_writer(enriched_df).parquet(staging_dir)
        staged_df = read_chain_table(spark, staging_dir, enriched_df.schema)
        stats = (
            inspect(staged_df)
            if inspect
            else staged_df.agg(count("*").alias("row_count"))
        ).first()
        # The observed count saves a scan, but it overcounts when tasks rerun after executor loss
        # and is unavailable for empty input. Recount the input only on a mismatch or empty output.
        counts_match = (
            stats.row_count > 0 and input_metrics.get["rows"] == stats.row_count
        )
        validate_row_count(
            stats.row_count if counts_match else raw_df.count(), stats.row_count, path
        )
        if marker:
            create_marker(spark, f"{staging_dir}/{marker}")
    return stats


def validate_row_count(rows_read: int, rows_written: int, target: str) -> None:
    """Raise ``RowCountMismatch`` if the read and written row counts differ."""
    if rows_read != rows_written:
        raise RowCountMismatch(
            f"read {rows_read:,} rows but wrote {rows_written:,} for {target}"
        )


def _storage_schema(schema: StructType) -> StructType:
    return StructType(
        [
            *schema,
            *(StructField(name, StringType()) for name in FULL_VALUE_COLUMNS.values()),
        ]
    )


def _filter_live_partitions(df: DataFrame, path: str) -> DataFrame:
    cutoff = get_retirement_cutoff(df.sparkSession, path)
    return df.filter(~expires_before(cutoff)) if cutoff else df


def _restore_partition_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore hashed partition values in a separate scan, so the rest can still be pruned."""
    ticker_hashed, expiration_hashed = (
        col(name).startswith(DIGEST_MARKER) for name in PARTITION_COLUMNS
    )
    has_digest = (ticker_hashed | expiration_hashed).eqNullSafe(True)
    restored_cols = [
        coalesce(FULL_VALUE_COLUMNS[name], name) if name in FULL_VALUE_COLUMNS else name
        for name in columns
    ]
    return (
        df.filter(~has_digest)
        .select(*columns)
        .union(df.filter(has_digest).select(restored_cols))
    )
