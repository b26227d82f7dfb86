"""Staging directories in the cluster's shared storage, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chainwright.sources.folders import resolve_hadoop_path, replacing

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's shared directory."""
    return (
        f"{_shared_folder(spark).rstrip('/')}/chainwright/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates lineage and gives Spark accurate size statistics for planning broadcast joins.
    The files are read lazily, so cleanup is left to the shared directory's retention policy.
    """
    return write_and_read(rows, new_temp_path(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame, as in ``materialize``, and delete its files on exit."""
    with scratch_folder(rows.sparkSession, "stage") as temp_dir:
        yield write_and_read(rows, temp_dir)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path under the shared directory and delete it recursively on exit."""
    temp_dir = new_temp_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        file_system, path = resolve_hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Stage a Parquet table, swap it in for any existing table at ``path``, and read it back."""
    with replacing(rows.sparkSession, path) as staging_path:
        clustered_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        clustered_df.write.partitionBy(*partition_by).parquet(staging_path)
    return read_with_schema_of(rows, path)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if ``path`` already exists."""
    rows.write.parquet(path)
    return read_with_schema_of(rows, path)


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read ``path`` with the schema and column order of ``rows``, skipping schema inference."""
    quoted_cols = (f"`{name.replace('`', '``')}`" for name in rows.columns)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*quoted_cols)


def _shared_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chainwright-"))
    return spark.sparkContext.getCheckpointDir()
