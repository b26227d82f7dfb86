"""Sorted runs of hashes, stored as bucketed Parquet for shuffle-free joins and merges."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chainwright.llm.documents import temp_column_name

RUN_SCHEMA = "hash binary, documents long"


def write_run(counts: DataFrame, path: str, num_buckets: int) -> None:
    """Write a new run. Input already partitioned by bucket produces one file per bucket."""
    with _temp_table_name(counts.sparkSession) as table:
        writer = counts.write.bucketBy(num_buckets, "hash").sortBy("hash")
        writer.saveAsTable(table, "parquet", path=path)


def read_run(spark: SparkSession, path: str, num_buckets: int) -> DataFrame:
    """Read a run written with ``num_buckets`` buckets, with one partition per bucket."""
    bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {num_buckets} BUCKETS"
    with _temp_table_name(spark) as table:
        ddl = f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet {bucket_spec}"
        spark.sql(ddl + " LOCATION {path}", path=path)
        # This no-op filter forces row-based execution for a union of runs. With bare columnar scans,
        # Spark 4.1 plans for aligned buckets without aligning them, splitting a key's sum across rows.
        return spark.table(table).filter("documents > 0")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit, keeping its data files.

    A table is needed because Spark reads bucketing metadata only from the catalog.
    """
    name = f"sorted_run{temp_column_name()}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
