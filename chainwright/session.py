"""Spark session setup for the CLI. Library functions use the caller's session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Tuned for local mode: use few shuffle partitions, but still parallelize inputs of a few megabytes.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Quotes are 20x larger in memory than in Parquet, so sorting a default 128 MB split spills to disk.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "24m",
    "spark.sql.files.maxRecordsPerFile": "1000000",
}


def session_builder(local_cores: int | str | None = None) -> SparkSession.Builder:
    """Return a builder that uses ``local_cores`` if given, or else the ``spark-submit`` config."""
    builder = SparkSession.builder.appName("chainwright")
    if local_cores is None:
        return builder
    return builder.master(f"local[{local_cores}]").config(map=SINGLE_MACHINE_SETTINGS)


@contextmanager
def lent_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily apply session config values, skipping any keys that are already set."""
    keys_to_set = [key for key in values if spark.conf.get(key, None) is None]
    try:
        for key in keys_to_set:
            spark.conf.set(key, values[key])
        yield
    finally:
        for key in keys_to_set:
            spark.conf.unset(key)
