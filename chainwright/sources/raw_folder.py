"""Read and write the raw directory: per-ticker CSVs from the ingest job and any delivered files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, max_by, struct

from chainwright.schemas import RAW_SCHEMA
from chainwright.settings import RAW_FILE_SUFFIX
from chainwright.sources.folders import list_child_names, input_paths
from chainwright.sources.landing import (
    FILE_END,
    RAW_PATH_PATTERN,
    has_raw_name,
    landing_quotes,
    safe_file_name,
)
from chainwright.sources.tables import create_empty_df

# The ingest job writes each ticker as CSV part files under ``file=<TICKER>_options_raw.csv``.
FILE_FOLDER = "file"
LANDED_PATH_PATTERN = rf"/{FILE_FOLDER}=[^/]*/part-[^/]*\.csv\z"

# Use standard quoting and no whitespace trimming so strings round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap each one at about 128 MB.
ROWS_PER_FILE = 1_000_000


def land_quotes(quotes_df: DataFrame, raw_dir: str) -> None:
    """Overwrite the CSV partitions of the tickers in ``quotes_df``, leaving others unchanged."""
    file_name = safe_file_name(concat("ticker", lit(RAW_FILE_SUFFIX)))
    (
        quotes_df.select(*RAW_SCHEMA.names, file_name.alias(FILE_FOLDER))
        .hint("rebalance", FILE_FOLDER)
        .write.partitionBy(FILE_FOLDER)
        .options(
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=ROWS_PER_FILE,
            **CSV_OPTIONS,
        )
        .csv(raw_dir, mode="overwrite")
    )


def land_latest_deliveries(deliveries_df: DataFrame, raw_dir: str) -> None:
    """Overwrite each raw file's ingest partition with the latest delivery of that file."""
    latest_file_id = max_by("file_id", struct("landed_at", "file_id")).alias("file_id")
    latest_ids_df = (
        deliveries_df.filter(has_raw_name()).groupBy("file_name").agg(latest_file_id)
    )
    (
        deliveries_df.join(latest_ids_df, "file_id", "left_semi")
        .select("csv_text", safe_file_name(col("file_name")).alias(FILE_FOLDER))
        .write.partitionBy(FILE_FOLDER)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .text(raw_dir, lineSep=FILE_END)
    )


def read_landed_quotes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the quotes written by the ingest job. File headers must match the raw schema."""
    if not list_child_names(spark, raw_dir, f"{FILE_FOLDER}=*"):
        return create_empty_df(spark, RAW_SCHEMA)
    reader = spark.read.schema(RAW_SCHEMA).options(
        enforceSchema=False, multiLine=True, **CSV_OPTIONS
    )
    df = reader.csv(raw_dir, mode="FAILFAST", recursiveFileLookup=True)
    return df.filter(col("_metadata.file_path").rlike(LANDED_PATH_PATTERN))


@contextmanager
def raw_folder_quotes(
    spark: SparkSession, raw_dir: str, rejects_path: str, keep_parsed: bool = False
) -> Iterator[DataFrame]:
    """Yield all raw quotes in the directory; ``is_ingested`` flags those from the ingest job.

    Delivered files are parsed permissively, with rejected records written to ``rejects_path``. Set
    ``keep_parsed`` to parse them only once when the quotes are read multiple times.
    """
    ingested_df = read_landed_quotes(spark, raw_dir).withColumn(
        "is_ingested", lit(True)
    )
    if not list_child_names(spark, raw_dir):
        yield ingested_df
        return
    with landing_quotes(spark, raw_dir, rejects_path, keep_parsed) as delivered_df:
        yield ingested_df.union(delivered_df.select(*RAW_SCHEMA.names, lit(False)))


def has_raw_files(spark: SparkSession, raw_dir: str) -> bool:
    """Return whether any raw files exist, so a mistyped path does not empty the enriched table."""
    if not list_child_names(spark, raw_dir):
        return False
    paths_df = input_paths(spark.read.text(raw_dir, recursiveFileLookup=True))
    is_raw = col("file_path").rlike(f"{RAW_PATH_PATTERN}|{LANDED_PATH_PATTERN}")
    return not paths_df.filter(is_raw).isEmpty()
