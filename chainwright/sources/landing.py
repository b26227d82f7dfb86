"""The landing folder, in which raw files named ``<TICKER>_options_raw.csv`` arrive.

A raw file may lie at any depth, either as a plain file or as a folder of that name holding Spark's
text parts. A ``delivery=<number>-`` in its path gives the ``file_id`` that its rows are traced to.
Files of every size are read alike, in splits.
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from chainwright.schemas import RAW_SCHEMA, LINEAGE_SCHEMA
from chainwright.session import lent_settings
from chainwright.settings import RAW_FILE_SUFFIX
from chainwright.sources import csv_lines
from chainwright.sources.folders import (
    list_child_names,
    decode_path,
    safe_folder_name,
    input_paths,
    mounted_path,
)
from chainwright.sources.tables import list_files, create_empty_df, read_table
from chainwright.sources.workspace import read_with_schema_of, scratch_folder, staged

RAW_PATH_PATTERN = re.escape(RAW_FILE_SUFFIX) + r"(/part-[^/]*\.txt)?\z"

# Minimum number of shard directories for unpacked deliveries, so Spark lists them in parallel.
MIN_SHARDS = 64

# Estimated cost of opening a raw file, in bytes. Spark's 4 MB default limits a task to 32 files.
OPEN_COST = "256k"

# Allow more concurrent writers than rejection types, so tasks skip sorting by partition column.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Terminator appended to every unpacked file. It never alters the content of the last line.
FILE_END = "\r\n"

# Lookup table in the landing directory that holds the original names of unpacked files.
NAME_TABLE = "_deliveries/names"
NAME_SCHEMA = "file_id bigint, file_name string"


def has_raw_name() -> Column:
    """Return whether ``file_name`` ends with the raw file suffix."""
    return col("file_name").endswith(RAW_FILE_SUFFIX)


def safe_file_name(file_name: Column) -> Column:
    """Sanitize a file name for any file system, preserving the raw file suffix if present."""
    stem = left(file_name, length(file_name) - len(RAW_FILE_SUFFIX))
    raw_name = concat(safe_folder_name(stem), lit(RAW_FILE_SUFFIX))
    return when(file_name.endswith(RAW_FILE_SUFFIX), raw_name).otherwise(
        safe_folder_name(file_name)
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries table: ``file_id``, ``file_name``, ``landed_at`` and ``csv_text``."""
    return read_table(spark, data_dir, "landing_files")


def parse_delivered_quotes(deliveries_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse deliveries into raw quotes, retaining the file-level columns in ``extra_cols``."""
    lines_df = csv_lines.parse_file_lines(deliveries_df.filter(has_raw_name()))
    return csv_lines.accepted_quotes(
        csv_lines.with_typed_columns(lines_df), *extra_cols
    )


def unpack_deliveries(deliveries_df: DataFrame, folder: str) -> str:
    """Write deliveries missing from the landing directory as files, and return the directory."""
    spark = deliveries_df.sparkSession
    if list_child_names(spark, folder):
        existing_ids_df = list_files(spark, folder).select(_file_id("path"))
        deliveries_df = deliveries_df.join(existing_ids_df, "file_id", "left_anti")
    deliveries_df.select("file_id", "file_name").write.parquet(
        f"{folder}/{NAME_TABLE}", "append"
    )

    num_partitions = spark.sparkContext.defaultParallelism
    files = deliveries_df.select(
        pmod(F.hash("file_id"), lit(max(num_partitions, MIN_SHARDS))).alias("shard"),
        concat_ws("-", "file_id", safe_file_name(col("file_name"))).alias("delivery"),
        "csv_text",
    )
    files = files.repartitionById(num_partitions, "shard")
    target_dir = f"{folder}/{uuid.uuid4().hex}"
    if mounted_dir := mounted_path(spark, target_dir):
        _write_plain_files(files, mounted_dir)
    else:
        files.write.partitionBy("shard", "delivery").text(target_dir, lineSep=FILE_END)
    return folder


def pack_small_files(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower the file open cost so each task can read hundreds of small files."""
    return lent_settings(spark, {"spark.sql.files.openCostInBytes": OPEN_COST})


def scan_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the raw file paths and their non-empty lines, with file and split metadata.

    Files with non-matching names, or pruned by a filter on ``modified_at``, are never opened.
    """
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines = text_df.select(
        "_metadata.file_path",
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("split"),
        make_valid_utf8("value").alias("line"),
    )
    line = col("line")
    is_raw = col("file_path").rlike(RAW_PATH_PATTERN)
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    lines = lines.filter(is_raw & ~line.isin("", "\r")).withColumn(
        "line", stripped_line
    )
    return input_paths(text_df).filter(is_raw), lines


@contextmanager
def judged_lines(files: DataFrame, lines: DataFrame) -> Iterator[DataFrame]:
    """Yield the validated data lines, each as a typed quote or with a ``rejection`` reason.

    ``lines`` comes from ``scan_folder`` and is restricted to ``files``. A file with no data lines
    produces one row. Files are read once and staged until the context exits, so a concurrent
    refresh is safe. Headers are joined per input split to avoid join skew on very large files.
    """
    join_keys = [name for name in files.columns if name in lines.columns]
    # Paths share long prefixes, so lead the sort keys with a hash to speed up comparisons.
    path_hash = {"path_hash": xxhash64("file_path")}
    with ExitStack() as stack:
        with pack_small_files(lines.sparkSession):
            staging_context = staged(
                lines.withColumn("place", monotonically_increasing_id())
            )
            indexed_df = stack.enter_context(staging_context).withColumns(path_hash)
        split_stats_df = indexed_df.groupBy(*path_hash, *join_keys, "split").agg(
            F.min(struct("split", "place", "line")).alias("opening"),
            count("*").alias("line_count"),
        )
        file_window = Window.partitionBy("file_path")
        header = F.min("opening").over(file_window)
        layouts_df = files.join(split_stats_df, join_keys, "left").select(
            "file_path",
            "split",
            _file_id("file_path"),
            header.line.alias("header"),
            header.place.alias("header_place"),
            (F.sum("line_count").over(file_window) > 1)
            .eqNullSafe(True)
            .alias("has_body"),
        )
        layouts_df = stack.enter_context(staged(csv_lines.with_layout(layouts_df)))
        with_header_df = indexed_df.join(
            layouts_df.withColumns(path_hash), [*path_hash, "file_path", "split"]
        )
        body_df = with_header_df.filter("place != header_place").drop(*path_hash)
        combined_df = body_df.unionByName(
            layouts_df.filter("NOT has_body"), allowMissingColumns=True
        )
        yield csv_lines.with_typed_columns(csv_lines.validate_lines(combined_df))


def rejected_lines(judged: DataFrame, folder: str) -> DataFrame:
    """Return the rejected lines and files with their original ``file_name``."""
    spark = judged.sparkSession
    rejected_df = judged.filter(~csv_lines.is_accepted())
    file_name = decode_path(
        regexp_extract("file_path", f"([^/]*{re.escape(RAW_FILE_SUFFIX)})", 1)
    )
    if list_child_names(spark, f"{folder}/{NAME_TABLE}"):
        names_df = spark.read.schema(NAME_SCHEMA).parquet(f"{folder}/{NAME_TABLE}")
        rejected_df = rejected_df.join(names_df.distinct(), "file_id", "left")
        file_name = coalesce("file_name", file_name)
    return rejected_df.select(
        "file_id",
        file_name.alias("file_name"),
        "rejection",
        "file_path",
        "header",
        "line",
    )


@contextmanager
def landing_quotes(
    spark: SparkSession, folder: str, rejects_path: str, keep_parsed: bool = False
) -> Iterator[DataFrame]:
    """Yield typed quotes from the directory's raw files, with their ``file_id``.

    On successful exit, overwrite the table at ``rejects_path`` with the rejected records. Set
    ``keep_parsed`` to materialize the parsed lines so repeated reads do not parse them again.
    """
    files, lines = scan_folder(spark, folder)
    if files.isEmpty():
        yield create_empty_df(spark, LINEAGE_SCHEMA).select(
            "file_id", *RAW_SCHEMA.names
        )
        return
    with ExitStack() as stack:
        validated_df = stack.enter_context(judged_lines(files, lines))
        if keep_parsed:
            validated_df = stack.enter_context(_materialize_lines(validated_df))
        yield csv_lines.accepted_quotes(validated_df, "file_id")
        rejected_lines(validated_df, folder).write.parquet(
            rejects_path, mode="overwrite"
        )


@contextmanager
def _materialize_lines(judged: DataFrame) -> Iterator[DataFrame]:
    """Stage and yield validated lines, partitioned so quotes and rejects are scanned separately."""
    spark = judged.sparkSession
    is_rejected = ~csv_lines.is_accepted()
    reject_cols = {
        name: when(is_rejected, col(name)) for name in ("file_path", "header", "line")
    }
    parsed_df = judged.withColumns(reject_cols).select(
        "file_id", *RAW_SCHEMA.names, *reject_cols, "rejection"
    )
    with scratch_folder(spark, "parsed") as temp_dir:
        with lent_settings(spark, UNSORTED_WRITE_SETTINGS):
            parsed_df.write.partitionBy("rejection").parquet(temp_dir)
        yield read_with_schema_of(parsed_df, temp_dir)


def _write_plain_files(files: DataFrame, folder: str) -> None:
    """Atomically write each delivery as a single file in a mounted directory, from the executors.

    On a mounted file system, Spark's writer creates a directory, a part file and a checksum file
    per delivery, and spawns a process for each of them if Hadoop's native library is missing.
    """

    def write_partition(batches):
        temp_name = f".{uuid.uuid4().hex}"
        for batch in batches:
            for shard, delivery, content in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                shard_dir = f"{folder}/shard={shard}"
                path = f"{shard_dir}/delivery={quote(delivery, safe='')}"
                # A retried task must not rewrite a file, or a stream would ingest it as new.
                if not os.path.exists(path):
                    os.makedirs(shard_dir, exist_ok=True)
                    with open(f"{shard_dir}/{temp_name}", "wb") as file:
                        file.write((content or b"") + FILE_END.encode())
                    os.replace(file.name, path)
        yield from ()

    binary_df = files.withColumn("csv_text", col("csv_text").cast("binary"))
    binary_df.mapInArrow(write_partition, "shard int").collect()


def _file_id(path: str) -> Column:
    return (
        regexp_extract(path, r".*/delivery=(-?\d+)-", 1)
        .try_cast("bigint")
        .alias("file_id")
    )
