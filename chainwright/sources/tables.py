"""Read the feed's input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from chainwright.schemas import RAW_SCHEMA, require_raw_schema

QUOTE_TABLE = "option_quotes"

# Cap the micro-batch size so a large backlog is processed incrementally. Also lift the file age
# limit: by default, Spark ignores files more than a week older than the newest one.
STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 2**30, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw quote history and validate it against the raw schema."""
    return require_raw_schema(read_table(spark, data_dir, QUOTE_TABLE)).select(
        *RAW_SCHEMA.names
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream."""
    # File streams require a directory or glob; the braces form a glob that also matches one file.
    return (
        spark.readStream.schema(read_table(spark, data_dir, table).schema)
        .options(**STREAM_OPTIONS)
        .parquet(f"{data_dir}/{{{table}.parquet}}")
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets Spark optimize away joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list file ``path``, ``modificationTime`` and ``length``, reading no contents."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")


def fingerprint(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a metadata hash that changes when a table file is added, removed or rewritten."""
    files_df = list_files(spark, f"{data_dir}/{table}.parquet")
    return files_df.agg(F.hex(bit_xor(xxhash64(*files_df.columns)))).first()[0]


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum aggregate to detect added, removed or changed rows."""
    # Spark's hash skips nulls, so include a null bitmask in the hash.
    null_mask = " + ".join(
        f"int({name} IS NULL) * {2**i}" for i, name in enumerate(columns)
    )
    return F.sum(xxhash64(*columns, expr(null_mask)).cast("decimal(28,0)")).alias(
        "checksum"
    )


def filter_to_range(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Apply a pushdown filter for ``column`` being null or within its range in ``reference_df``."""
    low, high = reference_df.agg(F.min(column), F.max(column)).first()
    # Invalid UTF-8 bytes are replaced when collected, so such a bound would exclude matching rows.
    if "\N{REPLACEMENT CHARACTER}" in f"{low}{high}":
        return df
    return df.filter(col(column).isNull() | col(column).between(lit(low), lit(high)))
