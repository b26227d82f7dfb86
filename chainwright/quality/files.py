"""Data quality audits of the delivered raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from chainwright.functions.csv_fields import split_fields
from chainwright.functions.numbers import parse_number
from chainwright.schemas import NUMERIC_COLUMNS, RAW_SCHEMA
from chainwright.sources import csv_lines
from chainwright.sources.landing import has_raw_name, read_deliveries


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's read outcome, missing or extra columns, and rejected lines.

    The permissive reader never fails, so this report is where schema drift surfaces. Returns one
    row per file.
    """
    return audit_files(read_deliveries(spark, data_dir))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that became null because they could not be parsed as numbers.

    Returns one row per column and raw value, such as ``N/A`` or ``1,204``, with its occurrence
    count and the first file that contains it.
    """
    return find_unparseable_numbers(read_deliveries(spark, data_dir))


def audit_files(deliveries: DataFrame) -> DataFrame:
    """Return each file's outcome, missing and extra columns, and accepted/rejected line counts."""
    raw_file_text = when(has_raw_name(), col("csv_text"))
    lines = csv_lines.parse_file_lines(deliveries.withColumn("csv_text", raw_file_text))
    outcome = (
        when(~has_raw_name(), "ignored")
        .when(col("header").isNull(), "empty")
        .when(col("positions").isNull(), "bad_header")
        .otherwise("read")
    )
    is_accepted = csv_lines.is_accepted()
    file_stats = lines.groupBy(
        "file_id", "file_name", outcome.alias("outcome"), "header"
    ).agg(
        count_if(is_accepted).alias("accepted_lines"),
        count_if(~is_accepted & col("line").isNotNull()).alias("rejected_lines"),
    )
    header_names = split_fields(col("header"))
    return file_stats.select(
        "file_id",
        "file_name",
        "outcome",
        array_join(
            array_except(lit(sorted(RAW_SCHEMA.names)), header_names), ","
        ).alias("missing_columns"),
        array_size(
            F.filter(header_names, lambda name: ~name.isin(RAW_SCHEMA.names))
        ).alias("extra_count"),
        "accepted_lines",
        "rejected_lines",
    )


def find_unparseable_numbers(deliveries: DataFrame) -> DataFrame:
    """Return each numeric column's unparseable values, with their counts and first file ID."""
    lines = csv_lines.parse_file_lines(deliveries.filter(has_raw_name()))
    raw_text = col("raw_text")
    return (
        csv_lines.with_string_columns(lines)
        .unpivot("file_id", list(NUMERIC_COLUMNS), "column_name", "raw_text")
        .filter(raw_text.isNotNull() & parse_number(raw_text).isNull())
        .groupBy("column_name", "raw_text")
        .agg(
            count("*").alias("failure_count"),
            count_distinct("file_id").alias("file_count"),
            F.min("file_id").alias("first_file_id"),
        )
    )
