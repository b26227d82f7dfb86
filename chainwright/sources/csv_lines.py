"""Permissive parsing of raw CSV text with per-file headers.

Spark's CSV reader applies one column order to all files. Delivered files may reorder, add or omit
columns, so each line is parsed against its own file's header, using only Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    array_size,
    col,
    explode_outer,
    expr,
    get,
    lit,
    size,
    split,
    substr,
    when,
)

from chainwright.functions.csv_fields import split_fields
from chainwright.functions.numbers import parse_number
from chainwright.operators.columns import with_costly_columns
from chainwright.schemas import NUMERIC_COLUMNS, RAW_SCHEMA

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``csv_text`` with its parsed header and a ``body`` of non-empty lines."""
    text = col("csv_text")
    text = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    files = with_costly_columns(
        files, {"body": array_remove(split(text, r"\r?\n"), "")}
    )
    header_and_body = {
        "header": get("body", 0),
        "body": F.slice("body", 2, size("body")),
    }
    return with_layout(files.drop("csv_text").withColumns(header_and_body))


def with_layout(files: DataFrame) -> DataFrame:
    """Parse each file's ``header`` into ``names``, ``width`` (column count) and ``positions``.

    ``positions`` holds each raw column's 1-based index, and is null unless all appear exactly once.
    """
    header_names = col("names")
    positions = array(
        *(array_position(header_names, name).cast("int") for name in RAW_SCHEMA.names)
    )
    raw_names = F.filter(header_names, lambda name: name.isin(RAW_SCHEMA.names))
    is_valid_header = (array_min(positions) > 0) & (size(raw_names) == len(RAW_SCHEMA))
    files_with_names = files.withColumn("names", split_fields(col("header")))
    layout = {
        "width": array_size(header_names),
        "positions": when(is_valid_header, positions),
    }
    return with_costly_columns(files_with_names, layout)


def parse_file_lines(files: DataFrame) -> DataFrame:
    """Explode each ``csv_text`` into validated data lines. A file with none yields one row."""
    return validate_lines(
        split_files(files).withColumn("line", explode_outer("body")).drop("body")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``line`` against its file's layout, adding ``fields`` and any ``rejection``."""
    rejection = (
        when(col("header").isNull(), "empty_file")
        .when(col("positions").isNull(), "bad_header")
        .when(col("line").isNull(), "header_only")
        .when(col("line") == col("header"), "repeated_header")
        .when(array_size("fields") != col("width"), "field_count")
    )
    parsed_lines = with_costly_columns(lines, {"fields": split_fields(col("line"))})
    return parsed_lines.withColumn("rejection", rejection).drop("names", "width")


def with_string_columns(lines: DataFrame) -> DataFrame:
    """Add the raw columns to validated lines as strings. They are null for rejected lines."""
    positions = when(is_accepted(), col("positions"))
    string_cols = {
        name: expr(f"nullif(element_at(fields, positions[{index}]), '')")
        for index, name in enumerate(RAW_SCHEMA.names)
    }
    return lines.withColumn("positions", positions).withColumns(string_cols)


def with_typed_columns(lines: DataFrame) -> DataFrame:
    """Add the raw columns to validated lines, cast to their schema types."""
    numeric_cols = {name: parse_number(col(name)) for name in NUMERIC_COLUMNS}
    return with_costly_columns(with_string_columns(lines), numeric_cols)


def is_accepted() -> Column:
    """Return whether a line passed validation."""
    return col("rejection").isNull()


def accepted_quotes(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and the raw columns from accepted ``with_typed_columns`` lines."""
    return lines.filter(is_accepted()).select(*extra_cols, *RAW_SCHEMA.names)
