"""Column expressions for documents, and a lookup join that attaches results to their rows."""

import string
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    translate,
    xxhash64,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Surrogate key for a document in narrow tables. It is never null, distinguishes different texts
# with the same id, and distributes duplicate texts across tasks to avoid skew.
DOC_KEY = ["id_hash", "text_hash"]
DOC_KEY_SCHEMA = "id_hash long, text_hash long"


def document_key(*extra_columns: str) -> dict[str, Column]:
    """Build the ``DOC_KEY`` columns. Rows with equal id, text and ``extra_columns`` share a key."""
    return dict(
        zip(DOC_KEY, (xxhash64("doc_id"), xxhash64(text_or_empty(), *extra_columns)))
    )


def select_keyed_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select document keys and texts. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    key_columns = [expr.alias(name) for name, expr in document_key().items()]
    return docs.select(
        *key_columns, make_valid_utf8(text_or_empty()).alias("text"), *extra_columns
    )


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must be unique by key, onto ``df``.

    ``join_key`` maps columns of ``lookup_df`` to expressions over ``df`` and defaults to the
    document key. Rows with the same key need not be colocated, so AQE can split skewed partitions.
    """
    join_key = document_key() if join_key is None else join_key
    key_aliases = {name: temp_column_name() for name in join_key}
    lookup_aliases = {
        name: temp_column_name() for name in lookup_df.columns
    } | key_aliases
    keyed = df.withColumns({key_aliases[name]: expr for name, expr in join_key.items()})
    joined = keyed.join(
        lookup_df.toDF(*lookup_aliases.values()), list(key_aliases.values()), "left"
    )
    added_columns = {
        name: col(alias)
        for name, alias in lookup_aliases.items()
        if name not in join_key
    }
    return joined.withColumns(added_columns).drop(*lookup_aliases.values())


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *input_columns: str
) -> DataFrame:
    """Apply ``operator`` and return its rows and ``text`` with exactly the columns of ``docs``.

    The operator receives ``doc_id``, ``text`` and ``input_columns``. All original columns except
    ``text`` are restored from a struct, so columns it adds cannot overwrite them.
    """
    passthrough_column = temp_column_name()
    packed = docs.select(
        "doc_id",
        "text",
        *input_columns,
        struct("*").dropFields("text").alias(passthrough_column),
    )
    columns = [
        col(name) if name == "text" else col(passthrough_column)[name]
        for name in docs.columns
    ]
    return operator(packed).select(columns).toDF(*docs.columns)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by an empty string."""
    return coalesce(col(column), lit(""))


def words(text: Column) -> Column:
    """Split the text on ASCII whitespace into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even inside array functions."""
    return transform(array(value), body)[0]
