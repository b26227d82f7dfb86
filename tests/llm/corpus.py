"""Small test corpora. All words, addresses and texts are synthetic."""

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chainwright.llm.queries import render_sql
from tests.helpers import create_df, get_physical_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names of the operators' temporary columns, plus one name that needs quoting.
COLLIDING_COLUMNS = (
    "id_hash",
    "text_hash",
    "node",
    "key",
    "count",
    "value",
    "_place",
    "a.b",
)

VOCABULARY = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in "aeiouäé"
    for c in ("n", "rt", "x", "lly")
]


def prose(seed: int, count: int, vocabulary=VOCABULARY) -> str:
    """Generate ``count`` random words separated by spaces."""
    return " ".join(random.Random(seed).choices(vocabulary, k=count))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "a"),
    (9004, "One", "é"),
    (9005, "ÉCOLE\u00a0x\u2028y\x00z \x1c 😀 İ\x85", ""),
    (None, prose(9006, 70), "b"),
    (None, prose(9007, 70), None),
    (None, None, None),
    (9008, prose(9008, 60), "b"),
    (9008, prose(9008, 60), "b"),
    (9009, prose(9009, 60), "a"),
    (9009, prose(9010, 60), "a"),
    (-9011, prose(9011, 30_000).replace("x ", "x\n", 500), "b"),
    (9012, "y" * 20_000, "a"),
]


def documents(spark, texts=(), odd: bool = True) -> DataFrame:
    """Create documents with ids from 0 across three sources, plus the edge cases if ``odd``."""
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)]
    return create_df(
        spark, rows + EDGE_CASE_DOCUMENTS * odd, DOCUMENT_SCHEMA
    ).repartition(3)


def add_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with the operators' temporary columns and ``output_columns``."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *output_columns)),
    )


def check_and_drop_colliding_columns(df: DataFrame) -> list[dict]:
    """Assert that the colliding columns are unchanged and return the rows as dicts without them."""
    assert len(df.columns) == len(set(df.columns))
    records = df.toArrow().to_pylist()
    assert all(
        record.pop(name) == "mine" for record in records for name in COLLIDING_COLUMNS
    )
    return records


def to_multiset(records, *columns: str) -> Counter:
    """Return a multiset of the given columns' value tuples, for order-independent comparison."""
    records = records.to_pylist() if isinstance(records, pa.Table) else records
    return Counter(tuple(record[name] for name in columns) for record in records)


def run_reference_sql(name: str, **tables: DataFrame) -> pa.Table:
    """Run the named report's reference SQL against the given tables in DuckDB."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        return connection.sql(render_sql(name)).to_arrow_table()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
