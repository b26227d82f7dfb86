"""Helpers for building test inputs and comparing results against reference SQL."""

import datetime as dt
import io
import math
import pkgutil
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainwright.crosscheck import render_sql
from chainwright.schemas import RAW_SCHEMA

TABLES = (
    "option_quotes",
    "landing_files",
    "vendor_chains",
    "fetch_log",
    "spot_ticks",
    "bill_rates",
    "watchlist",
)


def black_scholes_price(sign, spot, strike, years, volatility, rate=0.053):
    """Return the Black-Scholes price. ``sign`` is 1 for a call and -1 for a put."""
    std_dev = volatility * math.sqrt(years)
    d1 = (math.log(spot / strike) + rate * years) / std_dev + std_dev / 2
    cdf_d1, cdf_d2 = (
        math.erfc(-sign * d / math.sqrt(2)) / 2 for d in (d1, d1 - std_dev)
    )
    return sign * (spot * cdf_d1 - strike * math.exp(-rate * years) * cdf_d2)


def make_quote(**overrides) -> dict:
    """Build a raw quote with valid synthetic defaults, deriving the contract symbol if omitted."""
    row = {
        "ticker": "AAA",
        "expiration": "2025-07-18",
        "option_type": "call",
        "strike": 100.0,
        "spot_price": 100.0,
        "bid": 3.0,
        "ask": 3.2,
        "last_price": 3.1,
        "volume": 50.0,
        "open_interest": 10.0,
        "yf_implied_volatility": 0.25,
        "fetch_timestamp": "2025-06-18T15:00:00.000000+00:00",
    } | overrides
    if "contract_symbol" not in row:
        expiry_and_type = (
            row["expiration"].replace("-", "")[2:] + row["option_type"][0].upper()
        )
        row["contract_symbol"] = (
            f"{row['ticker']}{expiry_and_type}{round(row['strike'] * 1000):08d}"
        )
    return {name: row[name] for name in RAW_SCHEMA.names}


def make_landing_file(
    file_id: int, text: str, hour: int = 14, name: str = "AAA_options_raw.csv"
) -> dict:
    """Build a ``landing_files`` record for the given hour of the landing day."""
    landed_at = parse_utc_timestamp(f"2025-06-27T{hour}:00")
    return {
        "file_id": file_id,
        "file_name": name,
        "landed_at": landed_at,
        "csv_text": text,
    }


def create_df(spark, rows, schema: StructType | str = RAW_SCHEMA) -> DataFrame:
    """Create a DataFrame from dicts or tuples, keeping None and NaN distinct."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_expression(spark, expression: Column, rows, schema: str) -> list:
    """Evaluate the expression on each row and return the values in input order."""
    return [
        row[0] for row in create_df(spark, rows, schema).select(expression).collect()
    ]


def parse_utc_timestamp(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    limit_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    with redirect_stdout(io.StringIO()) as stdout:
        with settings(df.sparkSession, dict.fromkeys(limit_keys, "10000")):
            df.explain(mode)
    return stdout.getvalue()


def read_data_files(directory: Path) -> dict[Path, bytes]:
    """Return the contents of each data file under the directory, keyed by path."""
    paths = (path for path in directory.rglob("*") if path.is_file())
    return {
        path: path.read_bytes()
        for path in paths
        if not path.name.startswith(("_", "."))
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(target: str):
    """Inject a crash at the first call to ``target`` and assert that the block raises it."""
    with mock.patch(target, side_effect=SimulatedCrash("killed by the test")):
        with pytest.raises(Exception, match="killed by the test"):
            yield


def crash_before_commit():
    """Inject and expect a crash after files are written but before they are committed."""
    return stopped_at("chainwright.sources.commits.create_marker")


@contextmanager
def spying_on(target: str):
    """Spy on ``target`` and yield a list that collects the plan of each call's input DataFrame."""
    original, plans = pkgutil.resolve_name(target), []

    def spy(df, *args):
        plans.append(get_physical_plan(df))
        return original(df, *args)

    with mock.patch(target, spy):
        yield plans


def csv_text(rows, columns=tuple(RAW_SCHEMA.names), newline="\n") -> str:
    """Serialize raw quotes as the CSV text of a landing file."""
    lines = [
        columns,
        *(["" if row.get(c) is None else str(row[c]) for c in columns] for row in rows),
    ]
    return "".join(",".join(line) + newline for line in lines)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override session config values."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


@cache
def stated(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query and cache its result."""
    return run_sql(data_dir, render_sql(name))


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a pandas DataFrame with timezone-naive UTC timestamps."""
    return _normalize_table(data).to_pandas()


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-9):
    """Assert equal schemas and rows, ignoring row order. Tolerances apply only to float columns."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol, atol, err_msg=name
            )
            actual_col, expected_col = actual_col.is_null(), expected_col.is_null()
        mismatches = [
            i
            for i, (a, b) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            )
            if a != b
        ]
        assert not mismatches, (
            name,
            *(table.take(mismatches[:2]).to_pylist() for table in (actual, expected)),
        )


def _normalize_table(data) -> pa.Table:
    if isinstance(data, pd.DataFrame):
        data = pa.Table.from_pandas(data, preserve_index=False)
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
