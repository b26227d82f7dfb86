"""Tests for the closed-form metrics, parsers and end-to-end enrichment, using hand-checked values."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import col, lit

from chainwright.functions import metrics
from chainwright.functions.csv_fields import split_fields
from chainwright.functions.numbers import parse_number, rounded
from chainwright.functions.sql import register_metric_functions
from chainwright.functions.times import (
    format_fetch_time,
    parse_expiry,
    parse_fetch_time,
)
from chainwright.operators.enrich import enrich_as_of, enrich_history
from chainwright.schemas import ENRICHED_SCHEMA, RAW_SCHEMA, SchemaMismatch
from chainwright.sources.tables import read_quotes
from tests.helpers import assert_same_rows, evaluate_expression, create_df, make_quote

AS_OF = dt.date(2026, 1, 1)

ONE_YEAR_CALL = make_quote(expiration="2027-01-01", bid=9.5, ask=10.5)
ONE_YEAR_CALL_METRICS = {
    "dte": 365,
    "moneyness": 1.0,
    "mid_price": 10.0,
    "bid_ask_spread_pct": 0.1,
    "implied_volatility": 0.183588,
    "volume_oi_ratio": 5.0,
    "is_put": 0,
}
NULL_IV_METRICS = {"implied_volatility": None}
PUT_METRICS = {"implied_volatility": 0.320772}
MISSING_QUOTE_METRICS = {
    "mid_price": None,
    "bid_ask_spread_pct": None,
    **NULL_IV_METRICS,
}

# Pairs of (raw quote overrides, expected metric overrides).
EDGE_CASES = (
    ({}, {}),
    ({"option_type": "put"}, {"is_put": 1, **PUT_METRICS}),
    ({"option_type": "PUT"}, PUT_METRICS),
    ({"option_type": " call"}, PUT_METRICS),
    ({"option_type": "C"}, {}),
    ({"option_type": None}, NULL_IV_METRICS),
    ({"expiration": "2027-1-1"}, {}),
    ({"expiration": "2026-01-01"}, {"dte": 0, **NULL_IV_METRICS}),
    ({"expiration": "2025-12-01"}, {"dte": 0, **NULL_IV_METRICS}),
    ({"expiration": ""}, {"dte": None, **NULL_IV_METRICS}),
    ({"spot_price": 0.0}, {"moneyness": None, **NULL_IV_METRICS}),
    ({"strike": None}, {"moneyness": None, **NULL_IV_METRICS}),
    ({"bid": None}, MISSING_QUOTE_METRICS),
    ({"bid": math.nan}, MISSING_QUOTE_METRICS),
    ({"ask": math.inf}, MISSING_QUOTE_METRICS),
    ({"bid": 0.0, "ask": 0.0}, MISSING_QUOTE_METRICS | {"mid_price": 0.0}),
    ({"bid": 10.5, "ask": 9.5}, {"bid_ask_spread_pct": -0.1}),
    (
        {"bid": 98.5, "ask": 99.5},
        {"mid_price": 99.0, "bid_ask_spread_pct": 0.010101, **NULL_IV_METRICS},
    ),
    (
        {"bid": 0.9, "ask": 1.1},
        {"mid_price": 1.0, "bid_ask_spread_pct": 0.2, **NULL_IV_METRICS},
    ),
    ({"last_price": 55.0}, {}),
    ({"open_interest": 0.0}, {"volume_oi_ratio": None}),
    ({"volume": None}, {"volume_oi_ratio": None}),
)


def assert_column_function(spark, function, input_type, cases):
    """Assert that the Column function maps each key of ``cases`` (a scalar or tuple) to its value."""
    rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
    names = [f"input_{index}" for index in range(len(rows[0]))]
    schema = ", ".join(f"{name} {input_type}" for name in names)
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, function(*map(col, names)), rows, schema),
            )
        )
        == cases
    )


def test_days_to_expiration_clamps_at_zero_and_parses_dates_strictly(spark):
    cases = {"2026-01-31": 30, "2026-2-1": 31, "2026-01-01": 0, "2025-12-27": 0}
    invalid = (
        None,
        "",
        "soon",
        "2026-02-30",
        "2026-02",
        " 2026-01-31",
        "2026-01-31T00",
    )

    def compute_dte(expiration):
        return metrics.days_to_expiration(parse_expiry(expiration), lit(AS_OF))

    assert_column_function(spark, compute_dte, "string", cases | dict.fromkeys(invalid))


def test_moneyness_requires_a_positive_spot(spark):
    cases = {
        (100.0, 100.0): 1.0,
        (110.0, 100.0): 1.1,
        (90.0, 100.0): 0.9,
        (2.0, 3.0): 0.666667,
    }
    undefined = ((100.0, 0.0), (100.0, -1.0), (None, 100.0), (100.0, None))
    assert_column_function(
        spark, metrics.moneyness, "double", cases | dict.fromkeys(undefined)
    )


def test_relative_spread_requires_a_positive_mid(spark):
    cases = {(0.9, 1.1): 0.2, (1.0, 1.0): 0.0, (1.1, 0.9): -0.2, (0.0, 0.05): 2.0}
    undefined = dict.fromkeys(((0.0, 0.0), (-1.0, 0.5), (None, 1.0), (1.0, None)))
    assert_column_function(spark, metrics.relative_spread, "double", cases | undefined)


def test_rounds_half_away_from_zero_and_preserves_large_values(spark):
    cases = {
        1 / 128: 0.007813,
        -1 / 128: -0.007813,
        4e-7: 0.0,
        1e300: 1e300,
        None: None,
    }
    assert_column_function(spark, rounded, "double", cases)


def test_parse_number_accepts_only_finite_decimal_or_scientific_notation(spark):
    cases = {"3.10": 3.1, " -2 ": -2.0, "+.5E1": 5.0, "7.": 7.0}
    invalid = (
        "N/A",
        "nan",
        "Infinity",
        "1e999",
        "1,204",
        "$3.10",
        "1d",
        "0x10",
        "\t1",
        "",
    )
    assert_column_function(
        spark, parse_number, "string", cases | dict.fromkeys(invalid)
    )


def test_fields_split_at_commas_outside_quotes(spark):
    cases = {
        "a,,c,": ["a", "", "c", ""],
        '"1,204",b': ["1,204", "b"],
        'a,"say ""hi""",""': ["a", 'say "hi"', ""],
        'a,"cut, off': ["a", "cut, off"],
        '5" nail,b': ['5" nail', "b"],
    }
    assert_column_function(spark, split_fields, "string", cases)


def test_fetch_times_are_parsed_and_formatted_in_utc(spark):
    cases = {
        "2025-06-30T14:05:09.000120+00:00": "2025-06-30T14:05:09.000120+00:00",
        "2025-06-30T23:59:59.5Z": "2025-06-30T23:59:59.500000+00:00",
        "1969-12-31T23:59:59Z": "1969-12-31T23:59:59.000000+00:00",
    }
    assert_column_function(
        spark, lambda text: format_fetch_time(parse_fetch_time(text)), "string", cases
    )
    invalid = (
        "NaT",
        "2025-06-30T14:05:09",
        "2025-06-31T14:05:09Z",
        "2025-06-30T14:05:09+01:00",
    )
    assert_column_function(spark, parse_fetch_time, "string", dict.fromkeys(invalid))


def test_enrichment_of_edge_cases(spark):
    raw_df = create_df(
        spark, [ONE_YEAR_CALL | overrides for overrides, _ in EDGE_CASES]
    )
    enriched_df = enrich_as_of(raw_df, AS_OF)
    assert enriched_df.dtypes == create_df(spark, [], ENRICHED_SCHEMA).dtypes
    for row, (overrides, expected) in zip(
        enriched_df.collect(), EDGE_CASES, strict=True
    ):
        assert {
            name: row[name] for name in ONE_YEAR_CALL_METRICS
        } == ONE_YEAR_CALL_METRICS | expected, overrides


def test_enrichment_accepts_custom_rate_and_max_volatility(spark):
    raw_df = create_df(spark, [ONE_YEAR_CALL])
    assert enrich_as_of(raw_df, AS_OF, rate=0.0).first().implied_volatility == 0.251323
    assert (
        enrich_as_of(raw_df, AS_OF, max_volatility=0.18).first().implied_volatility
        is None
    )


def test_enrichment_preserves_extra_columns_and_rejects_schema_mismatch(spark):
    raw_df = create_df(spark, [ONE_YEAR_CALL])
    assert enrich_history(raw_df.withColumn("venue", lit("X"))).first().venue == "X"
    with pytest.raises(SchemaMismatch, match="bid:double"):
        enrich_history(raw_df.withColumn("bid", col("bid").cast("string")))
    with pytest.raises(SchemaMismatch, match="ticker:string"):
        enrich_history(raw_df.drop("ticker"))


def test_sql_functions_match_dataframe_enrichment(spark, data_dir):
    register_metric_functions(spark)
    raw_df = read_quotes(spark, data_dir)
    sql_df = spark.sql(
        """
        SELECT *, moneyness(strike, spot_price) AS moneyness,
               bid_ask_spread_pct(bid, ask) AS bid_ask_spread_pct,
               implied_volatility(option_type, spot_price, strike, dte, 0.053, (bid + ask) / 2)
                   AS implied_volatility
        FROM (SELECT *, days_to_expiration(expiration, fetch_date(fetch_timestamp)) dte FROM {raw})
        """,
        raw=raw_df,
    )
    columns = ["contract_symbol", "fetch_timestamp", *sql_df.columns[len(RAW_SCHEMA) :]]
    assert_same_rows(
        sql_df.select(columns), enrich_history(raw_df).select(columns), rtol=0, atol=0
    )
