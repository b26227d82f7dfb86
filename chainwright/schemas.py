"""Schemas of the raw and enriched quote tables. No job relies on schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_SCHEMA = StructType(
    [
        StructField("contract_symbol", StringType()),
        StructField("ticker", StringType()),
        StructField("expiration", StringType()),
        StructField("option_type", StringType()),
        StructField("strike", DoubleType()),
        StructField("spot_price", DoubleType()),
        StructField("bid", DoubleType()),
        StructField("ask", DoubleType()),
        StructField("last_price", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("open_interest", DoubleType()),
        StructField("yf_implied_volatility", DoubleType()),
        StructField("fetch_timestamp", StringType()),
    ]
)

ENRICHED_SCHEMA = StructType(
    [
        *RAW_SCHEMA,
        StructField("dte", IntegerType()),
        StructField("moneyness", DoubleType()),
        StructField("mid_price", DoubleType()),
        StructField("bid_ask_spread_pct", DoubleType()),
        StructField("implied_volatility", DoubleType()),
        StructField("volume_oi_ratio", DoubleType()),
        StructField("is_put", IntegerType()),
    ]
)

HISTORY_SCHEMA = StructType(
    [
        *ENRICHED_SCHEMA,
        StructField("fetched_at", TimestampType()),
        StructField("trade_date", DateType()),
        StructField("expiry", DateType()),
    ]
)

# Enriched quotes with the ID of their source file.
LINEAGE_SCHEMA = StructType([StructField("file_id", LongType()), *ENRICHED_SCHEMA])

# Enriched quotes with a flag for whether the ingest job wrote their raw file.
INGEST_FLAG_SCHEMA = StructType(
    [*ENRICHED_SCHEMA, StructField("is_ingested", BooleanType())]
)

NUMERIC_COLUMNS = tuple(
    field.name for field in RAW_SCHEMA if field.dataType == DoubleType()
)

# A pull is a snapshot of one ticker's full option chain; a smile is one expiration within a pull.
PULL_KEY = ("ticker", "fetched_at")
SMILE_KEY = (*PULL_KEY, "expiry")

# Keys on the raw string columns, which are present even when a timestamp or date fails to parse.
RAW_PULL_KEY = ("ticker", "fetch_timestamp")
PARTITION_COLUMNS = ("ticker", "expiration")


class SchemaMismatch(ValueError):
    """Raised when a required raw column is missing or has the wrong type."""


def require_raw_schema(quotes: DataFrame) -> DataFrame:
    """Validate ``quotes`` against the raw schema and return it. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in quotes.schema}
    mismatches = [
        field.simpleString()
        for field in RAW_SCHEMA
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SchemaMismatch(f"raw quotes need the columns {', '.join(mismatches)}")
    return quotes
