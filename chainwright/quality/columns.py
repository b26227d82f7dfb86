"""Audits of column values in the quote history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from chainwright.functions.numbers import finite_or_null, rounded
from chainwright.functions.symbols import SYMBOL_PATTERN, build_symbol_checks
from chainwright.operators.columns import with_costly_columns
from chainwright.operators.runs import summarize_runs
from chainwright.schemas import NUMERIC_COLUMNS
from chainwright.session import SMALL_SPLIT_SETTINGS, lent_settings
from chainwright.sources.quotes import history, standard_quotes
from chainwright.sources.tables import read_quotes
from chainwright.sources.workspace import materialize, staged

# A quote is stale if unchanged for this many pulls while the max/min spot price exceeds this ratio.
STALE_PULLS = 3
STALE_SPOT_RATIO = 1.005


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column of the raw feed, per ticker.

    Enrichment converts NaN and infinity to null; this profile counts them separately from nulls,
    and also reports zeros, negative values and the range.
    """
    return profile_numbers(read_quotes(spark, data_dir))


def contract_symbol_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each option symbol against its row's ticker, expiry, type and strike.

    Explains which rows are missing from the standard quotes. Returns one row per ticker, symbol and
    first finding; valid symbols are excluded.
    """
    return audit_symbols(history(spark, data_dir))


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale quotes: unchanged for several pulls although the stock price moved.

    A stale quote passes every row-level check but yields an incorrect implied volatility. Returns
    one row per contract and run of consecutive stale quotes.
    """
    return find_frozen_quotes(standard_quotes(spark, data_dir))


def profile_numbers(raw: DataFrame) -> DataFrame:
    """Return one row per ticker and numeric column, unpivoting only after the aggregation."""
    profiles = array(*map(_profile_column, NUMERIC_COLUMNS)).alias("profiles")
    return raw.groupBy("ticker").agg(profiles).select("ticker", inline("profiles"))


def audit_symbols(quotes: DataFrame) -> DataFrame:
    """Count history rows by ticker, symbol and first failed symbol check."""
    symbol = col("contract_symbol")
    finding = coalesce(
        when(symbol.isNull() | (symbol == ""), "no_symbol"),
        when(~symbol.rlike(SYMBOL_PATTERN), "malformed"),
        *(
            when(~matches, f"other_{part}")
            for part, matches in build_symbol_checks().items()
        ),
    )
    return (
        with_costly_columns(quotes, {"finding": finding})
        .filter(col("finding").isNotNull())
        .groupBy("ticker", "contract_symbol", "finding")
        .agg(count("*").alias("row_count"))
    )


def find_frozen_quotes(quotes: DataFrame) -> DataFrame:
    """Find runs of standard quotes whose bid and ask stayed the same while the spot price moved."""
    prices = quotes.select("contract_symbol", "fetched_at", "bid", "ask", "spot_price")
    valid = prices.filter((col("bid") > 0) & (col("ask") > 0) & (col("spot_price") > 0))
    spot_ratio = rounded(F.max("spot_price") / F.min("spot_price")).alias("spot_ratio")
    is_stale = (col("row_count") >= STALE_PULLS) & (
        col("spot_ratio") > STALE_SPOT_RATIO
    )
    quote_count = col("row_count").alias("quote_count")
    columns = (
        "contract_symbol",
        "first_at",
        "last_at",
        quote_count,
        "bid",
        "ask",
        "spot_ratio",
    )
    with lent_settings(quotes.sparkSession, SMALL_SPLIT_SETTINGS), staged(
        valid
    ) as valid:
        runs = summarize_runs(
            valid,
            "contract_symbol",
            ["fetched_at"],
            ["bid", "ask"],
            spot_ratio,
            repeats_only=True,
        )
        return materialize(runs.filter(is_stale).select(*columns))


def _profile_column(name: str) -> Column:
    finite_value = finite_or_null(col(name))
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(name)).alias("null_count"),
        (count(name) - count(finite_value)).alias("non_finite_count"),
        count_if(finite_value == 0).alias("zero_count"),
        count_if(finite_value < 0).alias("negative_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean_value"),
    )
