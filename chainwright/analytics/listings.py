"""Daily contract analytics: price bars, listing changes and distinct counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from chainwright.functions.metrics import is_two_sided
from chainwright.functions.numbers import total
from chainwright.operators.subtotals import aggregate_by_grain
from chainwright.sources.quotes import closes, history, standard_quotes
from chainwright.sources.workspace import materialize, new_temp_path, replace_table

# A sketch has 2**14 registers: at most 16 kB, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def contract_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each contract's mid prices into daily OHLC bars.

    Uses only two-sided quotes. Each bar also includes the closing implied volatility and, for
    computing returns, the previous close.
    """
    return build_daily_bars(standard_quotes(spark, data_dir))


def chain_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which contracts were added, expired or dropped between a ticker's quoted days.

    A contract that disappears before expiry indicates a delisting or an incomplete pull.
    """
    return find_listing_changes(closes(spark, data_dir))


def distinct_contracts_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct contract counts per day, per ticker and overall from stored daily sketches.

    Distinct counts are not additive, but sketches are mergeable, so any period can be counted
    later without rereading the quotes.
    """
    path = f"{output_dir or new_temp_path(spark, 'sketches')}/contract_sketches"
    return estimate_distinct_contracts(
        replace_table(build_daily_sketches(history(spark, data_dir)), path)
    )


def build_daily_bars(quotes: DataFrame) -> DataFrame:
    """Build daily bars per contract from two-sided standard quotes, with the previous close."""
    iv_timestamp = when(col("implied_volatility").isNotNull(), col("fetched_at"))
    contract_window = Window.partitionBy("contract_symbol").orderBy("trade_date")
    return (
        quotes.filter(is_two_sided())
        .groupBy("contract_symbol", "trade_date")
        .agg(
            count("*").alias("quote_count"),
            min_by("mid_price", "fetched_at").alias("open_mid"),
            F.max("mid_price").alias("high_mid"),
            F.min("mid_price").alias("low_mid"),
            max_by("mid_price", "fetched_at").alias("close_mid"),
            max_by("implied_volatility", iv_timestamp).alias("close_iv"),
        )
        .withColumn("previous_close", lag("close_mid").over(contract_window))
    )


def find_listing_changes(closing_quotes: DataFrame) -> DataFrame:
    """Detect listing changes by comparing a contract's adjacent trade dates with its ticker's."""
    listings = materialize(
        closing_quotes.select("ticker", "trade_date", "contract_symbol", "expiry")
    )
    ticker_dates = _with_adjacent_trade_dates(
        listings.select("ticker", "trade_date").distinct(), "ticker"
    )
    trade_date = col("trade_date")
    prev_date = col("ticker_before")
    next_date = col("ticker_after")

    def build_change(date, previous_date, kind):
        fields = {
            "trade_date": date,
            "previous_date": previous_date,
            "change_kind": kind,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    is_added = prev_date.isNotNull() & ~prev_date.eqNullSafe(
        col("contract_symbol_before")
    )
    is_removed = next_date.isNotNull() & ~next_date.eqNullSafe(
        col("contract_symbol_after")
    )
    removal_kind = when(col("expiry") < next_date, "expired").otherwise("dropped")
    changes = array(
        build_change(trade_date, prev_date, when(is_added, "added")),
        build_change(next_date, trade_date, when(is_removed, removal_kind)),
    )
    return (
        _with_adjacent_trade_dates(listings, "contract_symbol")
        .join(ticker_dates, ["ticker", "trade_date"])
        .select("ticker", "contract_symbol", inline(changes))
        .filter(col("change_kind").isNotNull())
        .select(
            "ticker", "trade_date", "previous_date", "contract_symbol", "change_kind"
        )
    )


def build_daily_sketches(quotes: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of contract symbols per ticker and day."""
    keys = ["ticker", "trade_date"]
    valid_quotes = quotes.dropna(subset=keys).filter(col("contract_symbol") != "")
    return valid_quotes.groupBy(*keys).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("contract_symbol", SKETCH_PRECISION).alias("contracts"),
    )


def estimate_distinct_contracts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contracts at day, ticker and overall grain from any daily sketches."""
    merged = hll_union_agg("contracts", True)
    # A self-union forces a register-only estimate, making the result independent of row order.
    estimate = hll_sketch_estimate(hll_union(merged, merged))
    return aggregate_by_grain(
        sketches,
        {"day": ["ticker", "trade_date"], "ticker": ["ticker"], "all": []},
        total("row_count").alias("row_count"),
        estimate.alias("contract_estimate"),
    )


def _with_adjacent_trade_dates(df: DataFrame, key: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy("trade_date")
    return df.select(
        "*",
        lag("trade_date").over(window).alias(f"{key}_before"),
        lead("trade_date").over(window).alias(f"{key}_after"),
    )
