"""Implied volatility and model price comparisons under alternative assumptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    when,
)

from chainwright.functions.american import american_put_volatility
from chainwright.functions.black_scholes import Option
from chainwright.functions.metrics import vendor_volatility
from chainwright.functions.numbers import finite_or_null, rounded
from chainwright.functions.volatility import null_reason
from chainwright.operators.columns import with_costly_columns
from chainwright.operators.volatility import with_volatility
from chainwright.settings import RISK_FREE_RATE
from chainwright.sources.quotes import closes, history
from chainwright.sources.tables import read_table
from chainwright.sources.workspace import materialize


def implied_volatility_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's implied volatility, or the reason it is null.

    Returns one row per raw quote. The reason distinguishes missing data from prices that have no
    implied volatility solution.
    """
    return explain_volatilities(history(spark, data_dir))


def black_scholes_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice quotes using the vendor's implied volatility and our own.

    Ours must reproduce the mid price, which validates the solver; the vendor's price should at
    least fall between bid and ask. Returns one row per unexpired quote.
    """
    return reprice(history(spark, data_dir))


def iv_with_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare implied volatility at the trade date's T-bill rate and at the constant rate.

    Shows the error introduced by the constant rate. Rates are forward-filled over holidays, and
    future rates are never used.
    """
    return solve_at_daily_rates(
        history(spark, data_dir), read_table(spark, data_dir, "bill_rates")
    )


def iv_vs_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference between the vendor's implied volatilities and ours.

    Returns one row per ticker and side, since an incorrect rate or a dividend biases calls and puts
    in opposite directions.
    """
    return compare_with_vendor(history(spark, data_dir))


def last_price_iv_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the implied volatility error from using the last trade instead of the mid price.

    Each ticker has one row for contracts that traded that day and one for those with an older last
    price.
    """
    return compare_with_last_trade(history(spark, data_dir))


def american_put_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve implied volatility for closing puts using a binomial tree with early exercise.

    Listed equity puts are American, so the European formula overstates their volatility. Returns
    both values for each unexpired put.
    """
    return solve_american_puts(closes(spark, data_dir))


def explain_volatilities(quotes: DataFrame) -> DataFrame:
    """Return each enriched quote's implied volatility or the first applicable null reason."""
    iv_is_null = col("implied_volatility").isNull()
    reason = when(
        iv_is_null, null_reason(Option.of_row(), col("mid_price"), above_cap=iv_is_null)
    )
    return quotes.select(
        "contract_symbol",
        "fetch_timestamp",
        "option_type",
        "dte",
        "mid_price",
        "implied_volatility",
        reason.alias("null_reason"),
    )


def reprice(quotes: DataFrame) -> DataFrame:
    """Price each unexpired contract at the vendor's implied volatility and at ours.

    Our price matches the mid price up to rounding.
    """
    option = Option.of_row()
    is_live = (option.dte > 0) & (option.spot > 0) & (option.strike > 0)
    prices = {
        "vendor_price": option.price(vendor_volatility()),
        "own_price": option.price(col("implied_volatility")),
    }
    bid, ask = col("bid"), col("ask")
    in_spread = when(
        bid.isNotNull() & ask.isNotNull(), col("vendor_price").between(bid, ask)
    )
    return (
        quotes.filter(option.option_type.isNotNull() & is_live)
        .transform(with_costly_columns, prices)
        .withColumns({name: rounded(col(name)) for name in prices})
        .withColumn("vendor_inside", in_spread)
        .select(
            "contract_symbol", "fetch_timestamp", "mid_price", *prices, "vendor_inside"
        )
    )


def solve_at_daily_rates(quotes: DataFrame, bill_rates: DataFrame) -> DataFrame:
    """Return each quote's volatility at the rate as of its trade date and at the constant rate."""
    rates = bill_rates.select(
        "rate_date", (finite_or_null(col("rate_pct")) / 100).alias("rate")
    ).dropna()
    max_date = lit(rates.agg(F.max("rate_date")).first()[0]).cast("date")

    # There is at most one rate per date, so this unpartitioned window stays small.
    next_date = lead("rate_date").over(Window.orderBy("rate_date"))
    effective_dates = sequence("rate_date", coalesce(next_date - 1, "rate_date"))
    daily_rates = rates.withColumn("days", effective_dates).withColumn(
        "day", explode("days")
    )
    lookup_date = when(col("trade_date") > max_date, max_date).otherwise(
        col("trade_date")
    )

    iv_cols = ("implied_volatility", "constant_rate_iv")
    return (
        quotes.withColumnRenamed(*iv_cols)
        .join(materialize(daily_rates.drop("days")), lookup_date == col("day"), "left")
        .fillna({"rate": RISK_FREE_RATE})
        .transform(
            with_volatility, iv_cols[0], Option.of_row(col("rate")), col("mid_price")
        )
        .select("contract_symbol", "fetch_timestamp", "rate_date", "rate", *iv_cols)
    )


def compare_with_vendor(quotes: DataFrame) -> DataFrame:
    """Compute coverage and error metrics for our implied volatility minus the vendor's."""
    difference = col("implied_volatility") - vendor_volatility()
    return quotes.groupBy("ticker", "is_put").agg(
        count("*").alias("row_count"),
        count(difference).alias("compared_count"),
        (count(vendor_volatility()) - count(difference)).alias("vendor_only_count"),
        avg(difference).alias("mean_diff"),
        avg(F.abs(difference)).alias("mean_abs_diff"),
        F.max(F.abs(difference)).alias("max_abs_diff"),
        sqrt(avg(difference * difference)).alias("rmse"),
    )


def compare_with_last_trade(quotes: DataFrame) -> DataFrame:
    """Aggregate last-trade volatility error by ticker and whether the contract traded that day."""
    last_price = col("last_price")
    return (
        quotes.dropna(subset=["ticker", "last_price"])
        .filter(col("implied_volatility").isNotNull())
        .transform(with_volatility, "last_iv", Option.of_row(), last_price)
        .groupBy("ticker", (col("volume") > 0).eqNullSafe(True).alias("traded_today"))
        .agg(
            count("*").alias("row_count"),
            count_if(~last_price.between(col("bid"), col("ask"))).alias(
                "outside_count"
            ),
            count_if(col("last_iv").isNull()).alias("unsolved_count"),
            avg(F.abs(col("last_iv") - col("implied_volatility"))).alias(
                "mean_abs_gap"
            ),
        )
    )


def solve_american_puts(closing_quotes: DataFrame) -> DataFrame:
    """Return the European and American implied volatility of each unexpired closing put."""
    put = Option.of_row()
    price = col("mid_price")
    european_iv = col("implied_volatility")
    is_live_put = (
        (put.option_type == "put") & (put.dte > 0) & (put.spot > 0) & (price > 0)
    )
    return closing_quotes.filter(is_live_put).select(
        "contract_symbol",
        "trade_date",
        price,
        european_iv.alias("european_iv"),
        american_put_volatility(put, price, guess=european_iv).alias("american_iv"),
    )
