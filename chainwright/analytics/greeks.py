"""Black-Scholes Greeks per quote and the aggregates derived from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    max_by,
    struct,
    try_divide,
    when,
)

from chainwright.functions.black_scholes import Option
from chainwright.functions.metrics import is_two_sided
from chainwright.operators.columns import with_costly_columns
from chainwright.schemas import PULL_KEY, SMILE_KEY
from chainwright.settings import SHARES_PER_CONTRACT
from chainwright.sources.quotes import closes, standard_quotes

GREEKS = ("delta", "gamma", "vega", "theta", "rho")

# Skew is measured at the quote nearest this absolute delta, among those within the range.
SKEW_DELTA = 0.25
SKEW_DELTA_RANGE = (0.10, 0.40)


def option_greeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delta, gamma, vega, theta and rho for standard quotes with an implied volatility.

    Values use trading units: vega and rho per percentage point, and theta per calendar day.
    """
    greeks = with_greeks(standard_quotes(spark, data_dir), *GREEKS)
    return greeks.select("contract_symbol", "fetched_at", "implied_volatility", *GREEKS)


def open_interest_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open interest into dollar delta, gamma, vega and theta.

    Shows how much hedging a price move would trigger and the strike where it is most concentrated.
    Returns one row per pull and side.
    """
    return aggregate_exposure(standard_quotes(spark, data_dir))


def delta_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 25-delta skew as the ratio of put to call implied volatility.

    Selecting strikes by delta makes tickers and maturities comparable. Returns one row per smile
    with both call and put quotes.
    """
    return measure_skew(standard_quotes(spark, data_dir))


def daily_pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each contract's close-to-close price change to spot, volatility and time.

    Uses only two-sided closes with an implied volatility, comparing each with the contract's
    previous one. A large residual indicates a price jump or a bad quote.
    """
    return attribute_price_changes(closes(spark, data_dir))


def attribute_price_changes(closing_quotes: DataFrame) -> DataFrame:
    """Decompose each change in closing mid price using the Greeks at the previous close."""
    greeks = ("delta", "gamma", "vega", "theta")
    state = struct(
        "trade_date", "mid_price", "spot_price", "implied_volatility", *greeks
    )
    by_day = Window.partitionBy("contract_symbol").orderBy("trade_date")
    prev = col("previous")
    spot_change = col("spot_price") - prev.spot_price
    pnl = col("mid_price") - prev.mid_price
    components = {
        "delta_pnl": prev.delta * spot_change,
        "gamma_pnl": prev.gamma * spot_change * spot_change / 2,
        "vega_pnl": prev.vega
        * 100
        * (col("implied_volatility") - prev.implied_volatility),
        "theta_pnl": prev.theta * datediff("trade_date", prev.trade_date),
    }
    attribution_cols = {"previous_date": prev.trade_date, "pnl": pnl, **components}
    attribution_cols["unexplained_pnl"] = pnl - sum(components.values())
    return (
        with_greeks(closing_quotes.filter(is_two_sided()), *greeks)
        .withColumn("previous", lag(state).over(by_day))
        .filter(prev.isNotNull())
        .withColumns(attribution_cols)
        .select("contract_symbol", "trade_date", "ticker", *attribution_cols)
    )


def with_greeks(quotes: DataFrame, *names: str) -> DataFrame:
    """Filter to enriched quotes with an implied volatility and add the requested ``GREEKS``."""
    volatility = col("implied_volatility")
    greeks = Option.of_row().greeks(volatility)
    quotes_with_iv = quotes.filter(volatility.isNotNull())
    return with_costly_columns(quotes_with_iv, {name: greeks[name] for name in names})


def aggregate_exposure(quotes: DataFrame) -> DataFrame:
    """Sum the dollar Greeks of open interest per pull and side. Gamma is per 1% spot move."""
    shares = SHARES_PER_CONTRACT * col("open_interest")
    spot = col("spot_price")
    dollar_gamma = shares * col("gamma") * spot * spot / 100
    df = with_greeks(
        quotes.filter(col("open_interest") > 0), "delta", "gamma", "vega", "theta"
    )
    return df.groupBy(*PULL_KEY, "option_type").agg(
        count("*").alias("contract_count"),
        F.sum(shares * col("delta") * spot).alias("dollar_delta"),
        F.sum(dollar_gamma).alias("dollar_gamma"),
        F.sum(shares * col("vega")).alias("dollar_vega"),
        F.sum(shares * col("theta")).alias("dollar_theta"),
        max_by("strike", struct(dollar_gamma, -col("strike"))).alias("peak_strike"),
    )


def measure_skew(quotes: DataFrame) -> DataFrame:
    """Compute skew from the call and put nearest ``SKEW_DELTA``, without interpolation.

    Smiles missing either side are dropped.
    """
    abs_delta = F.abs("delta")
    quote = struct(
        F.abs(abs_delta - SKEW_DELTA), "strike", col("implied_volatility").alias("iv")
    )
    nearest_quotes = (
        F.min(when(col("option_type") == side, quote)).alias(side)
        for side in ("call", "put")
    )
    return (
        with_greeks(quotes.filter(is_two_sided()), "delta")
        .filter(abs_delta.between(*SKEW_DELTA_RANGE))
        .groupBy(*SMILE_KEY)
        .agg(*nearest_quotes)
        .dropna(subset=["call", "put"])
        .select(
            *SMILE_KEY,
            col("call.strike").alias("call_strike"),
            col("put.strike").alias("put_strike"),
            col("call.iv").alias("call_iv"),
            col("put.iv").alias("put_iv"),
            try_divide("put.iv", "call.iv").alias("skew_ratio"),
        )
    )
