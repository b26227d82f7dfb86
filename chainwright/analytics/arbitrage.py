"""Arbitrage checks within a pull. Adjacent quotes are compared using windows instead of joins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    lag,
    lead,
    row_number,
    when,
)

from chainwright.functions.black_scholes import Option
from chainwright.functions.metrics import is_two_sided
from chainwright.schemas import PULL_KEY, SMILE_KEY
from chainwright.settings import DAYS_PER_YEAR
from chainwright.sources.quotes import standard_quotes

# Smaller differences are rounding noise.
MIN_EDGE = 1e-6


def put_call_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each smile's forward price from its call-put pairs and count parity violations.

    A pair violates parity if the spot price is outside the bid-ask range of the synthetic stock,
    which indicates a stale quote or spot price.
    """
    return check_put_call_parity(standard_quotes(spark, data_dir))


def strike_arbitrage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertical and butterfly spreads quoted at a riskless profit.

    Real arbitrage disappears quickly, so a persistent case is almost always bad data. Returns one
    row per quote and spread type, with its edge.
    """
    return find_strike_arbitrage(standard_quotes(spark, data_dir))


def calendar_arbitrage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strikes where an expiry has higher total variance than the next expiry.

    Total variance must be non-decreasing in maturity. ``tradable`` indicates whether the arbitrage
    remains after accounting for bid-ask spreads.
    """
    return find_calendar_arbitrage(standard_quotes(spark, data_dir))


def check_put_call_parity(quotes: DataFrame, keep_quotes: bool = False) -> DataFrame:
    """Compute the median implied forward and the number of parity violations per smile.

    With ``keep_quotes``, return every unexpired two-sided quote with its smile's aggregates, which
    avoids joining them back. In that case, the forward is null for smiles without call-put pairs.
    """
    # Each strike has at most one call and one put, and the call sorts first.
    by_strike = Window.partitionBy(*SMILE_KEY).orderBy("strike", "is_put")
    # Use separate columns instead of a struct so unused prices are pruned before the shuffle.
    pair_fields = ("strike", "bid", "ask", "mid_price")
    put_cols = {f"put_{name}": lead(name).over(by_strike) for name in pair_fields}
    call = Option.of_row()
    is_pair = col("put_strike") == call.strike
    forward = call.strike + (col("mid_price") - col("put_mid_price")) / call.discount
    synthetic_bid = col("bid") - col("put_ask")
    synthetic_ask = col("ask") - col("put_bid")
    parity_holds = (call.spot - call.present_strike).between(
        synthetic_bid, synthetic_ask
    )
    pair_cols = {
        "forward": when(is_pair, forward),
        "violates": (call.spot > 0) & ~parity_holds,
    }

    # A sort-based median needs no extra shuffle and, unlike Spark's built-in, can spill to disk.
    by_forward = Window.partitionBy(*SMILE_KEY).orderBy(asc_nulls_last("forward"))
    full_frame = by_forward.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_offset = (
        row_number().over(by_forward) - (count("forward").over(full_frame) + 1) / 2
    )
    agg_exprs = {
        "pair_count": count("forward"),
        "implied_forward": avg(when(col("in_middle"), col("forward"))),
        "violation_count": count(when(col("violates"), col("forward"))),
    }
    live_quotes = quotes.filter((call.dte > 0) & is_two_sided()).withColumns(put_cols)
    df = (live_quotes if keep_quotes else live_quotes.filter(is_pair)).withColumns(
        pair_cols
    )
    df = df.withColumn("in_middle", F.abs(median_offset) < 1)
    if keep_quotes:
        smile_cols = (
            expr.over(full_frame).alias(name) for name, expr in agg_exprs.items()
        )
        return df.select(*quotes.columns, *smile_cols)
    return df.groupBy(*SMILE_KEY).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def find_strike_arbitrage(quotes: DataFrame) -> DataFrame:
    """Find contracts whose bid exceeds the no-arbitrage bound set by asks at adjacent strikes."""
    by_strike = Window.partitionBy(*SMILE_KEY, "is_put").orderBy("strike")
    prev_ask = lag("ask").over(by_strike)
    next_ask = lead("ask").over(by_strike)
    prev_strike = lag("strike").over(by_strike)
    next_strike = lead("strike").over(by_strike)
    deeper_itm_ask = when(col("is_put") == 1, next_ask).otherwise(prev_ask)
    weight = (col("strike") - prev_strike) / (next_strike - prev_strike)
    interp_ask = prev_ask + weight * (next_ask - prev_ask)
    edges = {
        "vertical": col("bid") - deeper_itm_ask,
        "butterfly": col("bid") - interp_ask,
    }
    return (
        quotes.filter(is_two_sided())
        .withColumns(edges)
        .unpivot(["contract_symbol", "fetched_at"], list(edges), "spread_kind", "edge")
        .filter(col("edge") > MIN_EDGE)
    )


def find_calendar_arbitrage(quotes: DataFrame) -> DataFrame:
    """Find contracts with more total variance than the next expiry of the same side and strike."""
    volatility = col("implied_volatility")
    variance = volatility * volatility * col("dte") / DAYS_PER_YEAR
    by_expiry = Window.partitionBy(*PULL_KEY, "is_put", "strike").orderBy("expiry")
    return (
        quotes.filter(is_two_sided() & volatility.isNotNull())
        .select(
            "contract_symbol",
            "fetched_at",
            lead("contract_symbol").over(by_expiry).alias("far_symbol"),
            variance.alias("near_variance"),
            lead(variance).over(by_expiry).alias("far_variance"),
            (col("bid") > lead("ask").over(by_expiry)).alias("tradable"),
        )
        .filter(col("near_variance") - col("far_variance") > MIN_EDGE)
    )
