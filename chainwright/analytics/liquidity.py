"""Liquidity analytics: relative bid-ask spreads and contracts without a bid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    when,
)

from chainwright.functions.metrics import (
    NEAR_THE_MONEY,
    is_two_sided,
    lacks_bid,
    relative_spread,
)
from chainwright.functions.numbers import finite_or_null, total
from chainwright.operators.enrich import clean
from chainwright.operators.median import median, build_ranked_histogram
from chainwright.sources.quotes import history
from chainwright.sources.tables import read_quotes

# Inclusive upper bound, in days, of each maturity band except the last, which is unbounded.
DTE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}

QUANTILES = {"p50": 0.50, "p90": 0.90, "p99": 0.99}
# The maximum relative rank error of an approximate quantile is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

ILLIQUID_COUNT = 100


def liquidity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relative spreads by ticker, moneyness band and maturity band.

    Each group has the mean spread and the exact median, which is robust to outlier asks.
    """
    return aggregate_spreads_by_band(history(spark, data_dir))


def spread_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's relative spread quantiles in a single pass.

    Returns one row per ticker with the 50th, 90th and 99th percentiles. The rank error is well
    below 0.5%.
    """
    return estimate_spread_quantiles(read_quotes(spark, data_dir))


def illiquid_contracts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 contracts by number of quotes without a bid.

    These are the main source of missing-bid warnings and the first to drop from a watchlist.
    """
    return find_top_no_bid_contracts(read_quotes(spark, data_dir))


def aggregate_spreads_by_band(quotes: DataFrame) -> DataFrame:
    """Compute the mean and exact median spread of two-sided quotes per ticker and band pair.

    These spreads are rounded and below 2, so each group's histogram has at most two million bins.
    """
    low, high = NEAR_THE_MONEY
    moneyness, dte = col("moneyness"), col("dte")
    keys = ["ticker", "moneyness_band", "dte_band"]
    banded_quotes = quotes.dropna(subset=["ticker", "moneyness", "dte"]).select(
        "ticker",
        when(moneyness < low, "low").when(moneyness > high, "high").otherwise("near"),
        coalesce(
            *(when(dte <= end, band) for band, end in DTE_BANDS.items()), lit("91+")
        ),
        when(is_two_sided(), col("bid_ask_spread_pct")),
    )
    quoted_count = when(col("spread").isNotNull(), col("frequency"))
    return (
        build_ranked_histogram(banded_quotes.toDF(*keys, "spread"), keys, "spread")
        .groupBy(*keys)
        .agg(
            total("frequency").alias("row_count"),
            total(quoted_count).alias("quoted_count"),
            (F.sum(col("spread") * quoted_count) / F.sum(quoted_count)).alias(
                "avg_spread_pct"
            ),
            median("spread").alias("median_spread_pct"),
        )
    )


def estimate_spread_quantiles(raw_quotes: DataFrame) -> DataFrame:
    """Estimate spread quantiles of two-sided quotes using one mergeable sketch per ticker."""
    spread = relative_spread(col("bid"), col("ask"))
    estimates = percentile_approx(spread, list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantiles = (estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    prices = {name: finite_or_null(col(name)) for name in ("bid", "ask")}
    two_sided_quotes = raw_quotes.withColumns(prices).filter(is_two_sided())
    return two_sided_quotes.groupBy("ticker").agg(
        count("*").alias("quote_count"), *quantiles
    )


def find_top_no_bid_contracts(
    raw_quotes: DataFrame, top_n: int = ILLIQUID_COUNT
) -> DataFrame:
    """Return the ``top_n`` contracts with the most quotes that lack a bid.

    The ``flagged_estimate`` counts are exact. Partial aggregation already reduces each partition to
    one row per contract, whereas frequent-item sketches from all partitions would have to be merged
    in a single task.
    """
    top_contracts = (
        clean(raw_quotes)
        .filter((col("contract_symbol") != "") & lacks_bid())
        .groupBy("contract_symbol")
        .agg(count("*").alias("flagged_estimate"))
        .orderBy(desc("flagged_estimate"), "contract_symbol")
        .limit(top_n)
    )
    sort_struct = struct(
        -col("flagged_estimate"), "contract_symbol", "flagged_estimate"
    )
    return (
        top_contracts.agg(sort_array(collect_list(sort_struct)).alias("leaders"))
        .select(posexplode("leaders"))
        .select(
            (col("pos") + 1).alias("place"),
            "col.contract_symbol",
            "col.flagged_estimate",
        )
    )
