"""Test that synthetic clusters of co-moving stocks are recovered among thousands of tickers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    format_string,
    lit,
    when,
    xxhash64,
)

from chainwright.models.comovement import group_by_comovement

TICKERS, DAYS, FAMILY = 6000, 250, 20

# A third of the tickers form one cluster, a third form small clusters, and a third are independent.
ONE_THIRD_OF_TICKERS = TICKERS // 3


def make_daily_shock(*seeds: Column | str) -> Column:
    """Generate a daily return between -1% and 1%, determined only by the seeds."""
    return xxhash64(*seeds) / 2.0**63 / 100


def test_recovers_clusters_across_many_blocks(spark):
    ticker_id = col("number")
    small_cluster_id = ticker_id - ticker_id % FAMILY
    cluster_id = (
        when(ticker_id < ONE_THIRD_OF_TICKERS, 0)
        .when(ticker_id < 2 * ONE_THIRD_OF_TICKERS, small_cluster_id)
        .otherwise(ticker_id)
    )
    ticker_days_df = spark.range(TICKERS * DAYS).selectExpr(
        f"id div {DAYS} number", f"int(id % {DAYS}) day"
    )
    returns_df = ticker_days_df.select(
        format_string("T%04d", "number").alias("ticker"),
        date_from_unix_date("day").alias("trade_date"),
        (
            make_daily_shock(cluster_id, "day")
            + 0.3 * make_daily_shock(lit("own"), "number", "day")
        ).alias("log_return"),
    )

    expected = []
    for n in range(TICKERS):
        cluster_size = (ONE_THIRD_OF_TICKERS, FAMILY, 1)[n // ONE_THIRD_OF_TICKERS]
        expected.append(
            (
                f"T{n:04d}",
                f"T{n - n % cluster_size:04d}",
                cluster_size,
                cluster_size - 1,
            )
        )
    assert sorted(map(tuple, group_by_comovement(returns_df).collect())) == expected
