"""Liquidity tiers: k-means clusters of contracts by spread, volume and open interest."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from chainwright.sources.quotes import closes
from chainwright.sources.workspace import materialize

FEATURES = ("log_spread", "log_volume", "log_open_interest")
TIERS = 4

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100
# Training stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

# Every iteration is a Spark job, so keep partitions large enough to amortize task overhead.
CONTRACTS_PER_TASK = 100_000


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contracts into four liquidity tiers, from the tightest spreads to the widest.

    Tier boundaries are learned by k-means from spread, volume and open interest rather than
    hard-coded. Returns one row per contract.
    """
    return assign_tiers(liquidity_features(closes(spark, data_dir)))


def liquidity_features(closing_quotes_df: DataFrame) -> DataFrame:
    """Compute the logs of each contract's mean closing spread, volume and open interest."""
    spread = col("bid_ask_spread_pct")
    open_interest = col("open_interest")
    return (
        closing_quotes_df.filter((col("bid") > 0) & (spread > 0) & (open_interest >= 0))
        .groupBy("contract_symbol")
        .agg(
            log(avg(spread)).alias("log_spread"),
            log1p(avg(greatest("volume", lit(0)))).alias("log_volume"),
            log1p(avg(open_interest)).alias("log_open_interest"),
        )
    )


def assign_tiers(features_df: DataFrame, num_tiers: int = TIERS) -> DataFrame:
    """Add each contract's ``tier``, where tier 1 is the cluster with the tightest spreads."""
    contracts_df = materialize(features_df)
    num_contracts, *stddevs = contracts_df.agg(
        count("*"), *map(stddev_pop, FEATURES)
    ).first()
    if num_contracts == 0:
        return contracts_df.withColumn("tier", lit(1))

    scaled_features = (
        col(name) / (stddev or 1.0) for name, stddev in zip(FEATURES, stddevs)
    )
    vectors_df = contracts_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_tiers, initSteps=num_tiers, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    training_df = vectors_df.coalesce(math.ceil(num_contracts / CONTRACTS_PER_TASK))
    models = (kmeans.fit(training_df, {kmeans.seed: seed}) for seed in SEEDS)
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors_df
    )

    mean_log_spreads = dict(
        clustered_df.groupBy("prediction").avg("log_spread").collect()
    )
    ranked = sorted(
        mean_log_spreads, key=lambda cluster: (mean_log_spreads[cluster], cluster)
    )
    tier = array_position(lit(ranked), col("prediction")).cast("int")
    return clustered_df.select(*contracts_df.columns, tier.alias("tier"))
