"""Stratified random sampling with a fixed sample size per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from chainwright.sources.workspace import materialize

# The prefilter oversamples enough that the probability of keeping too few rows is below 1e-50.
OVERSAMPLE_FACTOR = 1.5
OVERSAMPLE_ROWS = 400


def sample_per_group(
    df: DataFrame, key: str, row_id: Column, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group without replacement, adding its ``row_count``.

    Rows are ranked by a hash of ``row_id`` and the lowest are kept, so the sample is deterministic
    across runs and retries. ``row_id`` must distinguish duplicate rows. A threshold based on the
    group's count filters out nearly all rows map-side, so only a few thousand are sorted.
    """
    counts_df = materialize(df.groupBy(key).agg(count("*").alias("row_count")))
    random_score = shiftrightunsigned(xxhash64(lit(seed), row_id), 11) / 2**53
    rank = row_number().over(Window.partitionBy(key).orderBy("_lot"))
    return (
        df.withColumn("_lot", random_score)
        .join(counts_df, key)
        .filter(
            col("_lot") * col("row_count")
            < OVERSAMPLE_FACTOR * sample_size + OVERSAMPLE_ROWS
        )
        .withColumn("_place", rank)
        .filter(col("_place") <= sample_size)
        .drop("_lot", "_place")
    )
