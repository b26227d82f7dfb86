"""Temporary tables for the intermediate results of multi-step operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from chainwright.sources.workspace import staged

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints DataFrames to shared storage until the context exits.

    Losing an executor then only requires recomputing the current step. Because later steps read
    the checkpointed tables, Spark is configured to clean up shuffle files as each step finishes.
    """
    with ExitStack() as stack:
        stack.callback(
            spark.conf.set, SHUFFLE_CLEANUP_CONF, spark.conf.get(SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        yield lambda df: stack.enter_context(staged(df))


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to rows that may contain hot keys.

    Spark applies skew join optimization only if both sides come directly from a shuffle.
    """
    return aggregated_df.hint("rebalance")
