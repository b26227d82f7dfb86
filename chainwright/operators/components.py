"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from chainwright.sources.workspace import materialize, staged


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's root, given edges ``(node, parent)`` with ``parent < node``.

    The root is the smallest node in the component. It is returned as ``parent`` and has no row of
    its own. Each iteration halves long paths, so the iteration count is logarithmic in graph size.
    """
    with ExitStack() as stack:
        while not _is_star_forest(edges_df):
            edges_df = stack.enter_context(staged(_small_star(_large_star(edges_df))))
        return materialize(edges_df.distinct())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has a single parent and every parent is a root."""
    parents_df = edges_df.union(edges_df.select("parent", "parent"))
    conflicts_df = parents_df.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("undecided")
    )
    return conflicts_df.filter("undecided").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    # Spark splits a skewed join partition only if the other side comes directly from a shuffle.
    joined_df = edges_df.join(grandparents_df.hint("rebalance"), "parent", "left")
    return joined_df.select(
        "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined_df = edges_df.join(_min_parents(edges_df), "node")
    return joined_df.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))
