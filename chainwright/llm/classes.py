"""Assign rows to equivalence classes using the edges between their distinct contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, monotonically_increasing_id

from chainwright.llm.scratch import prepare_for_skew_join


def with_node_id(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row. Ids are stable only after the rows are written."""
    return df.withColumn("node", monotonically_increasing_id())


def group_by_digest(
    df: DataFrame, digest_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return each digest's representative ``node``, ``least_id`` and number of ``copies``."""
    return df.groupBy(*digest_columns).agg(
        F.min("node").alias("node"),
        F.min(id_column).alias("least_id"),
        count("*").alias("copies"),
    )


def with_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``root``: its ``parent`` in ``components``, or itself if it has none."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("root", coalesce("parent", "node")).drop("parent")


def with_component_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the smallest ``least_id`` in its component."""
    nodes_with_root = with_root(nodes, components)
    component_ids = nodes_with_root.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return nodes_with_root.join(prepare_for_skew_join(component_ids), "root")
