"""Subtotals over pre-aggregated rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def aggregate_by_grain(
    summary_df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at each grain, finest first, labeled in a ``grain`` column; unused keys are null.

    Unlike ``rollup``, this returns a grand total row even for empty input. ``summary_df`` is
    scanned once per grain, so it should be materialized.
    """
    grain_dfs = (
        summary_df.groupBy(*keys)
        .agg(*aggregates)
        .select(lit(grain).alias("grain"), "*")
        for grain, keys in grains.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, True), grain_dfs)
