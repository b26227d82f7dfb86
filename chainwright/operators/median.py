"""Exact medians of groups too large for one task.

Spark's built-in ``median`` buffers a group's values in memory. Here each group is first reduced to
a histogram with one row per distinct value, and the median is derived from its cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, shiftright, when

from chainwright.sources.workspace import materialize


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with ``frequency`` and ranks for the median aggregates.

    Intended for low-cardinality values, such as rounded metrics, because one task sorts all of a
    group's distinct values. Null values keep their row and frequency but are not ranked.
    """
    return _with_ranks(histogram(df, keys, value_col), keys, value_col)


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with their ``frequency``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def find_median_candidates(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    widths: Sequence[float],
) -> DataFrame:
    """Return the ``histogram`` rows around each group's median, ranked for the median aggregates.

    Intended for high-cardinality values. For each of the decreasing ``widths``, values are counted
    in bins of that width, and only the one or two bins containing the median are kept. A task
    therefore sorts bin counts or the values in the narrowest bins, never a whole group. Keys must
    not be null.
    """
    histogram_df = histogram_df.filter(col(value_col).isNotNull())
    contains_median = _contains_rank(_low_rank()) | _contains_rank(_high_rank())
    rank_cols = []
    for width in widths:
        histogram_df = histogram_df.withColumn("_cell", floor(col(value_col) / width))
        bins_df = histogram_df.groupBy(*keys, *rank_cols, "_cell").agg(
            F.sum("frequency").alias("frequency")
        )
        median_bins_df = _with_ranks(bins_df, keys, "_cell").filter(contains_median)
        histogram_df = histogram_df.drop(*rank_cols).join(
            materialize(median_bins_df.drop("frequency")), [*keys, "_cell"]
        )
        rank_cols = ["_below", "_total"]
    return _with_ranks(histogram_df, keys, value_col)


def lower_median(value_col: str) -> Column:
    """Aggregate ranked rows to their median, taking the lower middle value for an even count."""
    return F.max(when(_contains_rank(_low_rank()), col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate ranked rows to their median, averaging the two middle values for an even count."""
    return (
        lower_median(value_col)
        + F.max(when(_contains_rank(_high_rank()), col(value_col)))
    ) / 2


def _with_ranks(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Set ``_below``, the group's count of smaller values, and ``_total``, its non-null count.

    If both columns already exist, ``_below`` is the bin's offset and rows are ranked from there.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = when(col(value_col).isNotNull(), col("frequency")).otherwise(0)
    count_below = (
        F.sum(non_null_count).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - non_null_count
    )
    if "_total" in histogram_df.columns:
        return histogram_df.withColumn(
            "_below", F.min("_below").over(full_window) + count_below
        )
    return histogram_df.withColumns(
        {"_below": count_below, "_total": F.sum(non_null_count).over(full_window)}
    )


def _contains_rank(rank: Column) -> Column:
    return (col("_below") < rank) & (rank <= col("_below") + col("frequency"))


def _low_rank() -> Column:
    return shiftright(col("_total") + 1, 1)


def _high_rank() -> Column:
    return shiftright("_total", 1) + 1
