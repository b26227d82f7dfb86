"""Linear interpolation within groups, using a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)


def interpolate(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    label_col: str,
    targets: Mapping[int, float],
) -> DataFrame:
    """Linearly interpolate each group's ``y`` at the targets from the nearest point on each side.

    ``targets`` maps the values of the new column ``label_col`` to positions on ``x``, which must be
    unique within a group. An exact match is used as is. There is no extrapolation: a target outside
    a group's range produces no row.
    """
    brackets = []
    for label, target_x in targets.items():
        left = when(col(x) <= target_x, col(x))
        right = when(col(x) >= target_x, col(x))
        brackets.append(
            struct(
                lit(label).alias(label_col),
                (target_x - F.max(left)).alias("behind"),
                (F.min(right) - target_x).alias("ahead"),
                max_by(y, left).alias("left"),
                min_by(y, right).alias("right"),
            )
        )
    left_distance = col("behind")
    left = col("left")
    right = col("right")
    weight = coalesce(try_divide(left_distance, left_distance + col("ahead")), lit(0.0))
    return (
        df.groupBy(*keys)
        .agg(array(*brackets).alias("brackets"))
        .select(*keys, inline("brackets"))
        .dropna(subset=["left", "right"])
        .select(*keys, label_col, (left + weight * (right - left)).alias(y))
    )
