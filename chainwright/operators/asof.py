"""As-of join: match each probe row to the latest event for its key at or before its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    bool_or,
    col,
    last,
    lit,
    struct,
)

from chainwright.functions.times import MINUTE, period_number


def asof_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    join_key: str,
    probe_time_col: str,
    event_time_col: str,
    inclusive: bool = True,
    slot_length: int = MINUTE,
) -> DataFrame:
    """Left-join each probe row to the latest preceding event for its key, with no lookback limit.

    Timestamp ties go to the event with the greatest values in its remaining columns. With
    ``inclusive``, an event at exactly the probe's timestamp matches. Both inputs are read twice.

    Each key's rows are bucketed into time slots of ``slot_length`` microseconds. Only slots that
    contain a probe are sorted, each independently; the rest are reduced to their latest event
    before the shuffle. This spreads a hot key over many tasks, and no probe is ever paired with
    more than one event.
    """
    slot_keys = [join_key, "_slot"]
    value_cols = [
        name for name in events_df.columns if name not in (join_key, event_time_col)
    ]
    probes_df = probes_df.withColumn(
        "_slot", period_number(col(probe_time_col), slot_length)
    )
    events_df = events_df.dropna(subset=[join_key, event_time_col]).select(
        join_key,
        period_number(col(event_time_col), slot_length).alias("_slot"),
        col(event_time_col).alias(probe_time_col),
        struct(event_time_col, *value_cols).alias("_event"),
    )
    latest_event = F.max("_event").alias("_event")

    slot_events_df = events_df.join(
        probes_df.select(*slot_keys), slot_keys, "left_semi"
    )
    slot_events_df = slot_events_df.groupBy(*slot_keys, probe_time_col).agg(
        latest_event
    )

    preceding_window = (
        Window.partitionBy(join_key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events_df = (
        events_df.drop(probe_time_col)
        .unionByName(
            probes_df.select(*slot_keys, lit(True).alias("_probe")),
            allowMissingColumns=True,
        )
        .groupBy(*slot_keys)
        .agg(latest_event, bool_or("_probe").alias("_probed"))
        .withColumn("_event", last("_event", ignorenulls=True).over(preceding_window))
        .filter("_probed")
        .drop("_probed")
    )

    # An event forward-filled from an earlier slot has a null timestamp here, so it sorts first.
    tiebreaker = asc_nulls_first("_probe") if inclusive else asc_nulls_last("_probe")
    forward_fill_window = (
        Window.partitionBy(*slot_keys)
        .orderBy(asc_nulls_first(probe_time_col), tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        probes_df.withColumn("_probe", lit(True))
        .unionByName(slot_events_df, allowMissingColumns=True)
        .unionByName(prior_events_df, allowMissingColumns=True)
        .withColumn(
            "_event", last("_event", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_probe")
        .select("*", "_event.*")
        .drop("_slot", "_probe", "_event")
    )
