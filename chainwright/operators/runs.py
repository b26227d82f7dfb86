"""Gaps and islands: maximal runs of consecutive rows per key with equal values in given columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    lag,
    lead,
    struct,
    when,
    xxhash64,
)

from chainwright.functions.times import DAY, period_number
from chainwright.operators.columns import with_costly_columns


def summarize_runs(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    state_cols: Sequence[str],
    *aggregates: Column,
    slot_length: int = DAY,
    repeats_only: bool = False,
) -> DataFrame:
    """Return one row per run of equal ``state_cols`` values, using null-safe equality.

    ``order_cols`` is a timestamp column followed by tiebreakers; these and the key must not be
    null. The result has the key, the state columns, the aggregates and: ``run_no``, 1-based per
    key; ``row_count``; ``first_at`` and ``last_at``; and ``next_at``, the start of the next run.
    With ``repeats_only``, single-row runs are filtered out after numbering.

    No task processes a key's full history. Rows are shuffled once into time slots of
    ``slot_length`` microseconds, and one summary row per slot propagates run numbers across slot
    boundaries. Runs are aggregated within their partition; only each slot's first and last runs
    are shuffled again, since they may span slots.

    Materialize input that uses ``with_costly_columns`` first: Spark plans each reference to it
    differently, and would compute and shuffle it twice.
    """
    time_col = order_cols[0]
    slot_keys = [key, "_slot"]
    # Sort by every column so all consumers of the slots see the same order and reuse one shuffle.
    other_cols = (name for name in df.columns if name not in (key, *order_cols))
    slot_window = Window.partitionBy("_hash", *slot_keys).orderBy(
        *order_cols, *other_cols
    )
    current_state = struct(*state_cols)
    previous_state = lag(current_state).over(slot_window)
    flagged_df = (
        df.withColumn("_slot", period_number(col(time_col), slot_length))
        .repartition(*slot_keys)
        # Keys may share long prefixes, so lead the sort key with a hash.
        .withColumn("_hash", xxhash64(*slot_keys))
        .withColumns(
            {
                "_opens": previous_state.isNull(),
                "_changed": previous_state.isNotNull()
                & ~previous_state.eqNullSafe(current_state),
                "_repeated": lead(current_state)
                .over(slot_window)
                .eqNullSafe(current_state),
                "_next_at": lead(time_col).over(slot_window),
            }
        )
        .withColumn(
            "_changes", count_if("_changed").over(_cumulative_window(slot_window))
        )
    )
    boundaries_df = _slot_boundaries(flagged_df, key, time_col, state_cols).hint(
        "shuffle_hash"
    )
    run_no = col("_opening_run") + col("_changes")
    numbered_df = flagged_df.join(boundaries_df, slot_keys, "left").withColumn(
        "run_no", run_no
    )

    is_interior = col("_changes").between(1, col("_slot_changes") - 1).eqNullSafe(True)
    interior_df = numbered_df.filter(is_interior)
    edge_df = numbered_df.filter(~is_interior)
    if repeats_only:
        interior_df = interior_df.filter(~col("_changed") | col("_repeated"))
    next_at = coalesce("_next_at", "_next_slot_at")
    run_aggs = (
        count("*").alias("row_count"),
        # The struct makes Spark use sort aggregation instead of hashing all runs at once.
        F.min(struct(time_col))[time_col].alias("first_at"),
        F.max(time_col).alias("last_at"),
        when(every(next_at.isNotNull()), F.max(next_at)).alias("next_at"),
        *aggregates,
    )
    interior_runs_df = (
        interior_df.groupBy("_hash", *slot_keys, "run_no", *state_cols)
        .agg(*run_aggs)
        .drop("_hash", "_slot")
    )
    runs_df = interior_runs_df.union(
        edge_df.groupBy(key, "run_no", *state_cols).agg(*run_aggs)
    )
    return runs_df.filter("row_count > 1") if repeats_only else runs_df


def _slot_boundaries(
    flagged_df: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return each slot's first run number, its change count and the next slot's start time."""
    slot_keys = [key, "_slot"]
    current_state = struct(*state_cols)
    is_first = col("_opens")
    is_last = col("_next_at").isNull()
    change_count = col("_slot_changes")
    slots_df = (
        flagged_df.filter(is_first | is_last)
        .groupBy(*slot_keys)
        .agg(
            F.min(time_col).alias("_opened_at"),
            F.max(when(is_first, current_state)).alias("_opening"),
            F.max(when(is_last, current_state)).alias("_closing"),
            F.max("_changes").alias("_slot_changes"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    starts_new_run = ~lag("_closing").over(key_window).eqNullSafe(col("_opening"))
    boundaries_df = slots_df.withColumn(
        "_new_runs", change_count + starts_new_run.cast("int")
    ).select(
        *slot_keys,
        change_count,
        (F.sum("_new_runs").over(_cumulative_window(key_window)) - change_count).alias(
            "_opening_run"
        ),
        lead("_opened_at").over(key_window).alias("_next_slot_at"),
    )
    # Block pushdown of the join's null-key filter, which would cause a second shuffle of the input.
    return with_costly_columns(boundaries_df, {key: col(key)})


def _cumulative_window(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
