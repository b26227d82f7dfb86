"""Attach a recent spot price to each fetch, allowing unbounded lateness on both streams.

A stream-stream join would have to keep every trade in state indefinitely. Instead, both streams are
written to one event table, and each batch reprices only the fetches that its rows can affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    upper,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chainwright.functions.times import MINUTE, period_number
from chainwright.sources.feed import priced_ticks
from chainwright.sources.keyed_table import KeyedTable
from chainwright.sources.tables import stream_table
from chainwright.sources.workspace import new_temp_path
from chainwright.streaming.first_seen import DeduplicatedTable
from chainwright.streaming.runner import start

# How far to look back from a fetch's start for trades. Also the width of a time bucket (``slot``).
MAX_TRADE_AGE = MINUTE
SLOT_KEY = ["underlying", "slot"]


def stream_spot_attach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """As-of join each successful fetch to the underlying's last trade in the preceding minute.

    Returns one row per fetch. The price is null if there is no such trade, since a stale price is
    worse than a missing one.
    """
    root = output_dir or new_temp_path(spark, "spot")
    streams = (
        stream_table(spark, data_dir, table) for table in ("fetch_log", "spot_ticks")
    )
    start_spot_attach(*streams, root, every).awaitTermination()
    return priced_pull_table(spark, root).read()


def priced_pull_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table maintained by ``start_spot_attach``."""
    return KeyedTable(spark, f"{output_dir}/priced_pulls", ["fetch_id"])


def start_spot_attach(
    fetch_log: DataFrame, ticks: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start the query that upserts the trade count and latest trade in each fetch's lookback."""
    events = _as_events(fetch_log, ticks)
    event_table = DeduplicatedTable(
        ticks.sparkSession, f"{output_dir}/events", events.schema
    )
    output_table = priced_pull_table(ticks.sparkSession, output_dir)

    def reprice_fetches(batch_df: DataFrame, batch_id: int) -> None:
        time_ranges = event_table.add(
            batch_df, batch_id, ["is_pull", "id"], col("time")
        )
        stored_events = _with_slot(
            event_table.around(time_ranges, margin=2 * MAX_TRADE_AGE)
        )
        fetches = stored_events.filter(col("is_pull")).join(
            _neighbouring_slots(batch_df, 0, 1), SLOT_KEY, "left_semi"
        )
        trades = stored_events.filter(~col("is_pull")).join(
            _neighbouring_slots(fetches, -1, 0), SLOT_KEY, "left_semi"
        )
        output_table.upsert(_price_pulls(fetches, trades), batch_id)

    return start(events, reprice_fetches, output_dir, every)


def _as_events(fetch_log: DataFrame, ticks: DataFrame) -> DataFrame:
    fetches = fetch_log.filter("succeeded").select(
        "ticker", "started_at", "fetch_id", lit(True)
    )
    trades = priced_ticks(ticks).select(
        "ticker", "tick_time", "tick_id", lit(False), "price"
    )
    columns = ("ticker", "time", "id", "is_pull")
    return fetches.toDF(*columns).unionByName(
        trades.toDF(*columns, "price"), allowMissingColumns=True
    )


def _with_slot(events: DataFrame) -> DataFrame:
    slot = period_number(col("time"), MAX_TRADE_AGE)
    return events.withColumns({"underlying": upper("ticker"), "slot": slot})


def _neighbouring_slots(
    events: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Return the distinct slot keys within an inclusive offset range of each event's slot."""
    slot_range = sequence(col("slot") + start_offset, col("slot") + end_offset)
    return (
        _with_slot(events)
        .select("underlying", explode(slot_range).alias("slot"))
        .distinct()
    )


def _price_pulls(fetches: DataFrame, trades: DataFrame) -> DataFrame:
    """Count the trades in each fetch's lookback interval and find the latest, without a range join.

    The interval spans two adjacent slots, so each fetch is exploded into a start and an end
    boundary row. These are sorted among the trades of their slots, where running aggregates give
    the result for each part of the interval.
    """
    lookback_start = timestamp_micros(unix_micros("started_at") - MAX_TRADE_AGE)
    # ``edge`` breaks timestamp ties so that both interval bounds are inclusive.
    boundaries = array(_edge(lookback_start, -1), _edge(col("started_at"), 1))
    fetch_starts = fetches.select("id", "ticker", col("time").alias("started_at"))
    events = fetch_starts.select("*", inline(boundaries)).unionByName(
        trades.select("id", "ticker", "time", "price", lit(0).alias("edge")), True
    )

    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("time", "edge")
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trade = when(col("edge") == 0, struct("time", "id", "price"))
    running_count = count("price").over(running_window)
    is_end = col("edge") == 1
    partial_aggs = {
        "trades": when(is_end, running_count).otherwise(
            count("price").over(full_window) - running_count
        ),
        "latest": when(is_end, F.max(trade).over(running_window)).otherwise(
            F.max(trade).over(full_window)
        ),
    }
    latest_trade = F.max(when(col("trades") > 0, col("latest")))
    return (
        _with_slot(events)
        .withColumns(partial_aggs)
        .filter(col("edge") != 0)
        .groupBy(col("id").alias("fetch_id"), "ticker", "started_at")
        .agg(
            F.sum("trades").alias("tick_count"),
            latest_trade["time"].alias("tick_time"),
            latest_trade["price"].alias("spot_price"),
        )
    )


def _edge(time: Column, edge: int) -> Column:
    return struct(time.alias("time"), lit(edge).alias("edge"))
