"""Test that streaming matches batch results regardless of micro-batching, late data and restarts."""

import re
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, timestamp_seconds

from chainwright.catalog import JOBS
from chainwright.sources.tables import stream_table
from chainwright.streaming import first_seen
from chainwright.streaming.first_seen import DeduplicatedTable
from chainwright.streaming.intake import read_streamed_chain, start_landing_transform
from chainwright.streaming.monitors import start_quality_monitor, window_table
from tests.awkward_feed import SCHEMAS
from tests.helpers import (
    assert_same_rows,
    csv_text,
    create_df,
    parse_utc_timestamp,
    get_physical_plan,
    make_quote,
    stated,
)

STREAMED_TABLES = ("option_quotes", "landing_files", "fetch_log", "spot_ticks")
NUM_INPUT_BATCHES = 3


def write_input_batch(
    rows: pa.Table, feed_dir: Path, table_name: str, batch_index: int
) -> None:
    (feed_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, feed_dir / f"{table_name}.parquet" / f"arrival-{batch_index}.parquet"
    )


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_result_is_unaffected_by_late_data_restarts_and_batch_replay(
    spark, awkward_dir, tmp_path, name
):
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "root"
    for batch_index in range(NUM_INPUT_BATCHES):
        # The edge-case tables are in random order, so each batch has many late rows and late duplicates.
        for table_name in STREAMED_TABLES:
            rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
            write_input_batch(
                rows[batch_index::NUM_INPUT_BATCHES], feed_dir, table_name, batch_index
            )
        if batch_index == NUM_INPUT_BATCHES - 1:
            uncommit_last_batch(output_dir)
        result_df = JOBS[name](spark, str(feed_dir), str(output_dir))
    assert_same_rows(result_df, stated(awkward_dir, name))


def test_new_and_overwritten_files_are_ingested_once_while_running_and_on_restart(
    spark, tmp_path
):
    job_dirs = f"{tmp_path}/landing", str(tmp_path)

    def upload(ticker, bid):
        (tmp_path / "upload").write_text(csv_text([make_quote(ticker=ticker, bid=bid)]))
        (tmp_path / "upload").rename(tmp_path / "landing" / f"{ticker}_options_raw.csv")

    def read_bids():
        return sorted(
            row.bid for row in read_streamed_chain(spark, str(tmp_path)).collect()
        )

    (tmp_path / "landing").mkdir()
    query = start_landing_transform(
        spark, *job_dirs, "100 milliseconds", sweep_seconds=3
    )
    try:
        for bid, ticker in enumerate(("AAA", "BBB", "AAA")):
            upload(ticker, bid)
            deadline = time.monotonic() + 120
            while bid not in read_bids() and time.monotonic() < deadline:
                query.awaitTermination(0.3)
    finally:
        query.stop()
    assert read_bids() == [0, 1, 2]

    upload("BBB", 3)
    start_landing_transform(spark, *job_dirs).awaitTermination()
    assert read_bids() == [0, 1, 2, 3]


def test_deduplication_reads_only_time_ranges_overlapping_batch(spark, tmp_path):
    def make_batch(*times):
        return create_df(
            spark,
            [(t and parse_utc_timestamp(f"2025-06-{t}"),) for t in times],
            "t timestamp",
        )

    first_batch_df = make_batch(
        "02T15:00", "02T16:00", "18T14:00", "18T15:00", "18T19:00", None
    )
    table = DeduplicatedTable(spark, str(tmp_path), first_batch_df.schema)
    table.add(first_batch_df, 0, ["t"], col("t"))
    time_ranges = table.add(
        make_batch("02T15:00", "18T19:00", "18T19:01", None), 1, ["t"], col("t")
    )
    assert (table.read().count(), table.around(time_ranges).count()) == (7, 4)
    assert re.search(
        r"PushedFilters: \[[^]]*OrEqual\(micros",
        get_physical_plan(table.around(time_ranges)),
    )


def test_watermark_evicts_old_windows_from_state_but_not_from_table(spark, tmp_path):
    for batch_index, day in enumerate((2, 18)):
        row = make_quote(fetch_timestamp=f"2025-06-{day:02d}T15:00:00Z")
        write_input_batch(
            pa.Table.from_pylist([row], SCHEMAS["option_quotes"]),
            tmp_path,
            "quotes",
            batch_index,
        )
        stream_df = stream_table(spark, str(tmp_path), "quotes")
        query = start_quality_monitor(stream_df, str(tmp_path), lateness="7 days")
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert window_table(spark, str(tmp_path)).read().count() == 2


@pytest.mark.parametrize("seconds", ["id * 10", "0", "NULL", "id * 100"])
def test_large_batch_is_split_to_limit_rows_per_task(
    spark, tmp_path, monkeypatch, seconds
):
    monkeypatch.setattr(first_seen, "ROWS_PER_TASK", 200, raising=False)
    batch_df = spark.range(6_000, numPartitions=3).select(
        (col("id") % 5_000).alias("id")
    )
    table = DeduplicatedTable(spark, str(tmp_path), batch_df.schema)
    table.add(batch_df, 0, ["id"], timestamp_seconds(expr(seconds).cast("long")))
    assert sorted(row.id for row in table.read().collect()) == list(range(5_000))
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 250
    )
