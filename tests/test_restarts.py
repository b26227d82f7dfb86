"""Test that jobs that persist tables neither lose nor duplicate rows after a crash or rerun."""

import datetime as dt
import inspect
import shutil
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from chainwright.catalog import JOBS
from chainwright.operators.enrich import enrich_history
from chainwright.plans.archive import Archive, expired_partition_archive
from chainwright.plans.backfill import (
    history_table_path,
    partition_inventory,
    partition_slice,
)
from chainwright.plans.compaction import AppendedTable, chain_table_compaction
from chainwright.plans.incremental import IncrementalTable, incremental_file_load
from chainwright.plans.publish import Publication
from chainwright.plans.quality_log import quality_log_append
from chainwright.plans.quarantine import quarantine
from chainwright.plans.refresh import CURRENT_CHAIN_SCHEMA, refresh_chain
from chainwright.plans.transform import transform
from chainwright.plans.upsert import latest_quote_table, merge_quotes
from chainwright.quality.report import quality_report
from chainwright.schemas import HISTORY_SCHEMA, PARTITION_COLUMNS, LINEAGE_SCHEMA
from chainwright.sources import commits, folders
from chainwright.sources.chain_table import RowCountMismatch, read_chain_table
from tests.awkward_feed import write_tables
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    csv_text,
    make_landing_file,
    read_data_files,
    create_df,
    parse_utc_timestamp,
    make_quote,
    spying_on,
    stated,
    stopped_at,
    crash_before_commit,
    to_pandas,
)

TODAY = dt.date(2025, 6, 27)
LATER_TIMESTAMP = "2025-06-19T15:00:00Z"

PERSISTING_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters
    and not name.startswith("stream_")
]


def create_landing_files_df(spark, *csv_texts):
    schema = "file_id bigint, file_name string, landed_at timestamp, csv_text string"
    return create_df(
        spark,
        [make_landing_file(file_id, text) for file_id, text in enumerate(csv_texts)],
        schema,
    )


@pytest.fixture(scope="module")
def small_feed(tmp_path_factory):
    rows = [
        make_quote(ticker="ZQVX"),
        make_quote(bid=3.3),
        make_quote(expiration="2025-06-20", spot_price=None),
    ]
    fetch_times = {
        1: parse_utc_timestamp("2025-06-18T15:00"),
        2: parse_utc_timestamp("2025-06-30T15:00"),
    }
    return write_tables(
        tmp_path_factory.mktemp("small"),
        option_quotes=rows,
        landing_files=[
            make_landing_file(n, csv_text(rows[n:]), hour=15 + 2 * n) for n in range(3)
        ],
        fetch_log=[
            {
                "fetch_id": n,
                "run_id": n,
                "ticker": "AAA",
                "started_at": started_at,
                "succeeded": True,
            }
            for n, started_at in fetch_times.items()
        ],
        vendor_chains=[{"response_id": 1, "fetch_id": 2, "calls": [{"strike": 100.0}]}],
        spot_ticks=[
            {"tick_id": 1, "ticker": "AAA", "tick_time": fetch_times[1], "price": 100.0}
        ],
        watchlist=[{"ticker": "aaa"}],
    )


@pytest.mark.parametrize("name", PERSISTING_JOBS)
def test_job_is_idempotent_across_crash_and_rerun(spark, small_feed, tmp_path, name):
    """Crash the job just before its second table or commit becomes visible, then compare reruns."""
    faults = iter([None, SimulatedCrash])

    def inject_crash(func):
        def wrapper(*args):
            if error := next(faults, None):
                raise error
            return func(*args)

        return wrapper

    with (
        mock.patch.object(
            commits, "create_marker", inject_crash(commits.create_marker)
        ),
        mock.patch.object(folders, "_move", inject_crash(folders._move)),
    ):
        results = []
        while len(results) < 2:
            try:
                results.append(JOBS[name](spark, small_feed, str(tmp_path)).toArrow())
            except SimulatedCrash:
                continue
    assert results[0].num_rows > 0
    assert_same_rows(*results)


def test_transform_overwrites_output_of_previous_and_crashed_runs(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    table_dir = tmp_path / "options_chain"
    raw_dir.mkdir()
    (raw_dir / "AAA_options_raw.csv").write_text(
        csv_text([make_quote(), make_quote(ticker="BBB")])
    )
    transform(spark, str(raw_dir), str(tmp_path), TODAY)

    shutil.copytree(
        table_dir / "ticker=AAA", table_dir / "_temporary/0/task_1_m_000009/ticker=AAA"
    )
    (raw_dir / "AAA_options_raw.csv").write_text(csv_text([make_quote()]))
    raw_files = read_data_files(raw_dir)
    transform(spark, str(raw_dir), str(tmp_path), dt.date(2025, 7, 17))
    chain_df = spark.read.parquet(str(table_dir))
    assert [(row.ticker, row.dte) for row in chain_df.collect()] == [("AAA", 1)]
    assert read_data_files(raw_dir) == raw_files


def test_history_table_is_correct_after_other_jobs_and_new_quotes(spark, tmp_path):
    tables = {
        "watchlist": [{"ticker": "BBB"}],
        "landing_files": [make_landing_file(1, csv_text([make_quote()]))],
    }
    rows = [make_quote(), make_quote(), make_quote(ticker="BBB")]
    output_dir = f"{tmp_path}/out"
    feed_dir = write_tables(tmp_path / "feed", option_quotes=rows, **tables)
    for name in ("history_backfill", "watchlist_run", "chain_transform"):
        JOBS[name](spark, feed_dir, output_dir)
    history_files = read_data_files(tmp_path / "out" / "options_history")
    assert quality_report(spark, feed_dir, output_dir).first().total_count == 3
    assert read_data_files(tmp_path / "out" / "options_history") == history_files

    write_tables(tmp_path / "feed", option_quotes=[*rows, make_quote()])
    assert (
        partition_slice(spark, feed_dir, output_dir, "AAA")
        .dropna(subset="fetched_at")
        .count()
        == 3
    )


def test_incremental_load_is_idempotent_across_crash_and_rerun(spark, tmp_path):
    first_csv = csv_text([make_quote(), make_quote()])
    second_csv = csv_text([make_quote(bid=None)])
    table = IncrementalTable(spark, str(tmp_path))
    table.load(create_landing_files_df(spark, first_csv), TODAY, 1)

    all_files_df = create_landing_files_df(spark, first_csv, first_csv, second_csv, "")
    with crash_before_commit():
        table.load(all_files_df, TODAY, 2)
    assert (table.rows().count(), table.ledger().count()) == (2, 1)

    table.load(all_files_df, TODAY, 2)
    table.load(all_files_df, TODAY, 3)
    assert sorted(map(tuple, table.account().collect())) == [
        (0, 1, "loaded", 2, 2),
        (1, 2, "duplicate", 0, 0),
        (2, 2, "loaded", 1, 0),
        (3, 2, "skipped", 0, 0),
    ]


def test_restarted_load_keeps_load_number_and_reads_only_new_files(spark, tmp_path):
    files = [
        make_landing_file(1, csv_text([make_quote()])),
        make_landing_file(7, csv_text([make_quote(bid=1.0)]), hour=19),
    ]
    feed_dir = write_tables(tmp_path / "feed", landing_files=files[:1])
    output_dir = f"{tmp_path}/out"
    incremental_file_load(spark, feed_dir, output_dir)
    write_tables(tmp_path / "feed", landing_files=files)
    with crash_before_commit():
        incremental_file_load(spark, feed_dir, output_dir)
    with spying_on("chainwright.plans.incremental.staged") as staged_plans:
        ledger_df = incremental_file_load(spark, feed_dir, output_dir)
    assert {row.file_id: row.load_no for row in ledger_df.collect()} == {1: 1, 7: 2}
    (text_scan_plan,) = [plan for plan in staged_plans if "csv_text" in plan]
    assert "GreaterThanOrEqual(file_id,7)" in text_scan_plan


def test_uncommitted_publish_is_invisible_to_readers(spark, tmp_path):
    publication = Publication(spark, str(tmp_path))
    rows = [
        make_quote(),
        make_quote(fetch_timestamp=LATER_TIMESTAMP),
        make_quote(bid=3.3, fetch_timestamp=LATER_TIMESTAMP),
    ]
    quotes_df = create_df(spark, rows)
    with crash_before_commit():
        publication.publish(quotes_df)
    assert publication.published().isEmpty()

    publication.publish(quotes_df)
    assert_same_rows(
        publication.published(), enrich_history(create_df(spark, rows[:1]))
    )
    assert [row.failed_checks for row in publication.held().collect()] == [
        "bid_ask_inversion"
    ] * 2


def test_incremental_publish_writes_only_new_and_changed_pulls(spark, tmp_path):
    publication = Publication(spark, str(tmp_path))
    publication.publish(
        create_df(
            spark, [make_quote(), make_quote(ticker="BBB"), make_quote(ticker="GONE")]
        )
    )
    valid_rows = [make_quote(), make_quote(fetch_timestamp=LATER_TIMESTAMP)]
    failing_pull_rows = [make_quote(ticker="BBB"), make_quote(ticker="BBB", bid=3.3)]
    for _ in range(2):
        publication.publish(create_df(spark, valid_rows + failing_pull_rows))
    assert_same_rows(
        publication.published(), enrich_history(create_df(spark, valid_rows))
    )
    assert publication.held().count() == 2
    _, second_commit = publication.commits.names()
    assert (
        publication.commits.read("published", [second_commit], HISTORY_SCHEMA).count()
        == 1
    )


def test_quality_log_skips_already_logged_runs(spark, tmp_path):
    rows = [make_quote(), make_quote(bid=3.3, fetch_timestamp=LATER_TIMESTAMP)]
    fetch_log = [
        {
            "ticker": "AAA",
            "started_at": parse_utc_timestamp(f"2025-06-{17 + run_id}T15:00"),
            "run_id": run_id,
        }
        for run_id in (1, 2)
    ]
    feed_dir = write_tables(
        tmp_path / "feed", option_quotes=rows[:1], fetch_log=fetch_log
    )
    output_dir = f"{tmp_path}/out"
    quality_log_append(spark, feed_dir, output_dir)
    write_tables(tmp_path / "feed", option_quotes=rows, fetch_log=fetch_log)
    with crash_before_commit():
        quality_log_append(spark, feed_dir, output_dir)
    with spying_on("chainwright.plans.quality_log.check_runs") as check_plans:
        run_counts_df = (
            quality_log_append(spark, feed_dir, output_dir)
            .groupBy("run_id", "run_status")
            .count()
        )
    assert sorted(map(tuple, run_counts_df.collect())) == [
        (1, "SUCCESS", 5),
        (2, "DEGRADED", 5),
    ]
    assert "GreaterThanOrEqual(fetch_timestamp,2025-06-19)" in check_plans[0]


def test_refresh_overwrites_only_partitions_present_in_input(spark, tmp_path):
    old_rows = [
        make_quote(),
        make_quote(strike=105.0),
        make_quote(expiration="2025-09-19"),
        make_quote(ticker="BBB"),
    ]
    refresh_chain(create_df(spark, old_rows), "history", str(tmp_path))
    target_files = read_data_files(tmp_path / "ticker=AAA" / "expiration=2025-07-18")
    untouched_files = read_data_files(tmp_path).items() - target_files.items()

    new_rows = [make_quote(), make_quote(fetch_timestamp=LATER_TIMESTAMP)]
    for _ in range(2):
        refresh_chain(create_df(spark, new_rows), "landing", str(tmp_path))
        assert untouched_files < read_data_files(tmp_path).items()
        origin_counts_df = (
            read_chain_table(spark, str(tmp_path), CURRENT_CHAIN_SCHEMA)
            .groupBy("origin")
            .count()
        )
        assert dict(origin_counts_df.collect()) == {"history": 2, "landing": 1}


def test_crashed_merge_preserves_previous_version(spark, tmp_path):
    table = latest_quote_table(spark, str(tmp_path))
    merge_quotes(table, create_df(spark, [make_quote(), make_quote(strike=105.0)]))
    previous_version = table.read().toArrow()

    batch = [
        make_quote(bid=None, fetch_timestamp=LATER_TIMESTAMP),
        make_quote(strike=105.0, bid=1.0),
        make_quote(strike=110.0),
    ]
    with crash_before_commit():
        merge_quotes(table, create_df(spark, batch))
    assert_same_rows(table.read(), previous_version)

    for _ in range(2):
        merge_quotes(table, create_df(spark, batch))
        rows = (
            table.read()
            .orderBy("contract_symbol")
            .select("bid", "merge_result")
            .collect()
        )
        assert list(map(tuple, rows)) == [
            (None, "updated"),
            (3.0, "kept"),
            (3.0, "inserted"),
        ]


def test_every_row_is_either_clean_or_quarantined(spark, tmp_path):
    valid_rows = [
        make_quote(),
        make_quote(bid=None),
        make_quote(bid=3.2),
        make_quote(expiration="2025-06-18"),
    ]
    invalid_rows = [make_quote(bid=3.3), make_quote(bid=3.3, expiration="2025-06-17")]
    quarantined_df = quarantine(
        create_df(spark, valid_rows + invalid_rows), f"{tmp_path}/tables"
    )
    reasons = sorted(row.reasons for row in quarantined_df.collect())
    assert reasons == ["bid_ask_inversion", "bid_ask_inversion, negative_dte"]
    clean_df = read_chain_table(spark, f"{tmp_path}/tables/clean", HISTORY_SCHEMA)
    assert_same_rows(clean_df, enrich_history(create_df(spark, valid_rows)))


@pytest.fixture
def expiring_feed(tmp_path):
    rows = [
        make_quote(),
        *[make_quote(expiration="2025-06-20")] * 2,
        make_quote(expiration="2025-06-26"),
    ]
    return write_tables(tmp_path / "feed", option_quotes=rows)


def test_archived_partitions_are_invisible_to_readers_after_crash_recovery(
    spark, tmp_path, expiring_feed
):
    job_dirs = (expiring_feed, str(tmp_path))
    archive = Archive(spark, f"{tmp_path}/archive")
    with crash_before_commit():
        expired_partition_archive(spark, *job_dirs)
    with stopped_at("chainwright.plans.archive.retire_partitions"):
        expired_partition_archive(spark, *job_dirs, before=dt.date(2025, 6, 21))
    assert (
        quality_report(spark, *job_dirs).first().total_count,
        archive.read().count(),
    ) == (4, 2)

    for session in (spark, spark.newSession()):
        expired_partition_archive(session, *job_dirs)
        assert (len(archive.commits.names()), archive.read().count()) == (2, 3)
        assert quality_report(session, *job_dirs).first().total_count == 1
        assert partition_slice(session, *job_dirs, "AAA", "2025-06-20").isEmpty()
        assert partition_inventory(session, *job_dirs).count() == 1
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_partition_is_not_removed_without_archive_copy(spark, tmp_path, expiring_feed):
    history_path = history_table_path(spark, expiring_feed, str(tmp_path))
    with mock.patch.object(Archive, "_copy"), pytest.raises(RowCountMismatch):
        Archive(spark, str(tmp_path)).take_expired(history_path, TODAY)
    assert read_chain_table(spark, history_path).count() == 4


def test_compaction_report_matches_stream_output_with_one_file_per_partition(
    spark, awkward_dir
):
    streamed_rows = to_pandas(stated(awkward_dir, "stream_landing_transform"))
    expected = streamed_rows.groupby(
        list(PARTITION_COLUMNS), dropna=False, as_index=False
    ).agg(
        row_count=("file_id", "size"),
        delivery_count=("file_id", "nunique"),
        iv_count=("implied_volatility", "count"),
    )
    report = to_pandas(chain_table_compaction(spark, awkward_dir))
    assert_same_rows(report[expected.columns], expected)
    assert set(report.files_after) == {1} and report.append_count.max() == 3
    assert (report.files_before >= report.append_count).all()


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, tmp_path
):
    table = AppendedTable(spark, str(tmp_path))
    batches = [make_quote(), make_quote(ticker="BBB")], [
        make_quote(),
        make_quote(bid=None),
    ]
    lineage_columns = {"file_id": lit(1).cast("bigint")}
    batch_dfs = [
        enrich_history(create_df(spark, rows)).withColumns(lineage_columns)
        for rows in batches
    ]
    for batch_df in batch_dfs:
        table.append(batch_df)
    with crash_before_commit():
        table.compact()
    for _ in range(2):
        table.compact()
    *_, compaction_commit = commit_names = table.commits.names()
    rewritten_df = table.commits.read("quotes", [compaction_commit], LINEAGE_SCHEMA)
    assert (
        len(commit_names) == 3
        and [row.ticker for row in rewritten_df.collect()] == ["AAA"] * 3
    )

    for file in tmp_path.glob("quotes/*/ticker=AAA/*/*.parquet"):
        if compaction_commit not in str(file):
            file.write_text("spoilt for the test, so that opening it would fail")
    assert_same_rows(
        table.rows(), batch_dfs[0].union(batch_dfs[1]).select(*LINEAGE_SCHEMA.names)
    )
