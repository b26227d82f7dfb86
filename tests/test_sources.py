"""Test I/O for raw files, partitioned tables, the commit log and the shared temp directory."""

import re
from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, rand

from chainwright.catalog import JOBS
from chainwright.operators.enrich import enrich_history
from chainwright.plans.backfill import (
    history_backfill,
    partition_inventory,
    partition_slice,
)
from chainwright.plans.incremental import IncrementalTable
from chainwright.plans.publish import Publication
from chainwright.quality.checks import standard_checks
from chainwright.schemas import PARTITION_COLUMNS, RAW_SCHEMA
from chainwright.settings import TABLES_SETTING
from chainwright.sources import csv_lines, keyed_table, landing, quotes
from chainwright.sources.chain_table import (
    RowCountMismatch,
    read_chain_table,
    rebuild_table,
)
from chainwright.sources.commits import CommitLog
from chainwright.sources.keyed_table import KeyedTable
from chainwright.sources.raw_folder import (
    land_quotes,
    raw_folder_quotes,
    read_landed_quotes,
)
from chainwright.sources.workspace import materialize, new_temp_path, staged
from tests.awkward_feed import write_tables
from tests.helpers import (
    assert_same_rows,
    csv_text,
    make_landing_file,
    read_data_files,
    create_df,
    parse_utc_timestamp,
    get_physical_plan,
    make_quote,
    settings,
    stated,
    crash_before_commit,
    to_pandas,
)


def test_parses_each_file_by_its_header_and_rejects_malformed_input(spark, tmp_path):
    # The malformed lines and the HTML error page are synthetic test data.
    files = {
        "AAA_options_raw.csv": csv_text([make_quote()]) * 2 + "cut,off",
        "BBB_options_raw.csv": csv_text(
            [make_quote(ticker="BBB")], ["note", *RAW_SCHEMA.names[::-1]], "\r\n"
        ),
        "CCC_options_raw.csv": "<html>\nBusy</html>",
        "DDD_options_raw.csv.tmp": csv_text([make_quote(ticker="DDD")]),
        "E +%_options_raw.csv": "",
    }
    (tmp_path / "raw").mkdir()
    for name, text in files.items():
        (tmp_path / "raw" / name).write_bytes(text.encode())

    land_quotes(create_df(spark, [make_quote(ticker="FFF")]), f"{tmp_path}/raw")
    expected = [make_quote(ticker=ticker) for ticker in ("AAA", "AAA", "BBB", "FFF")]
    with raw_folder_quotes(
        spark, f"{tmp_path}/raw", f"{tmp_path}/rejects"
    ) as quotes_df:
        assert_same_rows(quotes_df.drop("is_ingested"), create_df(spark, expected))
    rejects = spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert sorted((row.file_name.split("_")[0], row.rejection) for row in rejects) == [
        ("AAA", "field_count"),
        ("AAA", "repeated_header"),
        ("CCC", "bad_header"),
        ("E +%", "empty_file"),
    ]


@pytest.mark.parametrize("split_size", ["3k", "128m"])
def test_accepted_and_rejected_lines_do_not_depend_on_split_size(
    spark, awkward_dir, tmp_path, split_size
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        accepted_df = JOBS["landing_csv_scan"](spark, awkward_dir, str(tmp_path))
    assert_same_rows(accepted_df, stated(awkward_dir, "landing_csv_scan"))

    whole_files_df = landing.read_deliveries(spark, awkward_dir).filter(
        landing.has_raw_name()
    )
    expected_df = csv_lines.parse_file_lines(whole_files_df).filter(
        ~csv_lines.is_accepted()
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/rejected_lines").drop("file_path")
    assert rejects_df.select("rejection").distinct().count() == 5
    assert_same_rows(rejects_df, expected_df.select(*rejects_df.columns))


def test_rejects_keep_original_file_name_and_rescan_adds_only_new_files(
    spark, tmp_path
):
    file_names = [f"{stem}_options_raw.csv" for stem in ("x" * 400, "../é *", "A/B")]
    files = [
        make_landing_file(file_id, "", name=name)
        for file_id, name in enumerate(file_names)
    ]
    for count in (1, 3):
        feed_dir = write_tables(tmp_path / "feed", landing_files=files[:count])
        JOBS["landing_csv_scan"](spark, feed_dir, str(tmp_path))
    rejects_df = spark.read.parquet(f"{tmp_path}/rejected_lines").orderBy("file_id")
    assert [row.file_name for row in rejects_df.collect()] == file_names


def test_relanding_ticker_overwrites_only_its_files(spark, tmp_path):
    land_quotes(
        create_df(spark, [make_quote(), make_quote(ticker="BBB")]), str(tmp_path)
    )
    land_quotes(create_df(spark, [make_quote(bid=1.0)]), str(tmp_path))
    landed_df = read_landed_quotes(spark, str(tmp_path))
    assert_same_rows(
        landed_df, create_df(spark, [make_quote(bid=1.0), make_quote(ticker="BBB")])
    )


def test_row_count_mismatch_or_failed_write_preserves_existing_table(spark, tmp_path):
    raw_df = create_df(spark, [make_quote(), make_quote(bid=None)])
    path = f"{tmp_path}/table"
    rebuild_table(raw_df, enrich_history, path)
    original_files = read_data_files(tmp_path)
    with pytest.raises(RowCountMismatch, match="read 2 rows"):
        rebuild_table(raw_df, lambda df: enrich_history(df).dropna(subset="bid"), path)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        rebuild_table(
            raw_df, lambda df: df.withColumn("bid", df.ticker.cast("double")), path
        )
    assert (
        read_data_files(tmp_path) == original_files
        and read_chain_table(spark, path).count() == 2
    )


def test_edge_case_partition_values_round_trip_in_every_partitioned_table(
    spark, tmp_path
):
    long_key = ("T" * 300, "e" * 300)
    special_keys = [
        ("É" * 100, "~abc"),
        ("__HIVE_DEFAULT_PARTITION__", "a\x00b"),
        ("AAA", "%" * 64),
    ]
    partition_keys = [long_key, *special_keys]
    output_dir = f"{tmp_path}/out"
    rows = [
        make_quote(ticker=ticker, expiration=expiration)
        for ticker, expiration in partition_keys
    ]
    fetch_defaults = {
        "run_id": 1,
        "started_at": parse_utc_timestamp("2025-06-30T15:00"),
        "succeeded": True,
    }
    feed_dir = write_tables(
        tmp_path / "feed",
        option_quotes=rows,
        landing_files=[make_landing_file(1, csv_text(rows))],
        fetch_log=[
            fetch_defaults | {"fetch_id": n, "ticker": key[0]}
            for n, key in enumerate(partition_keys)
        ],
        vendor_chains=[
            {
                "response_id": n,
                "fetch_id": n,
                "expiration": key[1],
                "calls": [{"strike": 1.0}],
            }
            for n, key in enumerate(partition_keys)
        ],
    )
    job_names = "history_backfill chain_transform chain_ingest partition_refresh chain_table_compaction"
    tables = [
        JOBS[name](spark, feed_dir, output_dir)
        for name in [*job_names.split(), "stream_landing_transform"]
    ]
    for name in ("incremental_file_load", "quality_quarantine"):
        JOBS[name](spark, feed_dir, output_dir)
    publication = Publication(spark, f"{output_dir}/publication")
    publication.publish(create_df(spark, rows), standard_checks(iv_null_tolerance=1.0))
    tables += [
        IncrementalTable(spark, f"{output_dir}/loads").rows(),
        read_chain_table(spark, f"{output_dir}/screened_history/clean"),
        publication.published(),
    ]
    for table in tables:
        assert sorted(map(tuple, table.select(*PARTITION_COLUMNS).collect())) == sorted(
            partition_keys
        )
    assert partition_slice(spark, feed_dir, output_dir, *long_key).select(
        *PARTITION_COLUMNS
    ).collect() == [long_key]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    quote_columns = {name: lit(value) for name, value in make_quote().items()} | {
        "volume": rand(1)
    }
    raw_df = spark.range(40_000, numPartitions=8).withColumns(quote_columns).drop("id")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        rebuild_table(raw_df, enrich_history, f"{tmp_path}/table")
    assert (
        len(
            read_data_files(tmp_path / "table" / "ticker=AAA" / "expiration=2025-07-18")
        )
        > 3
    )


def test_partition_inventory_and_slice_handle_special_characters(spark, tmp_path):
    tickers = ["AAA", "AAA", "A%41", "O'B/=% \\", "{A,B}*", ""]
    feed_dir = write_tables(
        tmp_path / "feed", option_quotes=[make_quote(ticker=t) for t in tickers]
    )
    inventory = to_pandas(partition_inventory(spark, feed_dir, str(tmp_path)))
    assert dict(zip(inventory.ticker.fillna(""), inventory.row_count)) == Counter(
        tickers
    )

    sizes = [
        len(content)
        for content in read_data_files(tmp_path / "options_history").values()
    ]
    assert sorted(inventory.byte_count) == sorted(sizes) and set(
        inventory.file_count
    ) == {1}
    assert list(inventory.skipped_share) == list(1 - inventory.byte_count / sum(sizes))
    for ticker, count in Counter(filter(None, tickers)).items():
        partition_rows = partition_slice(
            spark, feed_dir, str(tmp_path), ticker
        ).collect()
        assert [row.ticker for row in partition_rows] == [ticker] * count


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another writer"), commit_log.attempt(0):
        with commit_log.attempt(0) as winning_commit:
            pass
    assert commit_log.names() == [winning_commit]


def test_keyed_table_applies_upserts_across_crashes_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_INTERVAL", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch_id, changes in enumerate(
        ({1: 0, 2: 0}, {2: 1}, {2: None, 3: 2}, {1: 3}, {4: 4})
    ):
        changes_df = create_df(spark, changes.items(), "key int, value int")
        if batch_id == 3:
            with crash_before_commit():
                table.upsert(changes_df, batch_id)
            assert dict(table.read().collect()) == expected
        table.upsert(changes_df, batch_id)
        table.upsert(changes_df.withColumn("value", lit(-1)), batch_id)
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    def to_local_path(uri):
        return Path(urlparse(uri).path)

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(5))
    with staged(spark.range(5)) as staged_df:
        assert materialized_df.count() == staged_df.count() == 5
        files = [
            to_local_path(df.inputFiles()[0]) for df in (materialized_df, staged_df)
        ]
    assert all(file.is_relative_to(to_local_path(checkpoint_dir)) for file in files)
    assert [file.exists() for file in files] == [True, False]


def test_temp_path_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(cluster_session, "stage")


def test_materialized_levels_are_used_when_fresh_and_refreshed_by_trade_date(
    spark, tmp_path
):
    daily_quotes = [
        make_quote(fetch_timestamp=f"2025-06-{day}T15:00:00Z") for day in (16, 17, 19)
    ]
    rows = [
        make_quote(),
        make_quote(),
        make_quote(strike=105.0),
        make_quote(fetch_timestamp="NaT"),
    ]
    level_readers = (quotes.history, quotes.standard_quotes, quotes.closes)
    for extra_rows in (
        daily_quotes[:2],
        [daily_quotes[1] | {"bid": 2.0}, daily_quotes[2]],
    ):
        feed_dir = write_tables(tmp_path, option_quotes=rows + extra_rows)
        assert all(
            "prepared/" not in get_physical_plan(read_level(spark, feed_dir))
            for read_level in level_readers
        )
        expected_tables = [
            read_level(spark, feed_dir).toArrow() for read_level in level_readers
        ]

        quotes.refresh_stored_levels(spark, feed_dir)
        for read_level, expected in zip(level_readers, expected_tables):
            assert "option_quotes.parquet" not in get_physical_plan(
                read_level(spark, feed_dir)
            )
            assert_same_rows(read_level(spark, feed_dir), expected)
    writes_per_day = Counter(
        path.name[-2:] for path in tmp_path.glob("prepared/*/closes/*/trade_date=*")
    )
    assert writes_per_day == {"16": 1, "17": 2, "18": 1, "19": 1}


def test_reads_of_backfilled_table_use_partition_pruning(spark, tmp_path):
    feed_dir = write_tables(
        tmp_path / "feed", option_quotes=[make_quote(), make_quote(ticker="BBB")]
    )
    history_backfill(spark, feed_dir, str(tmp_path))
    with settings(spark, {TABLES_SETTING: str(tmp_path)}):
        filtered_df = quotes.history(spark, feed_dir).filter("ticker = 'BBB'")
    assert re.search(
        r"PartitionFilters: \[[^]]*\(ticker#\d+ = BBB\)", get_physical_plan(filtered_df)
    )
    assert filtered_df.count() == 1


@pytest.mark.parametrize(
    "name", ["chain_transform", "spread_model", "iv_gap_fill_model"]
)
def test_unreferenced_intermediate_tables_are_cleaned_up(
    spark, awkward_dir, tmp_path, name
):
    temp_root = Path(urlparse(new_temp_path(spark, "probe")).path).parent
    existing_paths = set(temp_root.glob("*"))
    result_df = JOBS[name](spark, awkward_dir, str(tmp_path))
    referenced_dirs = {
        Path(urlparse(file).path).parent for file in result_df.inputFiles()
    }
    assert set(temp_root.glob("*")) - existing_paths <= referenced_dirs
