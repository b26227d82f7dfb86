"""Tests for the physical plan properties that keep the jobs efficient at scale."""

import re
from contextlib import nullcontext
from unittest import mock

import pytest
from pyspark.sql.functions import col

from chainwright.catalog import JOBS
from chainwright.plans import derived_tables
from chainwright.plans.backfill import history_backfill, partition_slice
from chainwright.quality.checks import STANDARD_CHECKS
from chainwright.sources.quotes import history, standard_quotes
from chainwright.sources.workspace import materialize, replace_table
from tests.awkward_feed import write_tables
from tests.helpers import assert_same_rows, get_physical_plan, make_quote

# Only the volatility solver calls this function, and it does so exactly once.
SOLVER_PLAN_MARKER = "EXPM1"
MAX_JIT_METHOD_BYTES = 8_000


def test_enrichment_has_no_shuffle_and_runs_solver_once_per_row(spark, sample_dir):
    high_iv_df = history(spark, sample_dir).filter(col("implied_volatility") > 0.5)
    plan = get_physical_plan(high_iv_df)
    assert plan.count(SOLVER_PLAN_MARKER) == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_enrichment_is_one_codegen_stage_within_jit_method_limit(spark, sample_dir):
    code = get_physical_plan(history(spark, sample_dir), "codegen")
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", code)
    assert int(max_method_size) < MAX_JIT_METHOD_BYTES


def test_all_checks_share_one_scan(spark, sample_dir):
    plan = get_physical_plan(
        STANDARD_CHECKS.results(STANDARD_CHECKS.count(history(spark, sample_dir)))
    )
    assert plan.count("FileScan") == 1


def test_deduplication_uses_partial_aggregation_before_the_shuffle(spark, sample_dir):
    pre_shuffle_plan = get_physical_plan(standard_quotes(spark, sample_dir)).split(
        "Exchange"
    )[1]
    assert "partial_max" in pre_shuffle_plan
    assert SOLVER_PLAN_MARKER not in pre_shuffle_plan


@pytest.mark.parametrize(
    "name", ["liquidity_grid", "iv_null_diagnosis", "max_pain_strike"]
)
def test_jobs_skip_solver_when_volatility_is_unused(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert SOLVER_PLAN_MARKER not in plan and "Python" not in plan


def test_unused_columns_are_pruned(spark, sample_dir):
    plan = get_physical_plan(JOBS["spread_quantiles_approx"](spark, sample_dir))
    assert "ReadSchema: struct<ticker:string,bid:double,ask:double>" in plan


def test_partition_slice_reads_only_the_requested_partition(spark, tmp_path):
    rows = [make_quote(), make_quote(ticker="BBB"), make_quote(expiration="2025-7-18")]
    feed_dir = write_tables(tmp_path / "feed", option_quotes=rows)
    history_df = history_backfill(spark, feed_dir, str(tmp_path))
    table_dir = tmp_path / "options_history"
    for file in table_dir.rglob("*.parquet"):
        if file.parent != table_dir / "ticker=AAA" / "expiration=2025-07-18":
            file.write_text("spoilt for the test, so that opening it would fail")

    def read_slice(ticker):
        return partition_slice(spark, feed_dir, str(tmp_path), ticker, "2025-07-18")

    assert [row.expiration for row in read_slice("AAA").collect()] == ["2025-07-18"]
    assert_same_rows(
        read_slice("AAA"),
        history_df.filter("ticker = 'AAA' AND expiration = '2025-07-18'"),
    )
    assert read_slice("aaa").isEmpty()


def test_change_history_scans_only_keys_and_prices_and_repartitions_once(
    spark, tmp_path
):
    def stage_without_cleanup(df):
        return nullcontext(materialize(df))

    bids_by_day = {16: (1.0, 2.0, 2.0, 3.0), 17: (3.0, 3.0), 18: (3.0, 1.0, 2.0)}
    rows = [
        make_quote(bid=bid, fetch_timestamp=f"2025-06-{day}T{hour}:00:00Z")
        for day, bids in bids_by_day.items()
        for hour, bid in enumerate(bids, start=14)
    ]
    feed_dir = write_tables(tmp_path, option_quotes=rows)
    with mock.patch.object(
        derived_tables, "replace_table", wraps=replace_table
    ) as replace_table_spy:
        with mock.patch.object(
            derived_tables, "staged", stage_without_cleanup, create=True
        ):
            history_df = derived_tables.quote_change_history(spark, feed_dir)
    actual = sorted(
        (row.version_no, row.bid, row.quote_count) for row in history_df.collect()
    )
    assert actual == [(1, 1.0, 1), (2, 2.0, 2), (3, 3.0, 4), (4, 1.0, 1), (5, 2.0, 1)]

    versions_df = replace_table_spy.call_args.args[0]
    versions_df.collect()
    final_plan = get_physical_plan(versions_df).partition("== Initial Plan ==")[0]
    (scanned_columns,) = re.findall(r"FileScan parquet \[([^]]*)\]", final_plan)
    assert re.sub(r"#\d+", "", scanned_columns) == "contract_symbol,fetched_at,bid,ask"
    assert len(re.findall(r"- Exchange .*REPARTITION_BY_COL", final_plan)) == 1
