"""Test that a rerun builds the table for both dates from a single scan of the raw files."""

import datetime as dt
from unittest import mock

from chainwright.plans import transform
from chainwright.sources import landing
from tests.awkward_feed import write_tables
from tests.helpers import (
    csv_text,
    make_landing_file,
    get_physical_plan,
    make_quote,
    spying_on,
)

DATES = dt.date(2025, 6, 18), dt.date(2025, 7, 8)


def test_rerun_parses_files_once_and_builds_both_tables(spark, tmp_path):
    feed_dir = write_tables(
        tmp_path / "feed",
        landing_files=[make_landing_file(1, csv_text([make_quote()]))],
    )
    with (
        mock.patch.object(
            landing, "scan_folder", wraps=landing.scan_folder
        ) as scan_spy,
        spying_on("chainwright.plans.transform.rebuild_table") as rebuild_plans,
    ):
        summary_df = transform.chain_rerun(spark, feed_dir, str(tmp_path), *DATES)
    assert scan_spy.call_count == 1
    assert len(rebuild_plans) == 2
    assert not any("Join" in plan or "split(" in plan for plan in rebuild_plans)
    assert "options_chain" not in get_physical_plan(summary_df)

    (replaced_dir,) = (tmp_path / "_replaced").iterdir()
    tables = (
        spark.read.parquet(str(path))
        for path in (replaced_dir, tmp_path / "options_chain")
    )
    assert [row.dte for table in tables for row in table.collect()] == [30, 10]


def test_rerun_preserves_duplicates_and_null_keys_and_records_rejects(spark, tmp_path):
    # Deliberately malformed: a truncated line, a file with null content and a header-only file.
    text = (
        csv_text([make_quote(), make_quote(), make_quote(ticker=None)]) + "cut,short\n"
    )
    files = [
        make_landing_file(1, text),
        make_landing_file(2, None),
        make_landing_file(3, csv_text([])),
    ]
    feed_dir = write_tables(tmp_path / "feed", landing_files=files)
    summary_df = transform.chain_rerun(spark, feed_dir, str(tmp_path), *DATES)
    assert {
        row.ticker: (row.row_count, row.dte, row.iv_count)
        for row in summary_df.collect()
    } == {
        "AAA": (2, 10, 2),
        None: (1, 10, 1),
    }
    rejects = (
        spark.read.parquet(f"{tmp_path}/rejected_lines").orderBy("file_id").collect()
    )
    header = text.partition("\n")[0]
    assert [(row.file_id, row.rejection, row.header, row.line) for row in rejects] == [
        (1, "field_count", header, "cut,short"),
        (2, "empty_file", None, None),
        (3, "header_only", header, None),
    ]
    assert all(row.file_path.endswith(row.file_name) for row in rejects)
