"""Test the output files, messages and exit codes of each CLI command."""

import logging

import pytest

from chainwright.catalog import JOBS
from chainwright.cli import main
from chainwright.sources.chain_table import read_chain_table
from tests.helpers import (
    assert_same_rows,
    csv_text,
    read_data_files,
    make_quote,
    stated,
)


@pytest.fixture
def run(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "chainwright")
    dir_args = ["--raw-dir", f"{tmp_path}/raw", "--output-dir", f"{tmp_path}/out"]
    return lambda *args: main(["run", *dir_args, "--run-date", "2025-06-30", *args])


@pytest.fixture
def raw_files(tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "AAA_options_raw.csv").write_text(
        csv_text([make_quote(), make_quote(bid=0.0)])
    )
    (tmp_path / "raw" / "BBB_options_raw.csv").write_text(
        csv_text([make_quote(ticker="BBB", bid=3.3)])
    )


def read_stored_tickers(spark, tmp_path):
    chain_df = read_chain_table(spark, f"{tmp_path}/out/options_chain")
    return {row.ticker for row in chain_df.collect()}


def test_failed_error_check_exits_with_one_but_writes_table(
    spark, tmp_path, run, raw_files, caplog
):
    assert run("--skip-ingest") == 1
    assert read_stored_tickers(spark, tmp_path) == {"AAA", "BBB"}
    assert "[ERROR] bid_ask_inversion: 1/3 rows flagged (33.3%)" in caplog.text
    assert any('"bid":3.3,"ask":3.2' in message for message in caplog.messages)
    assert "DEGRADED (bid_ask_inversion)" in caplog.text


def test_warning_without_errors_exits_with_zero(
    spark, tmp_path, run, raw_files, caplog
):
    (tmp_path / "raw" / "BBB_options_raw.csv").write_text(
        csv_text([make_quote(ticker="BBB")])
    )
    assert run("--skip-ingest", "--tickers", "aaa") == 0
    assert read_stored_tickers(spark, tmp_path) == {"AAA", "BBB"}
    assert "0 error(s), 1 warning(s)" in caplog.text


def test_unknown_ticker_exits_with_one_and_leaves_data_unchanged(
    tmp_path, run, raw_files, awkward_dir, caplog
):
    run("--skip-ingest")
    files_before = read_data_files(tmp_path)
    assert run("--skip-ingest", "--tickers", "TYPO") == 1
    assert run("--data-dir", awkward_dir, "--tickers", "TYPO") == 1
    assert "no requested ticker" in caplog.text and "INGEST_FAILED" in caplog.text
    assert read_data_files(tmp_path) == files_before


def test_ingest_continues_after_failed_fetches_and_preserves_other_tickers(
    spark, tmp_path, run, raw_files, awkward_dir, caplog
):
    run("--data-dir", awkward_dir, "--tickers", "zqvx", "none")
    assert read_stored_tickers(spark, tmp_path) == {"AAA", "BBB", "ZQVX"}
    assert "ingest failed for ZQVX" in caplog.text


def test_writes_no_output_when_no_ticker_returns_data(
    tmp_path, run, awkward_dir, caplog
):
    assert run("--data-dir", awkward_dir) == 1
    assert "INGEST_FAILED" in caplog.text
    assert not (tmp_path / "out").exists()


def test_missing_raw_dir_is_fatal(tmp_path, run, caplog):
    assert run("--skip-ingest") == 1
    assert "no raw files" in caplog.text
    assert not (tmp_path / "out").exists()


def test_job_command_saves_full_result(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "job",
                "put_fraction",
                "--data-dir",
                awkward_dir,
                "--save",
                f"{tmp_path}/a",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/a"), stated(awkward_dir, "put_fraction")
    )


def test_list_command_prints_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments",
    [["run"], ["job", "put_fraction", "--data-dir", "feed", "--every", "1 minute"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
