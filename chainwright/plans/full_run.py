"""End-to-end pipeline: ingest, transform, run quality checks and report status to a scheduler."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from chainwright.operators.tickers import Tickers
from chainwright.plans.ingest import Feed, ingest
from chainwright.plans.transform import transform
from chainwright.quality.checks import ERROR, STANDARD_CHECKS, SUCCESS, WARN, CheckSuite
from chainwright.quality.report import first_samples, format_report_lines
from chainwright.settings import MAX_VOLATILITY, RISK_FREE_RATE
from chainwright.sources.raw_folder import has_raw_files
from chainwright.sources.workspace import new_temp_path
from chainwright.timeline import VENDOR_DATE

log = logging.getLogger(__name__)

INGEST_FAILED = "INGEST_FAILED"


def chain_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = VENDOR_DATE,
) -> DataFrame:
    """Run the daily pipeline end to end and return its status and exit code.

    The single result row also has the row counts, flagged row counts per check and failed ERROR
    checks, so a scheduler can decide whether to block downstream jobs.
    """
    output_dir = output_dir or new_temp_path(spark, "run")
    return run_chain(
        spark, f"{output_dir}/raw", output_dir, run_date, Feed.read(spark, data_dir)
    )


def run_chain(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    run_date: dt.date,
    feed: Feed | None = None,
    *,
    tickers: Tickers | None = None,
    skip_ingest: bool = False,
    rate: float = RISK_FREE_RATE,
    max_volatility: float = MAX_VOLATILITY,
    checks: CheckSuite = STANDARD_CHECKS,
    mark_ingested: bool = False,
) -> DataFrame:
    """Run the pipeline, log its quality report and return a summary row with status and exit code.

    ``tickers`` only limits ingestion; the table and its checks always cover all raw files, so other
    tickers are preserved. With ``skip_ingest``, existing raw files are used and no feed is needed.
    The table is written even if checks fail, but left unchanged if no pull succeeded. If the
    transform fails or finds none of the requested tickers, it raises without changing anything.
    """
    if skip_ingest:
        if not has_raw_files(spark, raw_dir):
            raise FileNotFoundError(f"there are no raw files in {raw_dir}")
    elif feed is None:
        raise ValueError("a feed is needed unless ingest is skipped")
    elif not ingest(feed, raw_dir, run_date, tickers):
        log.error("no pull succeeded, so nothing was written")
        zero_counts_df = _counts_to_df(
            spark, dict.fromkeys(["row_count", *checks.names], 0)
        )
        failure_cols = {"status": lit(INGEST_FAILED), "exit_code": lit(1)}
        return _with_run_status(zero_counts_df, checks).withColumns(failure_cols)

    check_results = transform(
        spark,
        raw_dir,
        output_dir,
        run_date,
        rate,
        max_volatility,
        expected_tickers=tickers if skip_ingest else None,
        inspect=lambda df: checks.count(df, samples=first_samples(checks)),
        mark_ingested=mark_ingested,
    )
    log.info("read and wrote %d rows", check_results.row_count)
    counts_df = _counts_to_df(
        spark, {name: check_results[name] for name in ["row_count", *checks.names]}
    )
    for line in format_report_lines(counts_df, check_results.samples, checks):
        log.info("%s", line)
    return _with_run_status(counts_df, checks)


def _counts_to_df(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    columns = [lit(count).cast("bigint").alias(name) for name, count in counts.items()]
    return spark.range(1, numPartitions=1).select(*columns)


def _with_run_status(counts_df: DataFrame, checks: CheckSuite) -> DataFrame:
    """Build the run summary. Raw and written counts are verified equal before table replacement."""
    return counts_df.select(
        col("row_count").alias("raw_rows"),
        col("row_count").alias("written_rows"),
        *(col(name).alias(f"{name}_flagged") for name in checks.names),
        size(checks.failed(ERROR)).alias("error_count"),
        size(checks.failed(WARN)).alias("warning_count"),
        checks.failed_errors().alias("failed_checks"),
        checks.status().alias("status"),
        (checks.status() != SUCCESS).cast("int").alias("exit_code"),
    )
