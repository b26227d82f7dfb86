"""Command-line interface for running the daily pipeline and the built-in jobs."""

import argparse
import datetime as dt
import inspect
import logging
import os
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chainwright import settings
from chainwright.catalog import JOBS, get_job_description
from chainwright.plans.full_run import run_chain
from chainwright.plans.ingest import Feed
from chainwright.quality.checks import standard_checks
from chainwright.session import session_builder
from chainwright.sources.quotes import refresh_stored_levels

log = logging.getLogger(__name__)

# CLI options forwarded to jobs that accept a parameter of the same name.
JOB_OPTIONS = ("output_dir", "run_date", "tickers", "ticker", "expiration", "every")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if usage_error := _get_usage_error(args):
        parser.error(usage_error)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.action(args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1


def _cmd_run(args: argparse.Namespace) -> int:
    start_time = time.monotonic()
    spark = _get_or_create_session()
    use_all_tickers = args.all_tickers or args.skip_ingest
    result = run_chain(
        spark,
        args.raw_dir,
        args.output_dir,
        args.run_date or dt.datetime.now(dt.UTC).date(),
        None if args.skip_ingest else Feed.read(spark, args.data_dir),
        tickers=args.tickers or (None if use_all_tickers else settings.DEFAULT_TICKERS),
        skip_ingest=args.skip_ingest,
        rate=args.rate,
        max_volatility=args.max_volatility,
        checks=standard_checks(args.iv_null_tolerance, args.volume_oi_multiple),
    ).first()
    failure_details = f" ({result.failed_checks})" if result.failed_checks else ""
    log.info(
        "%s%s after %.1f s",
        result.status,
        failure_details,
        time.monotonic() - start_time,
    )
    return result.exit_code


def _cmd_job(args: argparse.Namespace) -> int:
    result = JOBS[args.name](
        _get_session_with_tables(args), args.data_dir, **_get_job_options(args)
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)
    return 0


def _cmd_prepare(args: argparse.Namespace) -> int:
    refresh_stored_levels(_get_session_with_tables(args), args.data_dir)
    return 0


def _cmd_list(args: argparse.Namespace) -> int:
    width = max(map(len, JOBS))
    for name in JOBS:
        print(f"{name:{width}}  {get_job_description(name)}")
    return 0


def _get_or_create_session() -> SparkSession:
    """Return the active session, or create one from ``spark-submit`` settings or in local mode."""
    if spark := SparkSession.getActiveSession():
        return spark
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return session_builder(None if is_spark_submit else "*").getOrCreate()


def _get_session_with_tables(args: argparse.Namespace) -> SparkSession:
    spark = _get_or_create_session()
    if args.tables_dir:
        spark.conf.set(settings.TABLES_SETTING, args.tables_dir)
    return spark


def _get_job_options(args: argparse.Namespace) -> dict:
    return {
        name: value
        for name in JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }


def _get_usage_error(args: argparse.Namespace) -> str | None:
    """Return an error message if the combination of arguments is invalid, otherwise None."""
    if args.command == "run" and not (args.data_dir or args.skip_ingest):
        return "run needs --data-dir to ingest from, or --skip-ingest"
    if args.command == "job":
        job_params = inspect.signature(JOBS[args.name]).parameters
        for name in _get_job_options(args):
            if name not in job_params:
                return f"{args.name} takes no --{name.replace('_', '-')}"
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chainwright", description="Option chains on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    _add_run_arguments(
        add_command(
            "run", _cmd_run, "ingest, transform and check; exits with 1 on errors"
        )
    )
    _add_job_arguments(add_command("job", _cmd_job, "run one ready-made job"))
    prepare_parser = add_command(
        "prepare", _cmd_prepare, "store what the analyses start from, to speed them up"
    )
    prepare_parser.add_argument(
        "--data-dir", required=True, help="folder with the feed's tables"
    )
    prepare_parser.add_argument(
        "--tables-dir", help="folder to store them in; default: DATA_DIR/prepared"
    )
    add_command("list", _cmd_list, "name the ready-made jobs")
    return parser


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data-dir", help="folder with the feed's tables")
    parser.add_argument(
        "--skip-ingest", action="store_true", help="use the raw files as they are"
    )
    ticker_group = parser.add_mutually_exclusive_group()
    default_tickers = " ".join(settings.DEFAULT_TICKERS)
    ticker_group.add_argument(
        "--tickers", nargs="+", help=f"tickers to ingest; default: {default_tickers}"
    )
    ticker_group.add_argument(
        "--all-tickers", action="store_true", help="take the whole feed"
    )
    parser.add_argument(
        "--run-date", type=dt.date.fromisoformat, help="default: today, in UTC"
    )
    for flag, default, help_text in (
        ("--raw-dir", settings.DEFAULT_RAW_DIR, "folder of the raw CSV files"),
        (
            "--output-dir",
            settings.DEFAULT_OUTPUT_DIR,
            "folder that gets the enriched table",
        ),
        ("--rate", settings.RISK_FREE_RATE, "continuous risk-free rate"),
        ("--max-volatility", settings.MAX_VOLATILITY, "highest credible volatility"),
        (
            "--iv-null-tolerance",
            settings.IV_NULL_TOLERANCE,
            "accepted share of unsolved quotes",
        ),
        (
            "--volume-oi-multiple",
            settings.VOLUME_OI_MULTIPLE,
            "usual volume per open contract",
        ),
    ):
        parser.add_argument(
            flag, type=type(default), default=default, help=f"{help_text} ({default})"
        )


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see the command list"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with the feed's tables"
    )
    parser.add_argument(
        "--tables-dir", help="folder with the tables of prepare or history_backfill"
    )
    parser.add_argument(
        "--save", help="new Parquet table for the whole result; default: show a page"
    )
    parser.add_argument(
        "--output-dir", help="folder in which the job keeps its tables and progress"
    )
    parser.add_argument(
        "--run-date", type=dt.date.fromisoformat, help="day to count expiry from"
    )
    parser.add_argument("--tickers", nargs="+", help="tickers to restrict the job to")
    parser.add_argument("--ticker", help="ticker of the partition to fetch")
    parser.add_argument("--expiration", help="expiration of the partition to fetch")
    parser.add_argument(
        "--every", help="keep a stream running at this interval, like '1 minute'"
    )
