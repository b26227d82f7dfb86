"""Transform raw CSV files into the enriched table."""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from chainwright.functions.numbers import total
from chainwright.operators.enrich import enrich_as_of
from chainwright.operators.tickers import Tickers, filter_tickers
from chainwright.schemas import PARTITION_COLUMNS, RAW_SCHEMA
from chainwright.settings import CHAIN_TABLE, MAX_VOLATILITY, RISK_FREE_RATE
from chainwright.sources.chain_table import read_chain_table, rebuild_table
from chainwright.sources.landing import (
    landing_quotes,
    read_deliveries,
    unpack_deliveries,
)
from chainwright.sources.raw_folder import raw_folder_quotes
from chainwright.sources.workspace import materialize, new_temp_path
from chainwright.timeline import LANDING_DAY, RERUN_DATE


class UnknownTickers(LookupError):
    """Raised when none of the requested tickers has a raw quote."""


def landing_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each delivered CSV file using its own header, and quarantine malformed lines.

    Returns every accepted line as a raw quote with its ``file_id``, so a bad value can be traced
    back to its source file.
    """
    output_dir = output_dir or new_temp_path(spark, "scan")
    landing_dir = unpack_deliveries(
        read_deliveries(spark, data_dir), f"{output_dir}/landing"
    )
    with landing_quotes(spark, landing_dir, f"{output_dir}/rejected_lines") as quotes:
        return materialize(quotes)


def chain_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = LANDING_DAY,
) -> DataFrame:
    """Rebuild the enriched table from the delivered CSV files, as of ``run_date``.

    Every parseable line becomes a row with its seven metrics, even if its values are invalid:
    validation is left to the quality checks. Returns the table, read back from storage.
    """
    output_dir = output_dir or new_temp_path(spark, "transform")
    landing_dir = unpack_deliveries(
        read_deliveries(spark, data_dir), f"{output_dir}/landing"
    )
    transform(spark, landing_dir, output_dir, run_date)
    return read_chain_table(spark, f"{output_dir}/{CHAIN_TABLE}")


def chain_rerun(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: dt.date = LANDING_DAY,
    second_date: dt.date = RERUN_DATE,
) -> DataFrame:
    """Rebuild the enriched table as of a later date by reprocessing the same raw files.

    Returns one row per partition of the final table. Contracts that expired between the two dates
    are retained, with zero days to expiration and null implied volatility.
    """
    output_dir = output_dir or new_temp_path(spark, "rerun")
    landing_dir = unpack_deliveries(
        read_deliveries(spark, data_dir), f"{output_dir}/landing"
    )
    summary = None

    def summarize_and_count(table: DataFrame) -> DataFrame:
        nonlocal summary
        summary = materialize(summarize_partitions(table))
        return summary.agg(total("row_count").alias("row_count"))

    transform(
        spark,
        landing_dir,
        output_dir,
        second_date,
        earlier_dates=[first_date],
        inspect=summarize_and_count,
    )
    return summary


def transform(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    run_date: dt.date,
    rate: float = RISK_FREE_RATE,
    max_volatility: float = MAX_VOLATILITY,
    *,
    earlier_dates: Sequence[dt.date] = (),
    expected_tickers: Tickers | None = None,
    inspect: Callable[[DataFrame], DataFrame] | None = None,
    mark_ingested: bool = False,
) -> Row:
    """Enrich all quotes in the raw folder and overwrite ``options_chain`` in ``output_dir``.

    Raw files are not modified, and no data from a previous or interrupted run remains in the table.
    Unparseable input is recorded in ``rejected_lines`` next to it. If none of ``expected_tickers``
    has a quote, the table is left unchanged. ``mark_ingested`` adds an ``is_ingested`` column.
    Returns the result of ``inspect`` on the new table, by default its ``row_count``.

    The table is first built, counted and swapped in as of each date in ``earlier_dates``. All
    builds share a single read of the delivered files.
    """
    enrich = partial(enrich_as_of, rate=rate, max_volatility=max_volatility)
    path = f"{output_dir}/{CHAIN_TABLE}"
    rejects_path = f"{output_dir}/rejected_lines"
    with raw_folder_quotes(
        spark, raw_dir, rejects_path, keep_parsed=bool(earlier_dates)
    ) as raw:
        if (
            expected_tickers is not None
            and filter_tickers(raw, expected_tickers).isEmpty()
        ):
            raise UnknownTickers(f"no requested ticker has quotes in {raw_dir}")
        quotes = raw if mark_ingested else raw.select(*RAW_SCHEMA.names)
        for date in earlier_dates:
            rebuild_table(quotes, partial(enrich, run_date=date), path)
        return rebuild_table(quotes, partial(enrich, run_date=run_date), path, inspect)


def summarize_partitions(table: DataFrame) -> DataFrame:
    """Summarize row count, days to expiration and implied volatility per ticker and expiration."""
    return table.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        F.max("dte").alias("dte"),
        count("implied_volatility").alias("iv_count"),
        avg("implied_volatility").alias("avg_iv"),
    )
