"""Ingest nested vendor responses into raw CSV files per ticker."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    struct,
    upper,
)

from chainwright.functions.times import format_fetch_time, parse_expiry, utc_date
from chainwright.operators.asof import asof_join
from chainwright.operators.enrich import clean
from chainwright.operators.tickers import Tickers, filter_tickers
from chainwright.schemas import RAW_SCHEMA
from chainwright.sources.feed import priced_ticks
from chainwright.sources.raw_folder import land_quotes, read_landed_quotes
from chainwright.sources.tables import read_table
from chainwright.sources.workspace import materialize, new_temp_path
from chainwright.timeline import VENDOR_DATE

log = logging.getLogger(__name__)

# Maximum tickers to log individually, most failed pulls first. The rest are only counted.
MAX_LOGGED_TICKERS = 100

# Maps raw column names to the vendor's field names in a contract entry.
VENDOR_FIELD_MAP = {
    "contract_symbol": "contractsymbol",
    "strike": "strike",
    "bid": "bid",
    "ask": "ask",
    "last_price": "lastprice",
    "volume": "volume",
    "open_interest": "openinterest",
    "yf_implied_volatility": "impliedvolatility",
}


@dataclass(frozen=True)
class Feed:
    """Source tables produced by a refresh: vendor responses, the fetch log and stock ticks."""

    responses: DataFrame
    fetch_log: DataFrame
    ticks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feed":
        """Read the feed tables from ``data_dir``."""
        tables = ("vendor_chains", "fetch_log", "spot_ticks")
        return cls(*(read_table(spark, data_dir, table) for table in tables))


def chain_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = VENDOR_DATE,
) -> DataFrame:
    """Write contracts from all successful pulls to separate raw CSV files per ticker.

    The raw files preserve the vendor's data, so a transform can be rerun without refetching. Each
    quote's spot price is the last stock trade before its pull. Returns the contents of the raw
    files.
    """
    output_dir = output_dir or new_temp_path(spark, "ingest")
    ingest(Feed.read(spark, data_dir), f"{output_dir}/raw", run_date)
    return read_landed_quotes(spark, f"{output_dir}/raw")


def ingest(
    feed: Feed, raw_dir: str, run_date: dt.date, tickers: Tickers | None = None
) -> bool:
    """Write raw quotes for successful pulls with a response, and return whether there were any.

    Failed pulls are skipped without blocking others; failures on ``run_date`` are logged by ticker.
    If ``tickers`` is given, also returns False when their responses contain no contracts.
    """
    fetch_log_df = filter_tickers(feed.fetch_log, tickers).withColumn(
        "ticker", upper("ticker")
    )
    failures_df = failed_tickers(fetch_log_df, run_date)
    top_failures = failures_df.orderBy(desc("failed_pulls"), "ticker").take(
        MAX_LOGGED_TICKERS
    )
    for failure in top_failures:
        log.warning(
            "ingest failed for %s in %d pull(s)", failure.ticker, failure.failed_pulls
        )
    if len(top_failures) == MAX_LOGGED_TICKERS:
        log.warning(
            "%d tickers failed in all; ingest_run_outcomes names them",
            failures_df.count(),
        )

    response_fetch_ids_df = feed.responses.select("fetch_id").distinct()
    pulls_df = materialize(
        successful_pulls(fetch_log_df).join(
            response_fetch_ids_df, "fetch_id", "left_semi"
        )
    )
    if pulls_df.isEmpty():
        return False
    priced_pulls_df = asof_join(
        pulls_df, priced_ticks(feed.ticks), "ticker", "started_at", "tick_time"
    )
    quotes_df = parse_raw_quotes(feed.responses, priced_pulls_df)
    if tickers is not None and quotes_df.isEmpty():
        return False
    land_quotes(quotes_df, raw_dir)
    return True


def failed_tickers(fetch_log_df: DataFrame, run_date: dt.date) -> DataFrame:
    """Count failed pulls per ticker on ``run_date``."""
    failed_df = fetch_log_df.filter(
        ~col("succeeded") & (utc_date(col("started_at")) == lit(run_date))
    )
    return failed_df.groupBy("ticker").agg(
        count_distinct("fetch_id").alias("failed_pulls")
    )


def successful_pulls(fetch_log_df: DataFrame) -> DataFrame:
    """Return distinct successful pulls with their upper-cased ticker and start time."""
    pulls_df = fetch_log_df.filter("succeeded")
    return pulls_df.select(
        "fetch_id", upper("ticker").alias("ticker"), "started_at"
    ).distinct()


def explode_contracts(responses_df: DataFrame, pulls_df: DataFrame) -> DataFrame:
    """Explode the pulls' responses into one row per contract ``entry`` with its ``option_type``."""
    sides = array(_side("call", "calls"), _side("put", "puts"))
    return (
        responses_df.dropDuplicates(["response_id"])
        .join(pulls_df, "fetch_id")
        .select(*pulls_df.columns, "expiration", inline(sides))
        .withColumn("entry", explode("entries"))
        .filter(col("entry").isNotNull())
        .drop("entries")
    )


def parse_raw_quotes(responses_df: DataFrame, priced_pulls_df: DataFrame) -> DataFrame:
    """Flatten responses into the raw schema, dropping contracts already expired at fetch time."""
    pulls_df = priced_pulls_df.select(
        "fetch_id",
        "ticker",
        col("price").alias("spot_price"),
        format_fetch_time(col("started_at")).alias("fetch_timestamp"),
        utc_date(col("started_at")).alias("trade_date"),
    )
    is_expired = parse_expiry(col("expiration")) < col("trade_date")
    quote_cols = {
        name: col("entry")[vendor_name].cast(RAW_SCHEMA[name].dataType)
        for name, vendor_name in VENDOR_FIELD_MAP.items()
    }
    entries_df = explode_contracts(responses_df, pulls_df).filter(
        ~is_expired.eqNullSafe(True)
    )
    return clean(entries_df.withColumns(quote_cols).select(*RAW_SCHEMA.names))


def _side(option_type: str, entries_col: str) -> Column:
    return struct(
        lit(option_type).alias("option_type"), col(entries_col).alias("entries")
    )
