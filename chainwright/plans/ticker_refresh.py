"""Refresh a subset of tickers in a raw folder that already contains all tickers."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chainwright.operators.tickers import Tickers
from chainwright.plans.full_run import run_chain
from chainwright.plans.ingest import Feed
from chainwright.plans.transform import transform
from chainwright.schemas import ENRICHED_SCHEMA, INGEST_FLAG_SCHEMA
from chainwright.settings import CHAIN_TABLE
from chainwright.sources.chain_table import read_chain_table
from chainwright.sources.folders import list_child_names, create_marker
from chainwright.sources.landing import read_deliveries
from chainwright.sources.raw_folder import land_latest_deliveries
from chainwright.sources.tables import read_table
from chainwright.sources.workspace import new_temp_path
from chainwright.timeline import LANDING_DAY, VENDOR_DATE

log = logging.getLogger(__name__)

# Marker created in the raw folder once the initial files and their table have been written.
STARTED_MARKER = "_started"


def ticker_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Tickers | None = None,
    run_date: dt.date = VENDOR_DATE,
    start_date: dt.date = LANDING_DAY,
) -> DataFrame:
    """Refresh the raw files of the given tickers, keeping all other tickers in the table.

    The raw folder is seeded with the latest delivery of each file. The daily run then ingests the
    tickers (the watchlist by default) and rebuilds and validates the full table; its exit code is
    logged. Returns the table, each row with its ``origin``: ``ingested`` or ``kept``.
    """
    output_dir = output_dir or new_temp_path(spark, "ticker-refresh")
    raw_dir = f"{output_dir}/raw"
    if not list_child_names(spark, raw_dir, STARTED_MARKER):
        land_latest_deliveries(read_deliveries(spark, data_dir), raw_dir)
        transform(spark, raw_dir, output_dir, start_date, mark_ingested=True)
        create_marker(spark, f"{raw_dir}/{STARTED_MARKER}")

    tickers = read_table(spark, data_dir, "watchlist") if tickers is None else tickers
    feed = Feed.read(spark, data_dir)
    run = run_chain(
        spark, raw_dir, output_dir, run_date, feed, tickers=tickers, mark_ingested=True
    )
    log.info("%s, exit code %d", *run.select("status", "exit_code").first())

    origin = when(col("is_ingested"), "ingested").otherwise("kept")
    table = read_chain_table(spark, f"{output_dir}/{CHAIN_TABLE}", INGEST_FLAG_SCHEMA)
    return table.select(*ENRICHED_SCHEMA.names, origin.alias("origin"))
