"""The latest-quote table: one row per contract, maintained by batch upserts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from chainwright.operators.enrich import with_metrics
from chainwright.operators.standardize import latest_per_group, filter_well_formed
from chainwright.sources.keyed_table import KeyedTable
from chainwright.sources.landing import parse_delivered_quotes, read_deliveries
from chainwright.sources.tables import read_quotes
from chainwright.sources.workspace import new_temp_path
from chainwright.timeline import MIDDAY_LOAD_AT

STORED_COLUMNS = (
    "contract_symbol",
    "ticker",
    "expiry",
    "fetched_at",
    "bid",
    "ask",
    "volume",
    "open_interest",
    "implied_volatility",
    "merge_result",
)


def latest_quote_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_batch_at: dt.datetime = MIDDAY_LOAD_AT,
) -> DataFrame:
    """Incrementally maintain a table of each contract's latest quote.

    Seeds it from the history, then upserts the deliveries before and after ``first_batch_at``. Only
    a strictly newer quote replaces a row, so redelivering old pulls has no effect.
    """
    table = latest_quote_table(spark, output_dir or new_temp_path(spark, "latest"))
    merge_quotes(table, read_quotes(spark, data_dir))
    deliveries = read_deliveries(spark, data_dir)
    in_first_batch = col("landed_at") < first_batch_at
    for batch in (
        deliveries.filter(in_first_batch),
        deliveries.filter(~in_first_batch),
    ):
        merge_quotes(table, parse_delivered_quotes(batch))
    return table.read()


def latest_quote_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return a handle to the latest-quote table at ``root``, which may not exist yet."""
    return KeyedTable(spark, root, ["contract_symbol"])


def merge_quotes(table: KeyedTable, raw: DataFrame) -> None:
    """Upsert each contract's latest raw quote, unless the stored quote is at least as recent.

    ``merge_result`` is relative to the table's initial load: ``kept``, ``updated`` or, for a
    contract missing from that load, ``inserted``.
    """
    latest = latest_per_group(filter_well_formed(raw), ["contract_symbol"])
    if table.exists():
        changes = _rows_to_upsert(latest, table.read())
    else:
        changes = latest.withColumn("merge_result", lit("kept"))
    table.upsert(with_metrics(changes).select(*STORED_COLUMNS))


def _rows_to_upsert(source: DataFrame, target: DataFrame) -> DataFrame:
    existing = target.select(
        "contract_symbol",
        col("fetched_at").alias("stored_at"),
        (col("merge_result") != "inserted").alias("was_there_at_start"),
    )
    merge_result = when(col("was_there_at_start"), "updated").otherwise("inserted")
    return (
        source.join(existing, "contract_symbol", "left")
        .filter(col("stored_at").isNull() | (col("fetched_at") > col("stored_at")))
        .withColumn("merge_result", merge_result)
    )
