"""Quarantine individual rows with hard errors and pass the valid rows downstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, datediff, when

from chainwright.functions.metrics import is_crossed
from chainwright.operators.enrich import enrich_history
from chainwright.sources.chain_table import (
    cluster_by_partition,
    validate_row_count,
    partitioned_writer,
    read_chain_table,
)
from chainwright.sources.folders import replacing
from chainwright.sources.tables import read_quotes
from chainwright.sources.workspace import (
    new_temp_path,
    read_with_schema_of,
    write_and_read,
)

DISPLAY_COLUMNS = (
    "contract_symbol",
    "ticker",
    "expiration",
    "option_type",
    "strike",
    "bid",
    "ask",
    "fetch_timestamp",
    "raw_dte",
    "reasons",
)


def quality_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the history into a clean table and a quarantine table of crossed or expired quotes.

    Unlike the pull-level quality gate, this excludes only the invalid rows. Returns the quarantined
    rows with their rejection reasons.
    """
    path = f"{output_dir or new_temp_path(spark, 'quarantine')}/screened_history"
    return quarantine(read_quotes(spark, data_dir), path).select(*DISPLAY_COLUMNS)


def quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with enriched ``clean`` and ``quarantine`` tables; return the latter.

    The stored ``dte`` is floored at 0, so ``raw_dte`` is used to detect expired contracts. Neither
    rule depends on implied volatility, so it is solved once per row, for the destination table.
    """
    reasons = concat_ws(
        ", ",
        when(is_crossed(), "bid_ask_inversion"),
        when(col("raw_dte") < 0, "negative_dte"),
    )
    checked = (
        enrich_history(raw)
        .withColumn("raw_dte", datediff("expiry", "trade_date"))
        .withColumn("reasons", reasons)
    )
    is_valid = col("reasons") == ""
    valid_quotes = checked.filter(is_valid).drop("raw_dte", "reasons")
    spark = raw.sparkSession
    invalid_quotes = checked.filter(~is_valid).hint("rebalance")
    with replacing(spark, path) as staging_dir:
        partitioned_writer(cluster_by_partition(valid_quotes)).parquet(
            f"{staging_dir}/clean"
        )
        clean = read_chain_table(spark, f"{staging_dir}/clean")
        quarantined = write_and_read(invalid_quotes, f"{staging_dir}/quarantine")
        validate_row_count(raw.count(), clean.count() + quarantined.count(), path)
    return read_with_schema_of(invalid_quotes, f"{path}/quarantine")
