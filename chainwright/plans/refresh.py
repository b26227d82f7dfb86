"""The current-chain table: each ticker's latest pull, refreshed by partition overwrite."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StringType, StructField, StructType

from chainwright.functions.times import parse_fetch_time
from chainwright.operators.enrich import enrich_history
from chainwright.schemas import ENRICHED_SCHEMA, RAW_PULL_KEY, RAW_SCHEMA
from chainwright.sources.chain_table import read_chain_table, replace_partitions
from chainwright.sources.landing import parse_delivered_quotes, read_deliveries
from chainwright.sources.tables import read_quotes
from chainwright.sources.workspace import materialize, new_temp_path

CURRENT_CHAIN_SCHEMA = StructType(
    [*ENRICHED_SCHEMA, StructField("origin", StringType())]
)


def partition_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the current-chain table, overwriting only the partitions that have new data.

    The table is seeded with each ticker's latest pull in the history, then updated with its latest
    delivered pull. Returns all rows, each with the ``origin`` of its partition.
    """
    path = f"{output_dir or new_temp_path(spark, 'refresh')}/current_chain"
    refresh_chain(read_quotes(spark, data_dir), "history", path)
    refresh_chain(
        parse_delivered_quotes(read_deliveries(spark, data_dir)), "landing", path
    )
    return read_chain_table(spark, path, CURRENT_CHAIN_SCHEMA)


def refresh_chain(raw: DataFrame, origin: str, path: str) -> None:
    """Write each ticker's latest pull, overwriting only the partitions it has rows for."""
    chain = enrich_history(filter_latest_pulls(raw)).withColumn("origin", lit(origin))
    replace_partitions(chain.select(*CURRENT_CHAIN_SCHEMA.names), path)


def filter_latest_pulls(raw: DataFrame) -> DataFrame:
    """Return all raw rows at each ticker's latest fetch time, regardless of timestamp format."""
    recency_rank = rank().over(Window.partitionBy("ticker").orderBy(desc("fetched_at")))
    latest = (
        raw.filter(col("ticker") != "")
        .select(*RAW_PULL_KEY)
        .distinct()
        .withColumn("fetched_at", parse_fetch_time(col("fetch_timestamp")))
        .withColumn("recency", recency_rank)
        .filter((col("recency") == 1) & col("fetched_at").isNotNull())
    )
    # Materialize the keys so Spark knows they are small and can avoid shuffling the quotes.
    return raw.join(materialize(latest), list(RAW_PULL_KEY), "left_semi").select(
        *RAW_SCHEMA.names
    )
