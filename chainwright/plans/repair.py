"""Repair incorrect spot prices, which corrupt the moneyness and volatility of an entire pull."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from chainwright.operators.enrich import with_metrics, with_times
from chainwright.quality.feed import audit_spot_prices, has_fresh_tick
from chainwright.schemas import HISTORY_SCHEMA, PULL_KEY
from chainwright.sources.tables import read_quotes, read_table
from chainwright.sources.workspace import materialize, new_temp_path, replace_table


def spot_price_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-enrich pulls with a missing or incorrect spot price, using the stock's last trade price.

    The repaired quotes are written to a separate table. Returns one row per pull and replaced
    price, with the number of solved implied volatilities before and after the repair.
    """
    output_dir = output_dir or new_temp_path(spark, "repair")
    repaired = repair_spots(
        read_quotes(spark, data_dir), read_table(spark, data_dir, "spot_ticks")
    )
    stored = replace_table(repaired, f"{output_dir}/repaired_quotes", "trade_date")
    return stored.groupBy(*PULL_KEY, "original_spot", "spot_price").agg(
        count("*").alias("row_count"),
        count("original_iv").alias("solved_before"),
        count("implied_volatility").alias("solved_after"),
    )


def repair_spots(raw: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return quotes whose spot price disagrees with a fresh tick, re-enriched at the tick price.

    Each keeps its ``original_spot`` and ``original_iv``. Quotes without a fresh tick are skipped.
    """
    quotes = with_times(raw)
    join_key = struct(*PULL_KEY, "spot_price")
    corrections = materialize(
        audit_spot_prices(quotes, ticks)
        .filter((col("finding") != "ok") & has_fresh_tick())
        .select(join_key.alias("wrong_spot"), "tick_price")
    )
    affected = with_metrics(quotes.join(corrections, join_key == col("wrong_spot")))
    renames = {"spot_price": "original_spot", "implied_volatility": "original_iv"}
    corrected = affected.withColumnsRenamed(renames).withColumnRenamed(
        "tick_price", "spot_price"
    )
    return with_metrics(corrected).select(*HISTORY_SCHEMA.names, *renames.values())
