"""Validate raw quotes and deduplicate to one per standard contract and pull, day or full history.

Deduplication runs before enrichment, so shuffles carry only the quoted values and only retained
rows reach the volatility solver. Partial aggregation also deduplicates each input split before the
shuffle, so a heavily duplicated quote does not cause skew.

In the output, each listed contract is unique within a pull, and each pull is unique within a
contract's day. The analyses rely on this when they order a smile by strike or a day by time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from chainwright.functions.symbols import standard_symbol
from chainwright.operators.columns import built_once
from chainwright.operators.enrich import with_metrics, with_times
from chainwright.schemas import ENRICHED_SCHEMA, NUMERIC_COLUMNS, RAW_SCHEMA

# Among duplicates of a contract in one pull, keep the greatest by these columns; nulls sort lowest.
TIEBREAK_COLUMNS = (
    "volume",
    "bid",
    "ask",
    "last_price",
    "open_interest",
    "spot_price",
    "yf_implied_volatility",
    "strike",
    "expiry",
)

QUOTE_COLUMNS = (
    "contract_symbol",
    "fetched_at",
    "trade_date",
    "ticker",
    "expiry",
    "option_type",
    *NUMERIC_COLUMNS,
)
STANDARD_COLUMNS = (*QUOTE_COLUMNS, *ENRICHED_SCHEMA.names[len(RAW_SCHEMA) :])


def filter_well_formed(raw: DataFrame) -> DataFrame:
    """Keep quotes with a parseable timestamp and a symbol matching the one built from their columns.

    Adjusted and malformed contracts are dropped. Invalid prices and expired contracts are kept.
    """
    expected_symbol = built_once(raw.sparkSession, standard_symbol)
    is_standard = (col("strike") > 0) & (col("contract_symbol") == expected_symbol)
    timestamped_df = with_times(raw).filter(col("trade_date").isNotNull())
    return timestamped_df.filter(is_standard).select(*QUOTE_COLUMNS)


def one_per_pull(raw: DataFrame) -> DataFrame:
    """Deduplicate to one quote per standard contract and pull, then enrich."""
    return _enrich_standard_quotes(
        latest_per_group(filter_well_formed(raw), ["fetched_at", "contract_symbol"])
    )


def last_of_day(raw: DataFrame) -> DataFrame:
    """Return the latest quote per standard contract and day, enriched.

    Volume is cumulative within a day, so this row holds the daily total.
    """
    return _enrich_standard_quotes(
        latest_per_group(filter_well_formed(raw), ["trade_date", "contract_symbol"])
    )


def last_of_day_with_count(raw: DataFrame) -> DataFrame:
    """Return ``last_of_day`` rows with the daily ``quote_count``, which costs a second shuffle."""
    quote_count = count_distinct("fetched_at").alias("quote_count")
    closing_df = latest_per_group(
        filter_well_formed(raw), ["trade_date", "contract_symbol"], quote_count
    )
    return _enrich_standard_quotes(closing_df, "quote_count")


def latest_per_group(
    quotes_df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Return each group's latest well-formed quote row with the aggregates. Supports streaming."""
    sort_cols = dict.fromkeys(["fetched_at", *TIEBREAK_COLUMNS, *QUOTE_COLUMNS])
    quote_struct = struct(*(name for name in sort_cols if name not in keys))
    latest_df = quotes_df.groupBy(*keys).agg(
        F.max(quote_struct).alias("quote"), *aggregates
    )
    return latest_df.select("*", "quote.*").drop("quote")


def _enrich_standard_quotes(deduplicated_df: DataFrame, *extra_cols: str) -> DataFrame:
    return with_metrics(deduplicated_df).select(*STANDARD_COLUMNS, *extra_cols)
