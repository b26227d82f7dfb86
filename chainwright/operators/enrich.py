"""Enrich raw quotes with row-level metrics, without shuffling or dropping rows."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from chainwright.functions import metrics
from chainwright.functions.black_scholes import Option
from chainwright.functions.numbers import finite_or_null
from chainwright.functions.times import parse_expiry, parse_fetch_date, parse_fetch_time
from chainwright.operators.columns import built_once, with_costly_columns
from chainwright.operators.volatility import with_volatility
from chainwright.schemas import (
    ENRICHED_SCHEMA,
    HISTORY_SCHEMA,
    NUMERIC_COLUMNS,
    PARTITION_COLUMNS,
    require_raw_schema,
)
from chainwright.settings import MAX_VOLATILITY, RISK_FREE_RATE


def enrich_as_of(
    raw: DataFrame,
    run_date: dt.date,
    rate: float = RISK_FREE_RATE,
    max_volatility: float = MAX_VOLATILITY,
) -> DataFrame:
    """Add the seven metrics, counting days to expiration from ``run_date``."""
    quotes_df = clean(raw).withColumn("expiry", parse_expiry(col("expiration")))
    enriched_df = with_metrics(quotes_df, lit(run_date), rate, max_volatility)
    return enriched_df.select(*dict.fromkeys(raw.columns + ENRICHED_SCHEMA.names))


def enrich_history(
    raw: DataFrame, rate: float = RISK_FREE_RATE, max_volatility: float = MAX_VOLATILITY
) -> DataFrame:
    """Add the parsed time columns and the seven metrics as of each quote's fetch date."""
    enriched_df = with_metrics(
        with_times(raw), rate=rate, max_volatility=max_volatility
    )
    return enriched_df.select(*dict.fromkeys(raw.columns + HISTORY_SCHEMA.names))


def clean(raw: DataFrame) -> DataFrame:
    """Replace NaN, infinities and empty ticker or expiration strings with null."""
    return require_raw_schema(raw).withColumns(
        built_once(raw.sparkSession, _cleaned_columns)
    )


def with_times(raw: DataFrame) -> DataFrame:
    """Clean raw quotes and add ``fetched_at``, ``trade_date`` and ``expiry``, null if unparseable.

    The first two are always null on the same rows, and ``trade_date`` is cheaper to filter on.
    """
    raw_ts = col("fetch_timestamp")
    dates = {
        "trade_date": parse_fetch_date(raw_ts),
        "expiry": parse_expiry(col("expiration")),
    }
    fetched_at = when(col("trade_date").isNotNull(), raw_ts.try_cast("timestamp_ltz"))
    return with_costly_columns(clean(raw), dates).withColumn("fetched_at", fetched_at)


def with_pull_time(pulls: DataFrame) -> DataFrame:
    """Add ``fetched_at`` to rows grouped by ``fetch_timestamp``, to parse it once per snapshot."""
    return with_costly_columns(
        pulls, {"fetched_at": parse_fetch_time(col("fetch_timestamp"))}
    )


def with_metrics(
    quotes_df: DataFrame,
    as_of: Column | None = None,
    rate: float = RISK_FREE_RATE,
    max_volatility: float = MAX_VOLATILITY,
) -> DataFrame:
    """Add metrics to cleaned quotes that have an ``expiry``, by default as of ``trade_date``."""
    as_of = col("trade_date") if as_of is None else as_of
    option = Option.of_row(rate)
    price = col("mid_price")
    return (
        with_costly_columns(
            quotes_df, built_once(quotes_df.sparkSession, _rounded_metrics)
        )
        .withColumns(built_once(quotes_df.sparkSession, _plain_metrics))
        .withColumn("dte", metrics.days_to_expiration(col("expiry"), as_of))
        .transform(with_volatility, "implied_volatility", option, price, max_volatility)
    )


def _cleaned_columns() -> dict[str, Column]:
    numeric = {name: finite_or_null(col(name)) for name in NUMERIC_COLUMNS}
    return numeric | {
        name: when(col(name) != "", col(name)) for name in PARTITION_COLUMNS
    }


def _rounded_metrics() -> dict[str, Column]:
    return {
        "moneyness": metrics.moneyness(col("strike"), col("spot_price")),
        "bid_ask_spread_pct": metrics.relative_spread(col("bid"), col("ask")),
    }


def _plain_metrics() -> dict[str, Column]:
    return {
        "mid_price": metrics.mid_price(col("bid"), col("ask")),
        "volume_oi_ratio": metrics.volume_oi_ratio(col("volume"), col("open_interest")),
        "is_put": metrics.put_indicator(col("option_type")),
    }
