"""Diagnose null implied volatilities (IV) and estimate the null rate without running the solver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, struct

from chainwright.functions.black_scholes import Option
from chainwright.functions.volatility import IV_NULL_REASONS, null_reason
from chainwright.operators.columns import with_costly_columns
from chainwright.operators.enrich import enrich_history
from chainwright.operators.sampling import sample_per_group
from chainwright.settings import (
    BASIS_POINTS,
    IV_NULL_TOLERANCE,
    MAX_VOLATILITY,
    RISK_FREE_RATE,
)
from chainwright.sources.quotes import history
from chainwright.sources.tables import read_quotes

TRIAL_RATES_BP = (100, 300, 530, 800)

# At this sample size, five standard errors of an estimated proportion are at most 0.05.
SAMPLE_SIZE = 2_500


def iv_null_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's unsolvable quotes by reason, at several interest rates.

    If the count of quotes below intrinsic value drops sharply at another rate, the cause is the
    configured rate rather than the feed. Returns one row per ticker and rate.
    """
    return diagnose_nulls(history(spark, data_dir))


def iv_null_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from a random sample whether each ticker will pass the IV null rate check.

    Only a few thousand quotes per ticker are priced, so this can run before an expensive transform.
    The rate is exact for tickers with fewer quotes than the sample size.
    """
    row_id = struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    return estimate_null_rate(read_quotes(spark, data_dir), row_id)


def with_null_reason(
    quotes: DataFrame, rate: Column | float = RISK_FREE_RATE
) -> DataFrame:
    """Add ``null_reason`` to enriched quotes; it is null if the mid price has an IV at ``rate``."""
    option = Option.of_row(rate)
    mid_price = col("mid_price")
    with_cap_price = with_costly_columns(
        quotes, {"_cap_price": option.price(lit(MAX_VOLATILITY))}
    )
    reason = null_reason(option, mid_price, above_cap=mid_price > col("_cap_price"))
    return with_costly_columns(with_cap_price, {"null_reason": reason}).drop(
        "_cap_price"
    )


def diagnose_nulls(
    quotes: DataFrame, rates_bp: Sequence[int] = TRIAL_RATES_BP
) -> DataFrame:
    """Count each ticker's unsolvable quotes by reason, at each rate (in basis points)."""
    quotes_with_rates = quotes.withColumn("rate_bp", explode(lit(list(rates_bp))))
    null_rate = count("null_reason") / count("*")
    return (
        with_null_reason(quotes_with_rates, col("rate_bp") / BASIS_POINTS)
        .groupBy(_raw_ticker(), "rate_bp")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(col("null_reason") == reason).alias(reason)
                for reason in IV_NULL_REASONS
            ),
            null_rate.alias("null_rate"),
            (null_rate <= IV_NULL_TOLERANCE).alias("passed"),
        )
    )


def estimate_null_rate(
    raw_quotes: DataFrame, row_id: Column, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Estimate each ticker's IV null rate from up to ``sample_size`` randomly sampled raw rows."""
    sample = enrich_history(sample_per_group(raw_quotes, "ticker", row_id, sample_size))
    null_rate = count("null_reason") / count("*")
    return (
        with_null_reason(sample)
        .groupBy(_raw_ticker(), "row_count")
        .agg(
            count("*").alias("sample_count"),
            null_rate.alias("null_rate_estimate"),
            (null_rate <= IV_NULL_TOLERANCE).alias("likely_passes"),
        )
    )


def _raw_ticker() -> Column:
    """Restore empty tickers that enrichment converted to null. Raw tickers are never null."""
    return coalesce("ticker", lit("")).alias("ticker")
