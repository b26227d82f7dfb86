"""Filter a job's input to the requested tickers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, upper

# User-supplied ticker strings, or a DataFrame with a ``ticker`` column.
Tickers = Iterable[str | None] | DataFrame


def normalize_tickers(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Return distinct tickers, upper-cased but not trimmed, dropping null and empty values."""
    if not isinstance(tickers, DataFrame):
        ticker_array = lit(list(tickers)).cast("array<string>")
        tickers = spark.range(1, numPartitions=1).select(
            explode(ticker_array).alias("ticker")
        )
    non_empty_df = tickers.filter(col("ticker") != "")
    return non_empty_df.select(upper("ticker").alias("ticker")).distinct()


def filter_tickers(df: DataFrame, tickers: Tickers | None) -> DataFrame:
    """Keep rows matching the requested tickers, case-insensitively; ``None`` keeps all rows."""
    if tickers is None:
        return df
    requested_df = normalize_tickers(df.sparkSession, tickers).toDF("wanted")
    return df.join(requested_df, upper("ticker") == col("wanted"), "left_semi")
