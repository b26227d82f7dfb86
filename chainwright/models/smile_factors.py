"""Principal component analysis of daily changes in the volatility smile."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_samp,
    lag,
    max_by,
    when,
    zip_with,
)

from chainwright.analytics.surface import GRID_MONEYNESS_PCT, interpolate_surface
from chainwright.functions.times import utc_date
from chainwright.schemas import PULL_KEY
from chainwright.sources.quotes import standard_quotes

TENOR_DAYS = 60
FACTORS = 3
MIN_OBSERVATIONS = 6

FACTOR_SCHEMA = pa.schema(
    {
        "factor_no": pa.int32(),
        "moneyness_pct": pa.int32(),
        "observation_count": pa.int64(),
        "variance_share": pa.float64(),
        "loading": pa.float64(),
    }
)


def smile_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three principal components of daily changes in the 60-day smile.

    The components are computed across all tickers and serve as portfolio stress scenarios.
    Returns one row per factor and grid point.
    """
    grid_df = interpolate_surface(standard_quotes(spark, data_dir), tenors=[TENOR_DAYS])
    return compute_principal_components(compute_daily_moves(grid_df))


def compute_daily_moves(grid_df: DataFrame) -> DataFrame:
    """Return each day's last complete smile minus the previous one, for a single-tenor grid."""
    moneyness_pct = col("moneyness_pct")
    iv = col("iv")
    grid_ivs = (F.max(when(moneyness_pct == pct, iv)) for pct in GRID_MONEYNESS_PCT)
    previous_smile = lag("smile").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    return (
        grid_df.groupBy(*PULL_KEY)
        .agg(array(*grid_ivs).alias("smile"), count("*").alias("points"))
        .filter(col("points") == len(GRID_MONEYNESS_PCT))
        .groupBy("ticker", utc_date(col("fetched_at")).alias("trade_date"))
        .agg(max_by("smile", "fetched_at").alias("smile"))
        .select(
            zip_with("smile", previous_smile, lambda curr, prev: curr - prev).alias(
                "move"
            )
        )
        .dropna()
    )


def compute_principal_components(moves_df: DataFrame) -> DataFrame:
    """Return the leading factors. Spark first aggregates all moves into a 5x5 covariance matrix."""
    move = col("move")
    indices = range(len(GRID_MONEYNESS_PCT))
    cov_expr = array(
        *(array(*(covar_samp(move[i], move[j]) for j in indices)) for i in indices)
    )
    num_observations, cov = moves_df.agg(count("*"), cov_expr).first()
    loadings = (
        _loadings(num_observations, cov) if num_observations >= MIN_OBSERVATIONS else ()
    )
    rows = [dict(zip(FACTOR_SCHEMA.names, loading)) for loading in loadings]
    return moves_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, FACTOR_SCHEMA)
    )


def _loadings(num_observations: int, cov: list[list[float]]) -> Iterator[tuple]:
    eigenvalues, eigenvectors = np.linalg.eigh(cov)
    for factor_no in range(1, FACTORS + 1):
        component = eigenvectors[:, -factor_no]
        variance_share = (
            eigenvalues[-factor_no] / eigenvalues.sum() if eigenvalues.any() else None
        )
        for pct, loading in zip(
            GRID_MONEYNESS_PCT, component * np.sign(max(component, key=abs))
        ):
            yield factor_no, pct, num_observations, variance_share, loading
