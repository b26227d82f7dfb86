"""Linear regression with a separate intercept for each ticker."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, posexplode, zip_with

from chainwright.sources.folders import replacing
from chainwright.sources.workspace import write_and_read

# A small ridge penalty keeps the fit stable with constant or collinear features.
RIDGE = 1e-4


@dataclass(frozen=True)
class TickerRegression:
    """Fixed-effects regression with shared slopes, centered on per-ticker means.

    The model is fitted in a single aggregation and, unlike one-hot encoding, scales to any number
    of tickers. Null features are imputed with their mean. Unseen tickers use the overall means, and
    all predictions fall back to ``prior`` if there was no training data.
    """

    features: tuple[str, ...]
    label: str
    prior: float

    def fit(self, training_df: DataFrame, path: str) -> None:
        """Fit on complete rows and overwrite the directory ``path`` with the model's two tables."""
        with replacing(training_df.sparkSession, path) as staging_path:
            self._fit_into(training_df, staging_path)

    def predict(self, df: DataFrame, path: str) -> DataFrame:
        """Add a non-null ``prediction`` column using the model saved at ``path``."""
        reader = df.sparkSession.read
        shared_params = reader.parquet(f"{path}/shared").first()
        *feature_means, label_mean = (
            coalesce(_sum_at(index) / col("rows"), lit(overall_mean))
            for index, overall_mean in enumerate(shared_params.means)
        )
        terms = (
            slope * coalesce(col(name) - mean, lit(0.0))
            for name, slope, mean in zip(
                self.features, shared_params.slopes, feature_means
            )
        )
        joined_df = df.join(reader.parquet(f"{path}/tickers"), "ticker", "left")
        return joined_df.select(*df.columns, sum(terms, label_mean).alias("prediction"))

    def _fit_into(self, training_df: DataFrame, path: str) -> None:
        columns = [*self.features, self.label]
        pairs = list(combinations_with_replacement(range(len(columns)), 2))
        sums = ", ".join(f"sum({name})" for name in columns)
        products = ", ".join(f"sum({columns[a]} * {columns[b]})" for a, b in pairs)
        moments = (
            f"array({sums}) AS sums",
            f"array({products}) AS products",
            "count(*) AS rows",
        )
        moments_df = (
            training_df.dropna(subset=columns)
            .groupBy("ticker")
            .agg(*map(expr, moments))
        )

        # Center the cross products on each ticker's means before pooling across tickers.
        centered = zip_with(
            "products",
            expr(f"array({', '.join(f'array{pair}' for pair in pairs)})"),
            lambda total, pair: total
            - _sum_at(pair[0]) * _sum_at(pair[1]) / col("rows"),
        )
        pooled_moments = dict(
            write_and_read(moments_df, f"{path}/tickers")
            .select(
                "rows", posexplode(concat("sums", centered)).alias("place", "total")
            )
            .groupBy("place")
            .agg(F.sum("total") / F.sum("rows"))
            .collect()
        )
        means, slopes = self._solve(
            [pooled_moments[index] for index in sorted(pooled_moments)]
        )
        single_row_df = training_df.sparkSession.range(1, numPartitions=1)
        params_df = single_row_df.select(
            lit(means).alias("means"), lit(slopes).alias("slopes")
        )
        params_df.write.parquet(f"{path}/shared")

    def _solve(self, moments: list[float]) -> tuple[list[float], list[float]]:
        """Return the overall means and the slopes, given the pooled means and covariances."""
        num_features = len(self.features)
        if not moments:
            return [*[0.0] * num_features, self.prior], [0.0] * num_features
        cov = np.zeros((num_features + 1, num_features + 1))
        upper_indices = np.triu_indices(num_features + 1)
        cov[upper_indices] = cov.T[upper_indices] = moments[num_features + 1 :]
        slopes = np.linalg.solve(
            cov[:-1, :-1] + RIDGE * np.eye(num_features), cov[:-1, -1]
        )
        return moments[: num_features + 1], slopes.tolist()


def _sum_at(index: Column | int) -> Column:
    return col("sums")[index]
