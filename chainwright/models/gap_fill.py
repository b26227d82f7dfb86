"""Impute implied volatility for unexpired quotes from their neighbours to cover solver failures."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, exp, last, log, sqrt, when

from chainwright.functions.metrics import is_out_of_the_money, is_two_sided
from chainwright.functions.numbers import clamp
from chainwright.models.regression import TickerRegression
from chainwright.schemas import SMILE_KEY
from chainwright.settings import DAYS_PER_YEAR, MAX_VOLATILITY
from chainwright.sources.quotes import standard_quotes
from chainwright.sources.workspace import materialize, new_temp_path, staged
from chainwright.timeline import LAST_HISTORY_DAY

VOLATILITY_RANGE = (0.01, MAX_VOLATILITY)
TYPICAL_VOLATILITY = 0.3

# Neighbours with a wider relative spread are excluded as unreliable.
MAX_NEIGHBOUR_SPREAD = 1.0

# Clamp log(moneyness) / sqrt(years) so that a bad spot price cannot create a high-leverage outlier.
DISTANCE_RANGE = (-3.0, 3.0)

CONTRACT_TERMS = ("ticker", "is_put", "dte", "moneyness")


def iv_gap_fill_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate implied volatility for each unexpired quote from its neighbours on the smile.

    Risk metrics need a volatility even where the solver fails. The last day is held out of training
    and marked ``is_test``.
    """
    output_dir = output_dir or new_temp_path(spark, "model")
    return fill_gaps(standard_quotes(spark, data_dir), f"{output_dir}/gap_fill_model")


def fill_gaps(
    quotes_df: DataFrame, model_path: str, first_test_day: dt.date = LAST_HISTORY_DAY
) -> DataFrame:
    """Regress log volatility on that of the neighbours, then score with the saved model.

    Features exclude a row's own prices and volatilities, since the rows to impute have none.
    """
    output_cols = ("contract_symbol", "fetched_at", "is_test", "implied_volatility")
    unexpired_df = quotes_df.filter((col("dte") > 0) & col("moneyness").isNotNull())
    with_neighbours_df = unexpired_df.withColumn(
        "is_test", col("trade_date") >= first_test_day
    ).select(
        *output_cols,
        *CONTRACT_TERMS,
        *_neighbour_log_volatilities(asc, "below"),
        *_neighbour_log_volatilities(desc, "above"),
    )
    features = _features()
    model = TickerRegression(
        tuple(features), "log_iv", prior=math.log(TYPICAL_VOLATILITY)
    )
    predicted_iv = clamp(exp("prediction"), *VOLATILITY_RANGE).alias("predicted_iv")
    with staged(with_neighbours_df) as staged_df:
        features_df = staged_df.withColumns(
            features | {"log_iv": log("implied_volatility")}
        )
        model.fit(features_df.filter(~col("is_test")), model_path)
        return materialize(
            model.predict(features_df, model_path).select(*output_cols, predicted_iv)
        )


def _neighbour_log_volatilities(sort_order, suffix: str) -> list[Column]:
    """Return log volatilities of the nearest reliable quotes preceding the row in its smile.

    The first column uses out-of-the-money quotes, whose prices are the most informative. The second
    uses quotes of the same option type as the row.
    """
    preceding_window = (
        Window.partitionBy(*SMILE_KEY)
        .orderBy(sort_order("strike"), sort_order("is_put"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_reliable = is_two_sided() & (col("bid_ask_spread_pct") <= MAX_NEIGHBOUR_SPREAD)

    def get_nearest(condition: Column) -> Column:
        log_iv = when(is_reliable & condition, log("implied_volatility"))
        return last(log_iv, ignorenulls=True).over(preceding_window)

    is_put = col("is_put") == 1
    return [
        get_nearest(is_out_of_the_money()).alias(f"smile_{suffix}"),
        when(is_put, get_nearest(is_put))
        .otherwise(get_nearest(~is_put))
        .alias(f"side_{suffix}"),
    ]


def _features() -> dict[str, Column]:
    """Build features for neighbouring volatility levels, wing slopes and in-the-money depth."""
    smile_level = _neighbour_mean("smile")
    side_level = _neighbour_mean("side")
    distance = clamp(
        log("moneyness") / sqrt(col("dte") / DAYS_PER_YEAR), *DISTANCE_RANGE
    )
    on_wing = (col("smile_below").isNull() | col("smile_above").isNull()).cast("int")
    in_the_money = (~is_out_of_the_money()).cast("int")
    return {
        "smile_level": coalesce(smile_level, side_level),
        "side_level": coalesce(side_level, smile_level),
        "wing_tilt": on_wing * distance,
        "wing_rise": on_wing * F.abs(distance),
        "depth": in_the_money * F.abs(distance),
    }


def _neighbour_mean(prefix: str) -> Column:
    below = col(f"{prefix}_below")
    above = col(f"{prefix}_above")
    return coalesce((below + above) / 2, below, above)
