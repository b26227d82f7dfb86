"""Model a contract's expected bid-ask spread to identify unusually wide or tight quotes."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, lit, log, log1p

from chainwright.functions.numbers import clamp
from chainwright.models.regression import TickerRegression
from chainwright.settings import METRIC_DECIMALS
from chainwright.sources.quotes import standard_quotes
from chainwright.sources.workspace import materialize, new_temp_path, staged
from chainwright.timeline import LAST_HISTORY_DAY

# Linear spline knots on mid price: the minimum tick size sets the spread of cheap options only.
PRICE_KNOTS = (0.05, 0.15, 0.4, 1.0, 3.0, 8.0, 25.0)

# A quote with a bid has a relative spread within this range.
SPREAD_RANGE = (10.0**-METRIC_DECIMALS, 2.0)
TYPICAL_SPREAD = 0.05

INPUTS = ("ticker", "mid_price", "volume", "open_interest", "dte")


def spread_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each quote's expected relative spread from its ticker, price and activity.

    A quote far from its prediction is a potential anomaly. The last day is held out of training and
    marked ``is_test``.
    """
    output_dir = output_dir or new_temp_path(spark, "model")
    return predict_spreads(
        standard_quotes(spark, data_dir), f"{output_dir}/spread_model"
    )


def predict_spreads(
    quotes_df: DataFrame, model_path: str, first_test_day: dt.date = LAST_HISTORY_DAY
) -> DataFrame:
    """Regress log spread on ticker, price and activity, then score with the saved model."""
    output_cols = ("contract_symbol", "fetched_at", "is_test", "bid_ask_spread_pct")
    valid_df = (
        quotes_df.filter((col("bid") > 0) & (col("bid_ask_spread_pct") > 0))
        .withColumn("is_test", col("trade_date") >= first_test_day)
        .select(*output_cols, *INPUTS)
    )
    features = _features()
    model = TickerRegression(
        tuple(features), "log_spread", prior=math.log(TYPICAL_SPREAD)
    )
    expected_spread = clamp(exp("prediction"), *SPREAD_RANGE).alias(
        "expected_spread_pct"
    )
    with staged(valid_df) as staged_df:
        features_df = staged_df.withColumns(
            features | {"log_spread": log("bid_ask_spread_pct")}
        )
        model.fit(features_df.filter(~col("is_test")), model_path)
        return materialize(
            model.predict(features_df, model_path).select(*output_cols, expected_spread)
        )


def _features() -> dict[str, Column]:
    log_price = log("mid_price")
    hinge_features = {
        f"above_knot_{index}": greatest(log_price - math.log(knot), lit(0))
        for index, knot in enumerate(PRICE_KNOTS)
    }
    log_features = {
        f"log_{name}": log1p(greatest(name, lit(0)))
        for name in ("volume", "open_interest", "dte")
    }
    return {"log_price": log_price, **hinge_features, **log_features}
