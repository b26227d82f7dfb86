"""Spark SQL versions of the metric functions. They accept raw values, including malformed ones."""

from pyspark.sql import SparkSession

from chainwright.functions.numbers import DOUBLE_INTEGER_THRESHOLD
from chainwright.functions.times import EXPIRATION_PATTERN, FETCH_TIME_PATTERN
from chainwright.functions.volatility import make_iv_solver
from chainwright.settings import DAYS_PER_YEAR, MAX_VOLATILITY, METRIC_DECIMALS

# Use try_divide because Spark evaluates a nested function's arguments before the enclosing CASE.
SQL_FUNCTION_DEFINITIONS = (
    f"""fetch_date(fetch_timestamp STRING) RETURNS DATE RETURN
        CASE WHEN fetch_timestamp RLIKE r'{FETCH_TIME_PATTERN}'
             THEN try_cast(fetch_timestamp AS DATE) END""",
    f"""days_to_expiration(expiration STRING, as_of DATE) RETURNS INT RETURN
        CASE WHEN expiration NOT RLIKE r'{EXPIRATION_PATTERN}' THEN NULL
             WHEN try_cast(expiration AS DATE) < as_of THEN 0
             ELSE datediff(try_cast(expiration AS DATE), as_of) END""",
    f"""round_metric(x DOUBLE) RETURNS DOUBLE RETURN
        CASE WHEN abs(x) * 1e{METRIC_DECIMALS} < {DOUBLE_INTEGER_THRESHOLD}d
             THEN sign(x) * floor(abs(x) * 1e{METRIC_DECIMALS} + 0.5d) / 1e{METRIC_DECIMALS}
             ELSE x END""",
    f"""moneyness(strike DOUBLE, spot DOUBLE) RETURNS DOUBLE RETURN
        CASE WHEN spot > 0 AND greatest(abs(strike), spot) < double('inf')
             THEN round_metric(try_divide(strike, spot)) END""",
    f"""bid_ask_spread_pct(bid DOUBLE, ask DOUBLE) RETURNS DOUBLE RETURN
        CASE WHEN (bid + ask) / 2 > 0 AND (bid + ask) / 2 < double('inf')
             THEN round_metric(try_divide(ask - bid, (bid + ask) / 2)) END""",
    f"""present_value(amount DOUBLE, dte INT, rate DOUBLE) RETURNS DOUBLE RETURN
        amount * exp(-rate * (dte / {DAYS_PER_YEAR}))""",
    f"""implied_volatility(
            option_type STRING, spot DOUBLE, strike DOUBLE, dte INT, rate DOUBLE, price DOUBLE
        ) RETURNS DOUBLE RETURN
        volatility_of_time_value(
            spot,
            present_value(strike, dte, rate),
            dte / {DAYS_PER_YEAR},
            price - CASE WHEN left(option_type, 1) IN ('c', 'C')
                         THEN greatest(spot - present_value(strike, dte, rate), 0)
                         WHEN option_type IS NOT NULL
                         THEN greatest(present_value(strike, dte, rate) - spot, 0) END)""",
)


def register_metric_functions(
    spark: SparkSession, max_volatility: float = MAX_VOLATILITY
) -> None:
    """Register ``SQL_FUNCTION_DEFINITIONS`` as temporary functions in the session.

    Spark inlines them into the query, so only the implied volatility solver runs outside the JVM.
    """
    spark.udf.register("volatility_of_time_value", make_iv_solver(max_volatility))
    for definition in SQL_FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
