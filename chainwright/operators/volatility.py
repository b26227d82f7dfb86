"""Implied volatility solver for DataFrames that runs entirely in Spark's generated JVM code.

By put-call parity, every quote reduces to two numbers: its time value normalized by the upper
bound (``share``), and its absolute log-moneyness, the absolute log of forward over strike
(``gap``). The solver finds the total volatility (``deviation``), sigma * sqrt(years), such that

    share = N(d1) - exp(gap) * N(d2),  d1 = deviation / 2 - gap / deviation,  d2 = d1 - deviation

The logit of ``share`` is nearly linear in the log of ``deviation``, so a fixed number of Halley
iterations converges for every row from a closed-form initial guess based on Choi, Huh and Su (2023).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.functions.black_scholes import Option
from chainwright.functions.normal import SQRT_TWO_PI, scaled_tail_sql
from chainwright.operators.columns import with_costly_columns
from chainwright.settings import MAX_VOLATILITY, METRIC_DECIMALS

# The initial guess is within 40%. The iterations cut the error to 0.4%, 3e-9, then rounding error.
HALLEY_STEPS = 3

# Each expression may reference earlier ones as lateral column aliases. They are SQL strings because
# every Column operator is a call into the JVM, and here there would be hundreds.
INITIAL_EXPRS = {
    "_gap": "abs(ln(try_divide(_spot, _strike)))",
    "_share": """CASE WHEN _years > 0 AND _value > 0 AND _value <= least(_spot, _strike)
                 THEN least(greatest(_value / least(_spot, _strike), 1e-200), 1 - 1e-16) END""",
    "_target": "ln(_share / (1 - _share))",
    "_d1_odds": "ln(_share / (1 - _share) * (1 + 1 / (_share + expm1(_gap))))",
    # Approximate the inverse normal CDF from the log odds.
    "_d1": "_d1_odds / sqrt(2.3d + 0.47d * abs(_d1_odds))",
    "_deviation": f"greatest(_d1 + sqrt(_d1 * _d1 + 2 * _gap), _share * {SQRT_TWO_PI}d)",
}
STEP_EXPRS = {
    "_d1": "_deviation / 2 - _gap / _deviation",
    "_d2": "-_deviation / 2 - _gap / _deviation",
    "_bell": "exp(-_d1 * _d1 / 2)",
    "_tails": f"sign(_d1) * {scaled_tail_sql('abs(_d1)')} + {scaled_tail_sql('-_d2')}",
    # The normalized time value at the current estimate and its complement, each accurate near zero.
    "_reached": "(1 + sign(_d1)) / 2 - _bell * _tails",
    "_rest": "(1 - sign(_d1)) / 2 + _bell * _tails",
    "_miss": "_target - ln(try_divide(_reached, _rest))",
    "_slope": f"try_divide(_deviation * _bell, _reached * _rest * {SQRT_TWO_PI}d)",
}
# The update is null only when the total volatility would round to zero regardless of refinement.
NEXT_DEVIATION_EXPR = """_deviation * exp(greatest(-1, least(1, coalesce(
    try_divide(_miss, _slope + _miss * (1 + _d1 * _d2 - _slope * (_rest - _reached)) / 2), 0))))"""


def with_volatility(
    rows: DataFrame,
    name: str,
    option: Option,
    price: Column,
    max_volatility: float = MAX_VOLATILITY,
) -> DataFrame:
    """Add the rounded implied volatility for ``price``; null if none in ``(0, max_volatility]``."""
    input_cols = {
        "_spot": option.spot,
        "_strike": option.present_strike,
        "_years": option.years,
        "_value": option.time_value(price),
    }
    solver_df = _apply(rows.withColumns(input_cols), INITIAL_EXPRS)
    for _ in range(HALLEY_STEPS):
        # This also gives each iteration its own generated method, small enough to JIT-compile.
        solver_df = with_costly_columns(
            _apply(solver_df, STEP_EXPRS), {"_deviation": F.expr(NEXT_DEVIATION_EXPR)}
        )

    sigma_sql = "_deviation / sqrt(_years)"
    scale = f"1e{METRIC_DECIMALS}"
    volatility_sql = f"if({sigma_sql} <= double('{max_volatility}'), rint({sigma_sql} * {scale}) / {scale}, NULL)"
    return solver_df.withColumn(name, F.expr(volatility_sql)).drop(
        *input_cols, *INITIAL_EXPRS, *STEP_EXPRS
    )


def _apply(rows: DataFrame, exprs: dict[str, str]) -> DataFrame:
    aliased_exprs = (f"{expr} AS {name}" for name, expr in exprs.items())
    return rows.drop(*exprs).selectExpr("*", *aliased_exprs)
