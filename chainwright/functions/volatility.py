"""Implied volatility: the Black-Scholes volatility that reproduces an option's market price.

Use this solver where a single expression is required, such as in SQL. Expressions cannot loop, so
Spark computes each quote's time value and NumPy does the root finding on Arrow batches. To add a
column to a DataFrame, ``operators.volatility`` gives the same values without leaving the JVM.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, least, when
from pyspark.sql.types import DoubleType

from chainwright.functions.black_scholes import Option
from chainwright.functions.normal import SQRT_TWO_PI, scaled_tail
from chainwright.settings import MAX_VOLATILITY, METRIC_DECIMALS

IV_NULL_REASONS = (
    "missing_input",
    "expired",
    "not_positive",
    "below_intrinsic",
    "above_cap",
)

# Convergence is quadratic, so after a step this small the remaining error is rounding noise.
STEP_TOLERANCE = 1e-8


def implied_volatility(
    option: Option, price: Column, max_volatility: float = MAX_VOLATILITY
) -> Column:
    """Return the rounded implied volatility in ``(0, max_volatility]``, or null if none exists."""
    solver_udf = make_iv_solver(max_volatility)
    return solver_udf(
        option.spot, option.present_strike, option.years, option.time_value(price)
    )


def null_reason(option: Option, price: Column, above_cap: Column) -> Column:
    """Return the first of ``IV_NULL_REASONS`` that applies, or null if ``price`` has a volatility.

    ``above_cap`` flags prices that are too high; it only applies when all other checks pass.
    """
    intrinsic = option.intrinsic_value
    conditions = (
        intrinsic.isNull() | price.isNull(),
        option.dte <= 0,
        least(price, option.spot, option.strike) <= 0,
        price <= intrinsic,
        above_cap,
    )
    return coalesce(*map(when, conditions, IV_NULL_REASONS))


def make_iv_solver(max_volatility: float = MAX_VOLATILITY):
    """Create an Arrow UDF that maps spot, discounted strike, years and time value to volatility."""

    def solve_volatility(
        spot: pa.Array, present_strike: pa.Array, years: pa.Array, time_value: pa.Array
    ) -> pa.Array:
        columns = (spot, present_strike, years, time_value)
        with np.errstate(all="ignore"):
            iv = _solve(
                *(c.to_numpy(zero_copy_only=False) for c in columns), max_volatility
            )
        return pa.array(iv.round(METRIC_DECIMALS), from_pandas=True)

    # The UDF is pure. It is marked nondeterministic only to stop Spark from inlining it into every
    # filter on its result, which would solve each row twice.
    return arrow_udf(solve_volatility, DoubleType()).asNondeterministic()


def _solve(spot, present_strike, years, time_value, max_volatility):
    """Return volatilities, NaN if unsolvable. Missing inputs are NaN and fail every comparison."""
    max_time_value = np.minimum(spot, present_strike)
    normalized_price = time_value / max_time_value
    abs_log_moneyness = np.abs(np.log(spot / present_strike))
    sqrt_years = np.sqrt(years)
    price_at_cap, _ = _share_and_slope(abs_log_moneyness, max_volatility * sqrt_years)
    solvable = (
        (max_time_value > 0)
        & (years > 0)
        & (normalized_price > 0)
        & (normalized_price <= price_at_cap)
    )

    volatility = np.full(len(spot), np.nan)
    volatility[solvable] = (
        _solve_deviation(abs_log_moneyness[solvable], normalized_price[solvable])
        / sqrt_years[solvable]
    )
    return np.minimum(volatility, max_volatility)


def _share_and_slope(abs_log_moneyness, total_vol):
    """Return the normalized price (time value / upper bound) and its derivative in ``total_vol``.

    ``abs_log_moneyness`` is ``|log(forward / strike)|``; ``total_vol`` is ``vol * sqrt(years)``.
    """
    d1 = total_vol / 2 - abs_log_moneyness / total_vol
    gaussian = np.exp(-0.5 * d1 * d1)
    tail_prob = gaussian * scaled_tail(np.abs(d1))
    normalized_price = np.where(
        d1 > 0, 1 - tail_prob, tail_prob
    ) - gaussian * scaled_tail(total_vol - d1)
    return normalized_price, gaussian / SQRT_TWO_PI


def _solve_deviation(abs_log_moneyness, normalized_price):
    """Solve for total volatility using Newton's method on the log of the normalized price.

    The log price is concave in total volatility, so iterating from a lower bound converges without
    overshooting (Choi, Huh and Su, 2023). The bounds come from the at-the-money slope and the tail.
    """
    tail_bound = np.sqrt(-2 * np.log(np.minimum(2 * normalized_price, 1)))
    total_vol = np.fmax(
        normalized_price * SQRT_TWO_PI,
        2
        * abs_log_moneyness
        / (tail_bound + np.sqrt(tail_bound * tail_bound + 2 * abs_log_moneyness)),
    )
    active_rows = np.arange(len(abs_log_moneyness))
    while active_rows.size:
        current_vol = total_vol[active_rows]
        model_price, vega = _share_and_slope(
            abs_log_moneyness[active_rows], current_vol
        )
        step = np.log(normalized_price[active_rows] / model_price) * model_price / vega
        step[~np.isfinite(step)] = 0
        total_vol[active_rows] = current_vol + step
        active_rows = active_rows[step > STEP_TOLERANCE * current_vol]
    return total_vol
