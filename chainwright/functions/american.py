"""Implied volatility of American puts using a Cox-Ross-Rubinstein binomial tree."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import DoubleType

from chainwright.functions.black_scholes import Option
from chainwright.settings import MAX_VOLATILITY

TREE_STEPS = 50
MIN_VOLATILITY = 0.05

# IV is only identifiable if the price exceeds the tree price at MIN_VOLATILITY by more than this.
MIN_PREMIUM = 1e-6

TOLERANCE = 1e-11
SECANT_STEPS = 12

# Rows per block, sized so that their trees fit in the CPU cache.
BLOCK_ROWS = 512


def american_put_volatility(put: Option, price: Column, guess: Column) -> Column:
    """Return the volatility at which the tree price equals ``price``, or null if out of range.

    ``guess`` is an initial estimate, such as the European IV. It only speeds up convergence and
    may be null.
    """

    def solve_american_put(*columns: pa.Array) -> pa.Array:
        inputs = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
        blocks = np.array_split(inputs, inputs.shape[1] // BLOCK_ROWS + 1, axis=1)
        with np.errstate(all="ignore"):
            results = [_solve(block[:-2], *block[-2:]) for block in blocks]
        return pa.array(np.concatenate(results), from_pandas=True)

    solver_udf = arrow_udf(solve_american_put, DoubleType())
    return solver_udf(put.spot, put.strike, put.years, lit(put.rate), price, guess)


def _tree_price(spot, strike, years, rate, volatility):
    dt = years / TREE_STEPS
    log_up = volatility * np.sqrt(dt)
    up, growth = np.exp(log_up), np.exp(rate * dt)
    up_probability = (growth - 1 / up) / (up - 1 / up)
    up_weight = up_probability / growth
    down_weight = (1 - up_probability) / growth

    net_up_moves = np.arange(-TREE_STEPS, TREE_STEPS + 1)[:, None]
    payoff = strike - spot * np.exp(net_up_moves * log_up)
    value = np.maximum(payoff[::2], 0)
    for depth in reversed(range(TREE_STEPS)):
        continuation_value = value[1:] * up_weight
        continuation_value += value[:-1] * down_weight
        exercise_value = payoff[TREE_STEPS - depth : TREE_STEPS + depth + 1 : 2]
        value = np.maximum(continuation_value, exercise_value, out=continuation_value)
    return value[0]


def _solve(params, price, guess):
    """Solve by the secant method, bisecting if a step leaves the bracket or convergence is slow."""
    min_price = _tree_price(*params, MIN_VOLATILITY)
    in_range = (price > min_price + MIN_PREMIUM) & (
        price <= _tree_price(*params, MAX_VOLATILITY)
    )
    volatility = np.full(len(price), np.nan)

    rows = np.flatnonzero(in_range)
    low = np.full(rows.size, MIN_VOLATILITY)
    high = np.full(rows.size, MAX_VOLATILITY)
    previous = low
    previous_error = (min_price - price)[rows]
    candidate, steps = guess[rows], 0
    while rows.size:
        use_secant = (low < candidate) & (candidate < high) & (steps < SECANT_STEPS)
        current = np.where(use_secant, candidate, np.sqrt(low * high))
        error = _tree_price(*params[:, rows], current) - price[rows]
        low = np.where(error < 0, current, low)
        high = np.where(error < 0, high, current)
        candidate = current - error * (current - previous) / (error - previous_error)
        volatility[rows] = current

        active = ~(np.abs(candidate - current) < TOLERANCE) & (high - low > TOLERANCE)
        rows = rows[active]
        low = low[active]
        high = high[active]
        candidate = candidate[active]
        previous = current[active]
        previous_error = error[active]
        steps = steps + 1
    return volatility
