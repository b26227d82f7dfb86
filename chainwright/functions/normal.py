"""Standard normal distribution functions, which neither Spark nor NumPy provides."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, signum

SQRT_TWO_PI = math.sqrt(2 * math.pi)

# Hart's (1968) double-precision rational approximation of the normal tail, highest power first.
TAIL_NUMERATOR = (
    0.03526249659989109,
    0.7003830644436881,
    6.373962203531650,
    33.91286607838300,
    112.0792914978709,
    221.2135961699311,
    220.2068679123761,
)
TAIL_DENOMINATOR = (
    0.08838834764831844,
    1.755667163182642,
    16.06417757920695,
    86.78073220294608,
    296.5642487796737,
    637.3336333788311,
    793.8265125199484,
    440.4137358247522,
)

# Beyond this many standard deviations, the tail probability underflows a double.
TAIL_CUTOFF = 40.0


def scaled_tail(z):
    """Return ``P(Z > z) * exp(z**2 / 2)`` for a non-negative Column or NumPy array."""
    return _evaluate_polynomial(TAIL_NUMERATOR, z) / _evaluate_polynomial(
        TAIL_DENOMINATOR, z
    )


def scaled_tail_sql(z_expr: str) -> str:
    """Build the SQL equivalent of ``scaled_tail`` for the given SQL expression."""
    numerator, denominator = (
        reduce(
            lambda acc, coef: f"({acc} * {z_expr} + {coef})",
            [f"{c}d" for c in coefficients],
        )
        for coefficients in (TAIL_NUMERATOR, TAIL_DENOMINATOR)
    )
    return f"({numerator} / {denominator})"


def normal_pdf(x: Column) -> Column:
    """Return the standard normal density at ``x``."""
    return exp(-0.5 * x * x) / SQRT_TWO_PI


def normal_cdf(x: Column) -> Column:
    """Return ``P(Z <= x)``. Branch-free, so Spark evaluates the subexpression ``x`` only once."""
    z = least(F.abs(x), lit(TAIL_CUTOFF))
    tail = exp(-0.5 * z * z) * scaled_tail(z)
    sign = signum(x)
    return (1 + sign) / 2 - sign * tail


def _evaluate_polynomial(coefficients, x):
    return reduce(lambda acc, coef: acc * x + coef, coefficients)
