"""Platt scaling: convert a classifier's raw margin into a calibrated probability."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, exp

# Histogram bin width for transformed margins. The inverse hyperbolic sine of a double is below
# 711, so the histogram stays small regardless of the number of examples.
BIN_WIDTH = 0.02

NEWTON_STEPS = 50
RIDGE_PENALTY = 1e-3


class Calibration(NamedTuple):
    """A logistic curve over ``asinh(margin / scale)``, a transform that compresses outliers."""

    scale: float
    slope: float
    intercept: float

    def probability(self, margin: Column) -> Column:
        """Return the probability of the positive class for ``margin``."""
        return 1 / (1 + exp(-self.slope * asinh(margin / self.scale) - self.intercept))


def calibrate(
    examples: DataFrame, margin: Column, is_positive: Column, scale: float
) -> Calibration:
    """Fit the calibration curve on held-out examples.

    Labels are smoothed as in Platt (1999), so separable classes give a finite slope. If the fitted
    slope is not positive, every row gets the smoothed prior of the positive class, which is 0.5
    when there are no examples.
    """
    margin_bin = F.round(asinh(margin / scale) / BIN_WIDTH) * BIN_WIDTH
    histogram = sorted(examples.groupBy(margin_bin, is_positive).count().collect())
    n_positive, n_negative = (
        sum(n for _, y, n in histogram if y == class_label)
        for class_label in (True, False)
    )
    targets = {True: (n_positive + 1) / (n_positive + 2), False: 1 / (n_negative + 2)}
    prior_log_odds = math.log((n_positive + 1) / (n_negative + 1))

    slope, intercept = 0.0, 0.0
    for _ in range(NEWTON_STEPS):
        grad_slope = -RIDGE_PENALTY * slope
        grad_intercept = 0.0
        h11 = RIDGE_PENALTY
        h12 = 0.0
        h22 = RIDGE_PENALTY
        for x, label, count in histogram:
            prob = (1 + math.tanh((slope * x + intercept) / 2)) / 2
            residual = count * (targets[label] - prob)
            weight = count * prob * (1 - prob)
            grad_slope = grad_slope + residual * x
            grad_intercept = grad_intercept + residual
            h11 = h11 + weight * x * x
            h12 = h12 + weight * x
            h22 = h22 + weight
        slope += (h22 * grad_slope - h12 * grad_intercept) / (h11 * h22 - h12 * h12)
        intercept += (h11 * grad_intercept - h12 * grad_slope) / (h11 * h22 - h12 * h12)
    return (
        Calibration(scale, slope, intercept)
        if slope > 0
        else Calibration(scale, 0.0, prior_log_odds)
    )
