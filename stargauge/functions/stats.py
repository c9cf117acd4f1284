"""Rating scale bounds, shrinkage and error metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of the star rating scale.
MIN_RATING = 0.5
MAX_RATING = 5.0


def is_valid_rating(rating: Column) -> Column:
    """Check whether a rating is within the rating scale. NaN is invalid."""
    return rating.between(MIN_RATING, MAX_RATING)


def clamp_to_scale(prediction: Column) -> Column:
    """Clamp a prediction to the rating scale, preserving nulls."""
    return (
        F.when(prediction < MIN_RATING, MIN_RATING)
        .when(prediction > MAX_RATING, MAX_RATING)
        .otherwise(prediction)
    )


def shrunk_mean(total: Column, n: Column, lam: float) -> Column:
    """Compute a mean shrunk toward zero by `lam` zero-valued pseudo-observations."""
    return total / (n + lam)


def lambda_grid(
    low: float = 0.0, high: float = 10.0, step: float = 0.25
) -> tuple[float, ...]:
    """Return evenly spaced shrinkage values from `low` to `high`, inclusive."""
    if step <= 0 or high < low:
        raise ValueError("a grid needs a positive step and low <= high")
    n_steps = math.floor((high - low) / step + 1e-9)
    return tuple(float(low + index * step) for index in range(n_steps + 1))


def rmse(prediction: Column, label: Column) -> Column:
    """Aggregate the root mean squared error over rows with a non-null prediction and label."""
    error = prediction - label
    return F.sqrt(F.avg(error * error))


def strict_rmse(prediction: Column, label: Column) -> Column:
    """Aggregate like `rmse`, but return null if any prediction or label is null."""
    return F.when(F.count(prediction - label) == F.count("*"), rmse(prediction, label))
