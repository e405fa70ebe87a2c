"""Expressions for floating-point columns that may contain NaN or infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return F.abs(value) < math.inf


def finite_sum(value: str) -> Column:
    """Sum the finite values, counting all others as 0."""
    return F.sum(F.when(is_finite(value), F.col(value)).otherwise(0.0))
