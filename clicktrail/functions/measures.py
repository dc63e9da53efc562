"""Guarded measures for counters: differences, quotients, rates and min-max scores.

Each measure is total: a zero or negative denominator, an empty range or a NaN
gives 0 instead of an error or a NULL. Rates and scores are 32-bit floats
computed the way float arithmetic does it: both operands are rounded to float
first, then divided. (``+ 0`` on the float operand keeps Catalyst from folding
``long -> float -> double`` into ``long -> double``, which would skip that
rounding.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_float(c: Column) -> Column:
    return c.cast("float") + F.lit(0.0).cast("float")


def _zero() -> Column:
    return F.lit(0.0).cast("float")


def _one() -> Column:
    return F.lit(1.0).cast("float")


def difference(c: str | Column, s: str | Column) -> Column:
    """``c - s`` when ``c > s``, else 0."""
    c, s = _c(c), _c(s)
    return F.when(c > s, c - s).otherwise(F.lit(0).cast("bigint"))


def quotient(c: str | Column, b: str | Column) -> Column:
    """``c / b`` truncated toward zero when ``b > 0``, else 0."""
    c, b = _c(c), _c(b)
    return F.when(b > 0, F.call_function("div", c, b)).otherwise(F.lit(0).cast("bigint"))


def rate(c: str | Column, b: str | Column) -> Column:
    """``c / b`` as float: 0 when ``b <= 0``, 1 when ``c >= b``; a negative ``c`` is kept."""
    c, b = _c(c), _c(b)
    return (
        F.when(b <= 0, _zero())
        .when(c >= b, _one())
        .otherwise((_as_float(c) / _as_float(b)).cast("float"))
    )


def min_max_score(c: str | Column, low: str | Column, high: str | Column) -> Column:
    """Min-max score in [0, 1] for integers: 0 when ``high <= low`` or ``c <= low``, 1 when ``c >= high``."""
    c, low, high = _c(c), _c(low), _c(high)
    return (
        F.when((high <= low) | (c <= low), _zero())
        .when(c >= high, _one())
        .otherwise((_as_float(c - low) / _as_float(high - low)).cast("float"))
    )


def min_max_score_float(
    c: str | Column, low: str | Column, high: str | Column, precision: str = "float"
) -> Column:
    """Min-max score for floating-point values: as :func:`min_max_score`, and 0 when any
    argument is NaN (or NULL).

    The differences are taken in ``precision`` arithmetic ("float" or "double");
    the score is always a 32-bit float.
    """
    c, low, high = (_c(x).cast(precision) for x in (c, low, high))
    any_nan = F.isnan(c) | F.isnan(low) | F.isnan(high)
    return (
        F.when(any_nan | c.isNull() | low.isNull() | high.isNull(), _zero())
        .when((high <= low) | (c <= low), _zero())
        .when(c >= high, _one())
        .otherwise(((c - low) / (high - low)).cast("float"))
    )
