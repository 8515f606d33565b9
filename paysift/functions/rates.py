"""Failure flags and exactly rounded rates.

Rates are shown as percentages rounded half away from zero. Computing them on doubles
would round 1 failure in 32 (3.125%) either way depending on the engine, so the rounded
value is derived from the integer counts: round(100 * f / t, p) equals
(2 * 100 * 10^p * f + t) div (2 * t) / 10^p for non-negative counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.schemas import SETTLED_STATUSES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_status(status: Column | str = "status") -> Column:
    """Status trimmed and upper-cased, the form settled payments carry."""
    return F.upper(F.trim(_col(status)))


def is_settled(status: Column | str = "status") -> Column:
    """True when the status, trimmed and case ignored, is SUCCESS or FAILED."""
    return normalized_status(status).isin(*SETTLED_STATUSES)


def failed_flag(status: Column | str = "status") -> Column:
    """True when the (already normalised) status is exactly FAILED."""
    return _col(status) == F.lit("FAILED")


def pct(numer: Column | str, denom: Column | str, places: int = 2) -> Column:
    """100 * numer / denom rounded half away from zero to ``places`` decimals, as DOUBLE.

    Exact for non-negative integer counts; NULL when the denominator is 0 or NULL.
    """
    n = _col(numer).cast("long")
    d = _col(denom).cast("long")
    scale = 10 ** places
    scaled = F.call_function("div", F.lit(200 * scale) * n + d, F.lit(2) * d)
    return F.when(d > 0, scaled.cast("double") / F.lit(float(scale)))


def ratio(numer: Column | str, denom: Column | str) -> Column:
    """Unrounded numer / denom as DOUBLE, NULL when the denominator is 0."""
    return F.try_divide(_col(numer).cast("double"), _col(denom).cast("double"))


def sum_if(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; NULL when no such non-NULL value."""
    return F.sum(F.when(cond, _col(value)))
