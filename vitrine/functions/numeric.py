"""Numeric helpers: missing-value normalisation, safe division, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing in the source; Spark treats NaN as a value, so turn it into null."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True when a double is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b, null when b is null or zero (never an error under ANSI mode)."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def whole_number(c: Column | str) -> Column:
    """A float such as 25.0 as an int, rounded half away from zero; null and NaN give null."""
    return F.round(nan_to_null(_col(c).cast("double"))).cast("int")


def to_cents(c: Column | str) -> Column:
    """Price as decimal(10,2), rounded half away from zero."""
    return _col(c).cast("decimal(10,2)")
