"""Arithmetic helpers that handle nulls, NaN and infinities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite, or null for null input. NaN is false because Spark orders it above infinity."""
    column = as_column(value)
    return (column > -math.inf) & (column < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns with SQL SUM semantics: ignore a null operand, and return null only if both are null."""
    return F.coalesce(left + right, left, right)


def count_or_zero(count: ColumnOrName) -> Column:
    """Return the count as a bigint, replacing null with 0."""
    return F.coalesce(as_column(count), F.lit(0).cast("bigint"))


def divide_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if the divisor is zero or either operand is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))


def percent_text(percent: ColumnOrName, width: int = 5) -> Column:
    """Format a percentage for reports, rounded half up and right-aligned, e.g. ``'   13%'``."""
    rounded = F.round(as_column(percent)).cast("bigint")
    return F.when(rounded.isNotNull(), F.format_string(f"%{width}d%%", rounded))
