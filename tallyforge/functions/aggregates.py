"""Aggregate functions that handle constant and empty groups safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_column


def pearson_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over non-null pairs, or null where ``corr`` would divide by zero."""
    x, y = as_column(x), as_column(y)
    stddev_product = _stddev_or_null(F.when(y.isNotNull(), x)) * _stddev_or_null(
        F.when(x.isNotNull(), y)
    )
    coefficient = F.try_divide(F.covar_pop(x, y), stddev_product)
    return F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient)


def _stddev_or_null(value: Column) -> Column:
    """Return the population stddev, or null for a constant. Compare min and max, as variance can round to just above 0."""
    return F.when(F.min(value) < F.max(value), F.stddev_pop(value))
