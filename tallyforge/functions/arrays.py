"""Statistics of array columns, computed in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_column
from tallyforge.functions.numbers import is_finite


def filter_finite(values: ColumnOrName) -> Column:
    """Return the finite, non-null elements, treating a null array as empty."""
    return F.coalesce(F.filter(as_column(values), is_finite), F.array())


def array_sum(values: ColumnOrName) -> Column:
    """Sum the non-null elements, preserving the element type. Return null if there are none."""
    non_null = F.array_compact(as_column(values))
    return F.aggregate(
        F.slice(non_null, 2, F.size(non_null)),
        F.get(non_null, 0),
        lambda acc, x: acc + x,
    )


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of the finite, non-null elements as a double, or null if there are none."""
    finite_values = filter_finite(values)
    return F.try_divide(
        F.aggregate(finite_values, F.lit(0.0), lambda acc, x: acc + x),
        F.size(finite_values),
    )
