"""Predicates over multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_columns


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return true where all columns are non-null. Empty strings count as non-null."""
    return all_of(column.isNotNull() for column in as_columns(columns))
