"""Map values to labels or codes with CASE expressions instead of Python UDFs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_column


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the result of the first matching rule, or ``default``. Null conditions are treated as false."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values by exact match against ``mapping``. The output type may differ from the input type.

    Unmapped values, including null, fall back to ``default``, which can be a literal or a column.
    """
    column = as_column(value)
    return first_match(
        ((column.eqNullSafe(old), new) for old, new in mapping.items()), default
    )


def replace_values(value: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Replace values found in ``mapping``, leaving all others unchanged."""
    return recode(value, mapping, default=as_column(value))
