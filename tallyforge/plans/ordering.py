"""Sort orders that can be reversed and used to compare two rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.labels import first_match
from tallyforge.functions.names import as_column


@dataclass(frozen=True)
class SortKey:
    """A column name and sort direction. Nulls sort first when ascending and last when descending."""

    name: str
    descending: bool = False


Order = Sequence[SortKey | str]


def desc(name: str) -> SortKey:
    """Return a descending sort key. Plain column names sort ascending."""
    return SortKey(name, descending=True)


def sort_keys(order: Order) -> list[SortKey]:
    """Normalize ``order`` to sort keys, treating plain column names as ascending."""
    if isinstance(order, str) or not order:
        raise ValueError(
            "an order is a non-empty list of column names and desc(name) keys"
        )
    return [SortKey(key) if isinstance(key, str) else key for key in order]


def sort_columns(order: Order, reverse: bool = False) -> list[Column]:
    """Return the sort expressions to pass to ``orderBy``."""
    return [
        (
            as_column(key.name).desc()
            if key.descending != reverse
            else as_column(key.name).asc()
        )
        for key in sort_keys(order)
    ]


def sorts_after(
    order: Order, left: Sequence[Column], right: Sequence[Column]
) -> Column:
    """Return whether ``left`` sorts strictly after ``right``, given each row's sort key values."""
    pairs = [
        (b, a) if key.descending else (a, b)
        for key, a, b in zip(sort_keys(order), left, right, strict=True)
    ]
    return first_match(
        ((~a.eqNullSafe(b), F.coalesce(a > b, b.isNull())) for a, b in pairs),
        default=False,
    )


def unnamed_struct(values: Sequence[Column]) -> Column:
    """Build a struct with positional field names, comparable with any other such struct of the same types."""
    return F.struct(
        *(value.alias(f"_{position}") for position, value in enumerate(values))
    )
