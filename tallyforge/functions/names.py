"""Column name helpers that treat dots, spaces and brackets as literal characters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a name to a top-level column reference. Column expressions are returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def as_columns(values: Iterable[ColumnOrName]) -> list[Column]:
    """Apply :func:`as_column` to each value. Reject a bare string to avoid iterating over its characters."""
    if isinstance(values, str):
        raise TypeError(f"expected a list of columns, got the string {values!r}")
    return [as_column(value) for value in values]


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Resolve case-insensitive name collisions by appending a numeric suffix, e.g. ``office (2)``."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for base in names:
        name, suffix = base, 1
        while name.lower() in seen:
            suffix += 1
            name = f"{base} ({suffix})"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
