"""Expressions for array literals and inline rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: list, ddl_type: str) -> Column:
    """Build a single array literal from a nested list, avoiding the JVM call that ``lit`` makes per element."""
    return F.from_json(F.lit(json.dumps(values)), ddl_type)


def inline_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build a ``select`` expression that explodes each input row into ``rows``, whose values are columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))
