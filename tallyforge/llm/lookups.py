"""Helpers for joining operator results back to their input rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ENTRIES = 250_000


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_lookup(
    rows: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame, n_entries: int
) -> tuple[DataFrame, Column]:
    """Left-join ``lookup_df`` and return the joined DataFrame and the struct column holding each row's match.

    ``keys`` maps each join key in ``lookup_df`` to an expression over ``rows``. The join is null-safe.
    ``n_entries`` is the number of small records in ``lookup_df``, including those nested in arrays.
    Up to ``MAX_BROADCAST_ENTRIES``, the lookup is broadcast to avoid shuffling ``rows``; above that
    threshold, both sides are shuffled.
    """
    match_column = unique_column_name(rows, "match")
    key_column = unique_column_name(rows, "key")
    match = F.col(match_column)
    # Precompute the join keys: evaluating a text hash in the join condition would shuffle the text too.
    keyed_df = rows.withColumn(
        key_column, F.struct(*(expr.alias(key) for key, expr in keys.items()))
    )
    lookup_struct_df = lookup_df.select(F.struct("*").alias(match_column))
    if n_entries <= MAX_BROADCAST_ENTRIES:
        lookup_struct_df = F.broadcast(lookup_struct_df)
    return (
        keyed_df.join(
            lookup_struct_df,
            [F.col(key_column)[key].eqNullSafe(match[key]) for key in keys],
            "left",
        ).drop(key_column),
        match,
    )
