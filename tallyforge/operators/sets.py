"""Multiset operations on DataFrames: union, difference and comparison, accounting for duplicates.

In comparisons, null equals null, NaN equals NaN and -0.0 equals 0.0.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType

from tallyforge.functions.names import as_column, as_columns
from tallyforge.functions.numbers import count_or_zero
from tallyforge.plans.skew import join_null_safe, get_shuffle_partitions

SURPLUS = "surplus"

_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame], *, by_name: bool = False) -> DataFrame:
    """Union one or more DataFrames by position, keeping duplicates and the first input's column names.

    With ``by_name``, columns are matched by name and missing columns are filled with null. Inputs
    are combined in a balanced tree, which keeps query planning fast for thousands of DataFrames.
    """
    pending_dfs = list(dfs)
    if not pending_dfs:
        raise ValueError("there are no tables to append")
    if not by_name:
        _validate_string_types(pending_dfs)

    def union_pair(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
        if right is None:
            return left
        return (
            left.unionByName(right, allowMissingColumns=True)
            if by_name
            else left.union(right)
        )

    while len(pending_dfs) > 1:
        pending_dfs = [
            union_pair(*pending_dfs[start : start + 2])
            for start in range(0, len(pending_dfs), 2)
        ]
    return pending_dfs[0]


def row_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with ``surplus`` as the left count minus the right count.

    Columns are matched by position and must have the same types. A single shuffle covers both directions.
    """
    left_types, right_types = (
        [data_type for _, data_type in df.dtypes] for df in (left, right)
    )
    if left_types != right_types:
        raise ValueError(
            f"cannot compare columns of the types {left_types} with {right_types}"
        )
    if SURPLUS in (name.lower() for name in left.columns):
        raise ValueError(f"rename the column {SURPLUS!r} before comparing")
    signed_df = left.select("*", F.lit(1).alias(SURPLUS)).union(
        right.select("*", F.lit(-1))
    )
    return (
        signed_df.groupBy(*as_columns(left.columns))
        .agg(F.sum(SURPLUS).alias(SURPLUS))
        .filter(F.col(SURPLUS) != 0)
    )


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Subtract ``right`` from ``left``, removing one copy per matching row, as in EXCEPT ALL.

    Unlike ``exceptAll``, which emits all copies of a row in one task, this splits large counts across tasks.
    """
    surplus = F.col(SURPLUS)
    surplus_df = row_differences(left, right).filter(surplus > 0)
    chunks_df = (
        surplus_df.filter(surplus > _COPIES_PER_CHUNK)
        .withColumn(
            "_to_go",
            F.explode(F.sequence(surplus, F.lit(1), F.lit(-_COPIES_PER_CHUNK))),
        )
        .repartition(
            get_shuffle_partitions(left.sparkSession),
            *as_columns(left.columns),
            "_to_go",
        )
        .withColumn(SURPLUS, F.least("_to_go", F.lit(_COPIES_PER_CHUNK)))
        .drop("_to_go")
    )
    counts_df = surplus_df.filter(surplus <= _COPIES_PER_CHUNK).union(chunks_df)
    return counts_df.withColumn(SURPLUS, F.explode(F.sequence(F.lit(1), surplus))).drop(
        SURPLUS
    )


def find_new_rows(
    batch_df: DataFrame, history_df: DataFrame, date_col: str
) -> DataFrame:
    """Return the distinct rows of ``batch_df`` that are not in ``history_df``.

    Duplicates share the same ``date_col`` value, so the history is filtered to the batch's dates.
    This enables data skipping when the history is stored in date order.
    """
    dates = [
        row[0] for row in batch_df.select(as_column(date_col)).distinct().collect()
    ]
    date_filter = as_column(date_col).isin(list(filter(None, dates))) | (
        as_column(date_col).isNull() & (None in dates)
    )
    # This join order lets Spark broadcast a small batch and avoid shuffling the history.
    duplicates_df = join_null_safe(
        history_df.filter(date_filter),
        batch_df.distinct(),
        batch_df.columns,
        "left_semi",
    )
    return join_null_safe(
        batch_df.distinct(), duplicates_df, batch_df.columns, "left_anti"
    )


def compare_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row with the unmatched row counts ``only_left`` and ``only_right``, and an ``is_equal`` flag."""
    surplus = F.col(SURPLUS)
    return row_differences(left, right).agg(
        count_or_zero(F.sum(F.greatest(surplus, F.lit(0)))).alias("only_left"),
        count_or_zero(F.sum(F.greatest(-surplus, F.lit(0)))).alias("only_right"),
        (F.count("*") == 0).alias("is_equal"),
    )


def tables_equal(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows and duplicate counts, ignoring row order."""
    return row_differences(left, right).isEmpty()


def _validate_string_types(dfs: list[DataFrame]) -> None:
    """Reject column count and string/non-string mismatches. Implicit casts would hide misordered columns."""
    column_counts = {len(df.columns) for df in dfs}
    if len(column_counts) > 1:
        raise ValueError(
            f"cannot append tables of {sorted(column_counts)} columns by position"
        )
    for fields in zip(*(df.schema for df in dfs), strict=True):
        string_flags = {
            isinstance(f.dataType, StringType)
            for f in fields
            if not isinstance(f.dataType, NullType)
        }
        if len(string_flags) > 1:
            raise ValueError(f"column {fields[0].name!r} is text in some tables only")
