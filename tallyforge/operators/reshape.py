"""Reshape DataFrames between wide and long formats: melt, pivot and crosstab."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.names import as_column, as_columns, deduplicate_names, quoted
from tallyforge.functions.numbers import count_or_zero
from tallyforge.operators.series import position, with_series_features
from tallyforge.plans.skew import join_null_safe, get_shuffle_partitions
from tallyforge.plans.workspace import materialize
from tallyforge.sources.local import create_dataframe

_CELLS_PER_CHUNK = 1000
_MAX_BROADCAST_VALUES = 100_000


class TooManyCategoriesError(ValueError):
    """A column has more values than ``spark.sql.pivotMaxValues`` allows to become columns."""


def melt(
    rows: DataFrame, columns: Sequence[str], *, key: str = "key", value: str = "value"
) -> DataFrame:
    """Unpivot ``columns`` into key-value rows, casting the values to double.

    All other columns are kept as identifiers. Rows with null values are retained.
    """
    id_cols = [name for name in rows.columns if name not in columns]
    cast_df = rows.withColumns(
        {name: as_column(name).cast("double") for name in columns}
    )
    return cast_df.unpivot(as_columns(id_cols), as_columns(columns), key, value)


def pivot_sum(
    rows: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    *,
    categories: Sequence[Any] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Group by ``keys``, pivot on ``pivot_col`` and sum ``value_col``. Empty cells are null.

    If ``categories`` is omitted, an extra pass infers them from the data, including null. Columns are
    named after their category. Name collisions (case-insensitive) get a numeric suffix: ``office (2)``.
    """
    categories = list(
        find_categories(rows, pivot_col) if categories is None else categories
    )
    output_names = deduplicate_names(
        (prefix + _category_name(category) for category in categories), taken=keys
    )
    # Spark's pivot cannot resolve names with dots or backticks, so use temporary aliases.
    key_aliases = [f"_key_{index}" for index in range(len(keys))]
    aliased_df = rows.select(*as_columns([*keys, pivot_col, value_col])).toDF(
        *key_aliases, "_across", "_value"
    )
    return (
        aliased_df.groupBy(*key_aliases)
        .pivot("_across", categories)
        .sum("_value")
        .toDF(*keys, *output_names)
    )


def find_categories(rows: DataFrame, column: str) -> list[Any]:
    """Return the column's distinct values in ascending order, raising if they exceed the pivot limit."""
    limit = int(rows.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = (
        rows.select(as_column(column))
        .distinct()
        .orderBy(as_column(column))
        .take(limit + 1)
    )
    if len(distinct_rows) > limit:
        raise TooManyCategoriesError(
            f"{column!r} has more than {limit} values; see spark.sql.pivotMaxValues"
        )
    return [row[0] for row in distinct_rows]


class Sheet(NamedTuple):
    """A wide table with an ``index`` mapping each pivot value to its ``sheet`` number and ``column_name``."""

    number: int
    table: DataFrame
    index: DataFrame


class Crosstab:
    """A contingency table of two columns, treating null as a category.

    The counts are materialized once and reused for both the wide and long formats.
    """

    def __init__(
        self, rows: DataFrame, group_col: str, pivot_col: str, *, count: str = "n_rows"
    ):
        self._down = group_col
        self._across = pivot_col
        self._count = count
        self._cells = materialize(
            rows.groupBy(*as_columns([group_col, pivot_col])).agg(
                F.count("*").alias(count)
            ),
            "cells",
        )
        categories_df = materialize(
            self._cells.select(as_column(pivot_col)).distinct(), "categories"
        )
        self._n_values = categories_df.count()
        self._numbered = with_series_features(
            categories_df, [], [pivot_col], {"_number": position()}
        )

    def wide(self) -> Iterator[Sheet]:
        """Yield sheets with one row per ``group_col`` value and one column per ``pivot_col`` value.

        Each sheet holds up to ``spark.sql.pivotMaxValues`` pivot values.
        Any remaining values continue in additional sheets.
        """
        max_values = int(self._cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        for sheet_number, start in enumerate(
            range(0, max(self._n_values, 1), max_values), start=1
        ):
            batch = self._numbered.filter(
                F.col("_number").between(start + 1, start + max_values)
            ).collect()
            yield self._sheet(
                sheet_number,
                [value for value, _ in sorted(batch, key=lambda row: row["_number"])],
            )

    def long(self) -> DataFrame:
        """Return one row per combination, filling missing counts with 0. Supports any cardinality.

        For each ``group_col`` value, the category numbers of ``pivot_col`` are generated in bounded
        chunks, then used as the join key to look up the category values.
        """
        group_col = as_column(self._down)
        pivot_col = as_column(self._across)
        lookup_df = self._numbered
        n_values = self._n_values
        chunk_starts = F.sequence(
            F.lit(1), F.lit(max(n_values, 1)), F.lit(_CELLS_PER_CHUNK)
        )
        chunk_end = F.least(F.col("_first") + (_CELLS_PER_CHUNK - 1), F.lit(n_values))
        grid_df = (
            self._cells.select(group_col)
            .distinct()
            .withColumn("_first", F.explode(chunk_starts))
            .repartition(
                get_shuffle_partitions(self._cells.sparkSession), group_col, "_first"
            )
            .select(
                group_col, F.explode(F.sequence("_first", chunk_end)).alias("_number")
            )
        )
        # Broadcast small lookups: a low-cardinality join key would limit a shuffle join's parallelism.
        pairs_df = grid_df.join(
            F.broadcast(lookup_df) if n_values <= _MAX_BROADCAST_VALUES else lookup_df,
            "_number",
        )
        joined_df = join_null_safe(
            pairs_df.select(group_col, pivot_col),
            self._cells,
            [self._down, self._across],
            "left",
        )
        return joined_df.withColumn(self._count, count_or_zero(self._count))

    def _sheet(self, sheet_number: int, values: list[Any]) -> Sheet:
        pivoted_df = pivot_sum(
            self._cells, [self._down], self._across, self._count, categories=values
        )
        group_col, *count_cols = map(quoted, pivoted_df.columns)
        filled_df = pivoted_df.selectExpr(
            group_col, *(f"coalesce({column}, 0L) AS {column}" for column in count_cols)
        )
        index_rows = [
            (value, sheet_number, name)
            for value, name in zip(values, pivoted_df.columns[1:], strict=True)
        ]
        schema = (
            StructType([self._cells.schema[1]])
            .add("sheet", "integer")
            .add("column_name", "string")
        )
        return Sheet(
            sheet_number,
            filled_df,
            create_dataframe(pivoted_df.sparkSession, index_rows, schema),
        )


def _category_name(category: Any) -> str:
    return "(null)" if category is None else str(category) or "(empty)"
