"""Range-partition large ordered groups into slices of similar size.

A window over ``PARTITION BY key`` sorts each key's rows in a single task, which does not scale when
one key holds a third of a large table or there is no partition key. This module detects skewed
groups in a sample and splits them at evenly spaced sample rows. Other groups are not split.

Boundaries are collected as literals before the main job starts, so a row's slice depends only on
its own values and is deterministic across task retries. Any boundaries give correct results: the
sample only affects how balanced the slices are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyforge.functions.conditions import all_of
from tallyforge.functions.names import as_column, as_columns
from tallyforge.plans.ordering import (
    Order,
    SortKey,
    sorts_after,
    sort_columns,
    sort_keys,
)
from tallyforge.plans.skew import (
    CHUNKS_PER_TASK,
    get_shuffle_partitions,
    estimate_task_count,
)

SLICE = "_slice"
MAX_SLICES = 2**14

_GROUP_HASH = "_group_hash"
# A task buffers one copy of its rows per sort order.
_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_SLICE = 2000
_SAMPLES_PER_SLICE = 16
# Split a group once its size reaches this multiple of the average rows per task.
_MAX_SKEW_FACTOR = 1.5
# These types round-trip through Python as identical literals, so they are safe for predicate pushdown.
_FILTERABLE_TYPES = {"string", "boolean", "tinyint", "smallint", "int", "bigint"}

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries for a table logically sorted by the hash of ``keys``, then by the window order.

    ``key_values`` holds the split groups' values for each key that supports predicate pushdown.
    """

    keys: Sequence[str]
    order: list[SortKey]
    point_type: StructType
    points: list[Row]
    key_values: dict[str, set[Any]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column using binary search. Slice IDs are non-decreasing within each group."""
        depth = len(self.points).bit_length()
        steps = F.lit([2**level for level in reversed(range(depth - 1))]).cast(
            "array<int>"
        )

        def is_after_boundary(index: Column) -> Column:
            return sorts_after(self.order, self._position(), self._point(index))

        slice_id = F.aggregate(
            steps,
            F.lit(2 ** (depth - 1) - 1),
            lambda index, step: F.when(
                is_after_boundary(index), index + step
            ).otherwise(index - step),
            lambda index: F.when(is_after_boundary(index), index + 1).otherwise(index),
        )
        # Without the explode, Spark would search an in-memory table during planning, parsing the boundaries per row.
        hashed_df = df.withColumn(
            _GROUP_HASH, F.explode(F.array(_group_hash(self.keys)))
        )
        return hashed_df.withColumn(
            SLICE, F.when(self.in_cut_group(), slice_id).otherwise(0)
        )

    def in_cut_group(self) -> Column:
        """Return whether an assigned row's group may span slices. The key filters are pushed down to the scan."""
        has_boundary_hash = F.col(_GROUP_HASH).isin(
            sorted({point.group_hash for point in self.points})
        )
        return has_boundary_hash & all_of(
            isin_null_safe(key, values) for key, values in self.key_values.items()
        )

    def on_cut_point(self) -> Column:
        """Return whether an assigned row ties with the upper boundary of its slice."""
        return all_of(
            value.eqNullSafe(bound)
            for value, bound in zip(
                self._position(), self._point(F.col(SLICE)), strict=True
            )
        )

    def _position(self) -> list[Column]:
        return [as_column(key.name) for key in self.order]

    def _point(self, index: Column) -> list[Column]:
        """Return the fields of the boundary at ``index``. The last boundary is repeated to pad the binary tree."""
        padding = 2 ** len(self.points).bit_length() - 1 - len(self.points)
        boundaries_json = (
            "["
            + ",".join(point.json for point in self.points + self.points[-1:] * padding)
            + "]"
        )
        # Spark constant-folds the JSON into array literals.
        boundaries = F.from_json(
            F.lit(boundaries_json), ArrayType(self.point_type), _JSON_TIMESTAMP_OPTIONS
        )
        return [F.get(boundaries[key.name], index) for key in self.order]


def window_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks to use for window functions over ``n_rows`` rows."""
    return estimate_task_count(spark, n_rows, _ROWS_PER_TASK)


def find_slice_boundaries(
    df: DataFrame,
    windows: Sequence[tuple[Sequence[str], Order]],
    slices: int | None = None,
    n_rows: int | None = None,
) -> list[SliceBoundaries | None]:
    """Compute slice boundaries for each ``(keys, order)`` pair from a single count and sample of ``df``.

    Windows with no groups to split get ``None``. Set ``slices`` to force a slice count regardless
    of group sizes. Pass ``n_rows``, if known, to skip the count.
    """
    if slices == 1:
        return [None] * len(windows)
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= (0 if slices else 2 * _MIN_ROWS_PER_SLICE):
        return [None] * len(windows)
    n_tasks = max(
        get_shuffle_partitions(df.sparkSession),
        window_task_count(df.sparkSession, n_rows),
    )
    n_slices = min(
        slices or min(CHUNKS_PER_TASK * n_tasks, n_rows // _MIN_ROWS_PER_SLICE),
        MAX_SLICES,
    )
    skew_threshold = max(2 * _MIN_ROWS_PER_SLICE / n_rows, _MAX_SKEW_FACTOR / n_tasks)

    sample_size = n_slices * _SAMPLES_PER_SLICE
    sample_df = (
        df.sample(fraction=min(1.0, sample_size / n_rows), seed=0)
        .limit(2 * sample_size)
        .coalesce(1)
    )
    samples = sample_df.select(
        *(_sampled_boundary(df, keys, order) for keys, order in windows)
    ).collect()

    def build_boundaries(
        index: int, keys: Sequence[str], order: Order
    ) -> SliceBoundaries | None:
        sample = sorted((row[index] for row in samples), key=lambda point: point.place)
        points = [
            sample[slice_id * len(sample) // n_slices]
            for slice_id in range(1, n_slices)
            if sample
        ]
        if slices is None:
            group_counts = Counter(point.group_hash for point in sample)
            points = [
                point
                for point in points
                if group_counts[point.group_hash] >= skew_threshold * len(sample)
            ]
        if not points:
            return None
        values = {
            key: {point.keys[key] for point in points}
            for key in _filterable_keys(df, keys)
        }
        return SliceBoundaries(
            keys,
            _full_order(keys, order),
            df.select(*_position(keys, order)).schema,
            points,
            values,
        )

    return [build_boundaries(index, *window) for index, window in enumerate(windows)]


def isin_null_safe(key: str, values: Collection[Any]) -> Column:
    """Return whether a column's value is in ``values``, which may include null. The result is never null."""
    column = as_column(key)
    in_values = column.isin(sorted(value for value in values if value is not None))
    return (
        column.isNull() | in_values
        if None in values
        else column.isNotNull() & in_values
    )


def _filterable_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    types = dict(df.dtypes)
    return [key for key in keys if types.get(key) in _FILTERABLE_TYPES]


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*as_columns(keys)) if keys else F.lit(0)


def _full_order(keys: Sequence[str], order: Order) -> list[SortKey]:
    return [SortKey(_GROUP_HASH), *sort_keys(order)] if keys else sort_keys(order)


def _position(keys: Sequence[str], order: Order) -> list[Column]:
    return [
        _group_hash(keys).alias(_GROUP_HASH),
        *(as_column(key.name) for key in sort_keys(order)),
    ]


def _sampled_boundary(df: DataFrame, keys: Sequence[str], order: Order) -> Column:
    """Build a candidate boundary from a sampled row. ``place`` is its row number in the sample as sorted by Spark."""
    hash_order = [_group_hash(keys)] if keys else []
    sample_window = Window.partitionBy(F.spark_partition_id()).orderBy(
        *hash_order, *sort_columns(order)
    )
    return F.struct(
        F.row_number().over(sample_window).alias("place"),
        _group_hash(keys).alias("group_hash"),
        F.struct(*as_columns(_filterable_keys(df, keys))).alias("keys"),
        F.to_json(F.struct(*_position(keys, order)), _JSON_TIMESTAMP_OPTIONS).alias(
            "json"
        ),
    )
