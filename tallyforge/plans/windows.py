"""Window functions over groups of any size.

Each result combines a standard window within the row's slice with a summary of the group's other
slices. Summaries are pre-aggregated map-side, and only for groups that were split, so there are at
most two per boundary regardless of table size. The table itself is shuffled once. If no group is
split, this reduces to a standard window.
Task count scales with table size to limit the rows per task.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyforge.functions.names import as_columns
from tallyforge.plans.ordering import Order, sort_columns, sort_keys
from tallyforge.plans.skew import (
    join_null_safe,
    get_shuffle_partitions,
    repartition_by_keys,
    with_salt,
)
from tallyforge.plans.slices import (
    SLICE,
    SliceBoundaries,
    find_slice_boundaries,
    isin_null_safe,
    window_task_count,
)

MAX_BROADCAST_VALUES = 4_000_000

_SALT = "_tie_salt"
_FROM_END = "_from_end"
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

Aggregate = Callable[[Column], Column]


class SlicedWindow:
    """Builder for the within-slice and cross-slice expressions that make up a feature.

    Methods register an expression and return a reference to the column that will hold its result.
    Cross-slice results are null for a group contained in a single slice.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order: Order,
        boundaries: SliceBoundaries | None,
        spread_ties: bool,
    ):
        self._keys = list(keys)
        self._slicing = boundaries
        self._spread_ties = spread_ties
        self.is_cut = boundaries is not None
        self.order = sort_keys(order)

        slice_window = Window.partitionBy(
            *as_columns([*keys, SLICE, _SALT] if self.is_cut else keys)
        )
        self.forward = slice_window.orderBy(*sort_columns(order))
        self.backward = slice_window.orderBy(*sort_columns(order, reverse=True))
        self._slices = Window.partitionBy(*as_columns(keys)).orderBy(SLICE)

        self._names = (f"_part_{index}" for index in itertools.count())
        self._local: dict[str, Column] = {}
        self._summaries: dict[str, Column] = {}
        self._edges: dict[bool, dict[str, tuple[Column, int]]] = {}
        self._carried: dict[str, Column] = {}

    def local(self, window_expr: Column) -> Column:
        """Register a within-slice window expression over ``forward`` or ``backward``."""
        return self._register(self._local, window_expr)

    @cached_property
    def place(self) -> Column:
        """The 1-based row number within the slice."""
        return self.local(F.row_number().over(self.forward))

    @cached_property
    def place_from_end(self) -> Column:
        """The 1-based row number from the end of the slice, computed without a second sort."""
        return (
            self.local(F.count("*").over(self.forward.rowsBetween(*_UNBOUNDED_FRAME)))
            - self.place
            + 1
        )

    @cached_property
    def n_ties(self) -> Column:
        """The number of rows in the group with the same sort key values, including the current row."""
        local_ties = self.local(
            F.count("*").over(
                self.forward.rangeBetween(Window.currentRow, Window.currentRow)
            )
        )
        if not (self.is_cut and self._spread_ties):
            return local_ties
        slice_size = self._register(
            self._carried, self._register(self._summaries, F.count("*"))
        )
        return F.when(_in_tie_slice(), slice_size).otherwise(local_ties)

    def earlier(self, slice_agg: Column, combine: Aggregate = F.sum) -> Column:
        """Aggregate each preceding slice and combine the results from farthest to nearest."""
        return self._carry(
            slice_agg, combine, self._slices.rowsBetween(Window.unboundedPreceding, -1)
        )

    def later(self, slice_agg: Column, combine: Aggregate = F.sum) -> Column:
        """Aggregate each following slice and combine the results from farthest to nearest."""
        descending_window = self._slices.orderBy(F.desc(SLICE))
        return self._carry(
            slice_agg,
            combine,
            descending_window.rowsBetween(Window.unboundedPreceding, -1),
        )

    def total(self, additive_agg: Column) -> Column:
        """Compute a sum or count over the row's whole group."""
        return F.coalesce(
            self._carry(
                additive_agg, F.sum, self._slices.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            self.local(additive_agg.over(self.forward.rowsBetween(*_UNBOUNDED_FRAME))),
        )

    def neighbours(self, value: Column, count: int, after: bool = False) -> Column:
        """Return up to ``count`` values preceding (or following) the slice, nearest first. Requires ``is_cut``."""
        name = next(self._names)
        self._edges.setdefault(after, {})[name] = (value, count)
        # Slices are non-empty, so the nearest `count` slices contain the nearest `count` rows.
        cross_slice_window = (
            self._slices.orderBy(F.desc(SLICE)) if after else self._slices
        )
        edge_arrays = F.collect_list(name).over(
            cross_slice_window.rowsBetween(-count, -1)
        )
        return self._register(
            self._carried, F.slice(F.flatten(F.reverse(edge_arrays)), 1, count)
        )

    def answer(self, df: DataFrame, source: DataFrame, n_tasks: int = 1) -> DataFrame:
        """Add the registered result columns to ``df``, computing slice summaries from ``source``."""
        if not self.is_cut:
            return repartition_by_keys(df, self._keys, n_tasks).withColumns(self._local)
        sliced_df = self._slice(df)
        split_groups_df = (sliced_df if source is df else self._slice(source)).filter(
            self._slicing.in_cut_group()
        )
        cross_slice_df = self._summarise(
            split_groups_df.withColumn(_SALT, F.lit(0))
        ).select(
            *as_columns(self._keys),
            SLICE,
            *(column.alias(name) for name, column in self._carried.items()),
        )
        n_edge_values = sum(
            count for edge in self._edges.values() for _, count in edge.values()
        )
        can_broadcast = (
            2
            * len(self._slicing.points)
            * (len(cross_slice_df.columns) + n_edge_values)
            <= MAX_BROADCAST_VALUES
        )
        windowed_df = self._deal(self._salt(sliced_df), n_tasks).withColumns(
            self._local
        )
        return join_null_safe(
            windowed_df,
            cross_slice_df,
            [*self._keys, SLICE],
            "left",
            broadcast=can_broadcast,
        )

    def _register(self, registry: dict[str, Column], column: Column) -> Column:
        name = next(self._names)
        registry[name] = column
        return F.col(name)

    def _carry(
        self, slice_agg: Column, combine: Aggregate, frame: WindowSpec
    ) -> Column:
        if not self.is_cut:
            return F.lit(None)
        return self._register(
            self._carried,
            combine(self._register(self._summaries, slice_agg)).over(frame),
        )

    def _slice(self, df: DataFrame) -> DataFrame:
        sliced_df = self._slicing.assign(df)
        if not self._spread_ties:
            return sliced_df
        return sliced_df.withColumn(
            SLICE, F.col(SLICE) * 2 + self._slicing.on_cut_point().cast("int")
        )

    def _salt(self, df: DataFrame) -> DataFrame:
        if not self._spread_ties:
            return df.withColumn(_SALT, F.lit(0))
        return with_salt(
            df,
            _SALT,
            F.when(_in_tie_slice(), get_shuffle_partitions(df.sparkSession)).otherwise(
                1
            ),
        )

    def _deal(self, df: DataFrame, n_tasks: int) -> DataFrame:
        """Assign each group's slices to partitions round-robin. Hash partitioning would overload some tasks."""
        if n_tasks == 1:
            return df
        # Keys that are equal under a collation can have different hashes.
        hash_keys = [
            key
            for key, dtype in df.select(*as_columns(self._keys)).dtypes
            if " collate " not in dtype
        ]
        start_partition = F.hash(*as_columns(hash_keys), _SALT).cast("bigint")
        partition_id = F.pmod(
            start_partition + F.shiftright(SLICE, int(self._spread_ties)), n_tasks
        ).cast("int")
        # Storing the partition ID in the salt column makes it a window partition key, avoiding another shuffle.
        assigned_df = df.withColumn(_SALT, partition_id)
        if len(hash_keys) < len(self._keys):
            return repartition_by_keys(assigned_df, [*self._keys, _SALT], n_tasks)
        return assigned_df.repartitionById(n_tasks, _SALT)

    def _summarise(self, df: DataFrame) -> DataFrame:
        slice_keys = [*as_columns(self._keys), SLICE]
        agg_dfs = [self._edge_values(df, after) for after in self._edges]
        if self._summaries:
            agg_dfs.append(
                df.groupBy(*slice_keys).agg(
                    *(c.alias(name) for name, c in self._summaries.items())
                )
            )
        summary_df = agg_dfs.pop() if agg_dfs else df.select(*slice_keys).limit(0)
        for agg_df in agg_dfs:
            summary_df = join_null_safe(
                summary_df, agg_df, [*self._keys, SLICE], "inner"
            )
        return summary_df

    def _edge_values(self, df: DataFrame, after: bool) -> DataFrame:
        """Collect each slice's edge values for adjacent slices. Spark applies the limit before the shuffle."""
        edge_specs = self._edges[after]
        edge_df = df.withColumn(
            _FROM_END, F.row_number().over(self.forward if after else self.backward)
        )
        edge_df = edge_df.filter(
            F.col(_FROM_END) <= max(count for _, count in edge_specs.values())
        )
        agg_exprs = [
            F.sort_array(F.collect_list(F.struct(_FROM_END, value.alias("value"))))[
                "value"
            ].alias(name)
            for name, (value, _) in edge_specs.items()
        ]
        return edge_df.groupBy(*as_columns(self._keys), SLICE).agg(*agg_exprs)


Feature = Callable[[SlicedWindow], Column]


class WindowStep(NamedTuple):
    """Features that share the same partition keys and sort order.

    Rows that tie in ``order`` always share a slice. With ``spread_ties``, ties frequent enough to
    fall on a boundary get a dedicated slice that is salted across all tasks. This is only valid
    for features that return the same value for tied rows.
    """

    keys: Sequence[str]
    order: Order
    features: Mapping[str, Feature]
    spread_ties: bool = False


def with_windows(
    df: DataFrame,
    *steps: WindowStep,
    source: DataFrame | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add one column per feature of each step.

    The table is counted and sampled once for all steps. If the steps share a partition key, only
    rows in skewed groups are reshuffled for each step. All other rows are shuffled once.

    ``source`` is a cheaper-to-compute DataFrame with the same rows, used for boundaries and summaries.
    ``slices=1`` skips the count and skew detection, and lets Spark choose the number of tasks.
    Use it when group size has a known bound, such as one row per calendar day.
    """
    source = df if source is None else source
    n_rows = 0 if slices == 1 else source.count()
    n_tasks = window_task_count(df.sparkSession, n_rows)
    step_bounds = find_slice_boundaries(
        source, [(step.keys, step.order) for step in steps], slices, n_rows
    )

    def apply_steps(
        subset_df: DataFrame, step_bounds: Sequence[SliceBoundaries | None]
    ) -> DataFrame:
        partition_keys: set[str] = set()
        for step, bounds in zip(steps, step_bounds, strict=True):
            reuse_partitioning = (
                not bounds and bool(partition_keys) and partition_keys <= set(step.keys)
            )
            if not reuse_partitioning:
                partition_keys = set() if bounds else set(step.keys)
            window = SlicedWindow(step.keys, step.order, bounds, step.spread_ties)
            feature_cols = {
                name: feature(window) for name, feature in step.features.items()
            }
            result_df = window.answer(
                subset_df, source, 1 if reuse_partitioning else n_tasks
            ).withColumns(feature_cols)
            subset_df = result_df.select(
                *as_columns(dict.fromkeys([*subset_df.columns, *feature_cols]))
            )
        return subset_df

    active_bounds = [bounds for bounds in step_bounds if bounds]
    shared_keys = [
        key
        for bounds in active_bounds
        for key in bounds.key_values
        if all(key in step.keys for step in steps)
    ]
    if len(steps) == 1 or not shared_keys:
        return apply_steps(df, step_bounds)
    is_skewed = isin_null_safe(
        shared_keys[0],
        {
            value
            for bounds in active_bounds
            for value in bounds.key_values[shared_keys[0]]
        },
    )
    return apply_steps(df.filter(~is_skewed), [None] * len(steps)).union(
        apply_steps(df.filter(is_skewed), step_bounds)
    )


def _in_tie_slice() -> Column:
    return F.col(SLICE) % 2 == 1
