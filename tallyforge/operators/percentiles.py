"""Scalable exact and approximate percentiles.

Spark's ``percentile`` collects all distinct values of a group in one task. This module derives exact
percentiles from distributed ranks instead. Null, NaN and infinite values are always excluded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyforge.functions.labels import first_match
from tallyforge.functions.literals import constant_array, inline_rows
from tallyforge.functions.names import as_column, as_columns
from tallyforge.functions.numbers import finite, is_finite
from tallyforge.operators.ranks import rank, with_ranks
from tallyforge.operators.series import running_sum, series_sum, with_series_features
from tallyforge.plans.workspace import materialize

MAX_SAMPLED_ROWS = 2_000_000
MAX_VALUES_PER_TASK = 1_000_000
_SKETCH_ACCURACY = 2000

PositionFn = Callable[[float, int], float]


def interpolated(percent: float, n_values: int) -> float:
    """Return a percentile's zero-based fractional position in the sorted values, matching NumPy's default."""
    return (n_values - 1) * percent / 100


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics for a column's finite values. Undefined statistics are ``None``."""

    count: int
    mean: float | None
    stddev: float | None
    min: float | None
    max: float | None
    percentiles: dict[float, float | None]


@dataclass(frozen=True)
class _PercentileSearch:
    """Target positions in a sorted column and the ascending value ranges (brackets) likely to contain them."""

    positions: list[int]
    brackets: list[tuple[float, float]]

    def condensed(self, value: Column) -> Column:
        """Replace values outside the brackets with one sentinel per gap, preserving sort order."""
        if not self.brackets:
            return value
        lower_sentinel, *caps = self._markers()
        rules = [
            (value >= low, F.least(value, F.lit(cap)))
            for (low, _), cap in zip(self.brackets, caps, strict=True)
        ]
        return first_match([*reversed(rules), (value.isNotNull(), lower_sentinel)])

    def is_true_value(self, value: float) -> bool:
        """Return whether a condensed value is an actual data value rather than a gap sentinel."""
        return not self.brackets or any(
            low <= value <= high for low, high in self.brackets
        )

    def _markers(self) -> list[float]:
        lower_sentinel = math.nextafter(self.brackets[0][0], -math.inf)
        return [
            lower_sentinel,
            *(math.nextafter(high, math.inf) for _, high in self.brackets),
        ]


def summarise_columns(
    rows: DataFrame,
    columns: Sequence[str],
    percents: Sequence[float],
    *,
    locate: PositionFn = interpolated,
) -> dict[str, ColumnSummary]:
    """Compute summary statistics and exact percentiles per column in two scans with minimal shuffling.

    The first scan also estimates a narrow bracket around each percentile. The second counts each
    distinct value inside the brackets and only totals the gaps between them, leaving under 1% of
    the values to rank per percentile. If a bracket misses its percentile, all values in that
    column are ranked as a fallback.

    ``locate`` overrides how a percentile maps to a position. Positions past the last value yield ``None``.
    """
    _validate_percents(percents)
    sample_fraction = min(1.0, MAX_SAMPLED_ROWS / max(rows.count(), 1))
    # Three times the sketch's maximum error, plus five standard errors of the sample median.
    rank_margin = 3 / _SKETCH_ACCURACY + 2.5 * math.sqrt(
        (1 - sample_fraction) / MAX_SAMPLED_ROWS
    )
    tagged_df = rows.withColumn("_is_sampled", F.rand(0) < sample_fraction)
    stats_row = tagged_df.agg(
        *(_summary_aggregate(name, percents, rank_margin) for name in columns)
    ).first()
    col_stats = dict(zip(columns, stats_row, strict=True))

    searches = {
        name: _plan_search(stats, [locate(p, stats.n) for p in percents])
        for name, stats in col_stats.items()
    }
    max_count = max(stats.n for stats in col_stats.values())
    results = _find_values_at_positions(
        rows, searches, max_count * 3 * rank_margin * len(percents)
    )
    retry_cols = [
        name
        for name, search in searches.items()
        if not all(map(search.is_true_value, results[name].values()))
    ]
    if retry_cols:
        results |= _find_values_at_positions(
            rows,
            {name: replace(searches[name], brackets=[]) for name in retry_cols},
            max_count,
        )

    summaries = {}
    for name, stats in col_stats.items():
        values_by_position = results[name] | {0: stats.min, stats.n - 1: stats.max}
        percentiles = {
            percent: _interpolate(values_by_position, locate(percent, stats.n))
            for percent in percents
        }
        summaries[name] = ColumnSummary(
            stats.n, stats.mean, stats.stddev, stats.min, stats.max, percentiles
        )
    return summaries


def group_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percents: Sequence[float]
) -> DataFrame:
    """Compute ``n_values`` and an exact ``percentiles`` array per group, for any number and size of groups."""
    _validate_percents(percents)
    values_df = rows.filter(is_finite(value)).select(
        *as_columns(keys), as_column(value).cast("double").alias("_value")
    )
    ranked_df = with_ranks(
        values_df, keys, "_value", {"_rank": rank(), "n_values": series_sum(F.lit(1))}
    )

    def get_value_at(position: Column) -> Column:
        """Return the largest value whose zero-based rank is at most ``position``."""
        return F.max(F.when(F.col("_rank") - 1 <= position, F.col("_value")))

    def interpolate(percent: float) -> Column:
        position = (F.col("n_values") - 1) * percent / 100
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked_df.groupBy(*as_columns(keys), "n_values").agg(
        F.array(*map(interpolate, percents)).alias("percentiles")
    )


def approximate_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[float],
    *,
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute an ``estimate`` and the exact ``n_values`` per group and ``percentile`` in one pass.

    Each estimate is an actual value from the group, with a rank error of at most ``rank_error`` times
    ``n_values``. Percentiles 0 and 100 are the exact min and max.
    """
    _validate_percents(percents)
    column = as_column(value)
    sketch = F.percentile_approx(
        column, [percent / 100 for percent in percents], round(1 / rank_error)
    )
    grouped = rows.filter(is_finite(value)).groupBy(*as_columns(keys))
    stats_df = grouped.agg(
        F.count("*").alias("n_values"),
        F.min(column).alias("_min"),
        F.max(column).alias("_max"),
        sketch.alias("_all"),
    )
    endpoints = {0: F.col("_min"), 100: F.col("_max")}
    estimates = (
        {"percentile": p, "estimate": endpoints.get(p, F.col("_all")[i])}
        for i, p in enumerate(percents)
    )
    return stats_df.select(*as_columns(keys), "n_values", inline_rows(estimates))


def _validate_percents(percents: Sequence[float]) -> None:
    if not percents or not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(
            f"percents must be one or more numbers from 0 to 100, got {percents}"
        )


def _finite_double(name: str) -> Column:
    return finite(as_column(name).cast("double"))


def _summary_aggregate(name: str, percents: Sequence[float], reach: float) -> Column:
    value = _finite_double(name)
    bounds = [
        min(1.0, max(0.0, percent / 100 + sign * reach))
        for percent in sorted(percents)
        for sign in (-1, 1)
    ]
    return F.struct(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.percentile_approx(
            F.when(F.col("_is_sampled"), value), bounds, _SKETCH_ACCURACY
        ).alias("bracket_ends"),
    )


def _plan_search(stats: Row, positions: Sequence[float]) -> _PercentileSearch:
    """Plan a search, skipping the known min and max. Small inputs get no brackets, as they would span under one row."""
    neighbours = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    bounds = (
        stats.bracket_ends if stats.bracket_ends and stats.n >= _SKETCH_ACCURACY else []
    )
    brackets = list(zip(bounds[::2], bounds[1::2], strict=True))
    return _PercentileSearch(
        sorted(position for position in neighbours if 0 < position < stats.n - 1),
        brackets,
    )


def _find_values_at_positions(
    rows: DataFrame, searches: Mapping[str, _PercentileSearch], max_count: float
) -> dict[str, dict[int, float]]:
    """Return condensed values at the target positions. ``max_count`` is the most values a column may need ranked."""
    condensed = F.array(
        *(search.condensed(_finite_double(name)) for name, search in searches.items())
    )
    counts_df = (
        rows.select(F.posexplode(condensed).alias("column", "value"))
        .dropna()
        .groupBy("column", "value")
        .count()
    )
    fits_single_task = max_count <= MAX_VALUES_PER_TASK
    ranked_df = with_series_features(
        counts_df if fits_single_task else materialize(counts_df, "value-counts"),
        ["column"],
        ["value"],
        {"up_to": running_sum("count")},
        slices=1 if fits_single_task else None,
    )
    targets = F.get(
        constant_array(
            [search.positions for search in searches.values()], "array<array<bigint>>"
        ),
        "column",
    )
    matches = F.filter(
        targets,
        lambda position: position.between(
            F.col("up_to") - F.col("count"), F.col("up_to") - 1
        ),
    )

    names = list(searches)
    results = {name: {} for name in searches}
    for col_index, position, value in ranked_df.select(
        "column", F.explode(matches), "value"
    ).collect():
        results[names[col_index]][position] = value
    return results


def _interpolate(values: Mapping[int, float | None], position: float) -> float | None:
    lower = values.get(math.floor(position))
    upper = values.get(math.ceil(position))
    return (
        None
        if lower is None or upper is None
        else lower + (upper - lower) * (position % 1)
    )
