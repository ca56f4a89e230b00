"""Window features for ordered series: row numbers, lag/lead, running and rolling aggregates, and null filling.

Results match the equivalent SQL window functions, but scale to series of any length,
including one that spans the whole table::

    with_series_features(
        quotes, ["ticker"], ["trade_date", "quote_id"],
        {"last_price": lag("price"), "ma20": rolling_mean("price", 20)},
    )
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.arrays import array_sum
from tallyforge.functions.names import ColumnOrName, as_column
from tallyforge.functions.numbers import null_safe_add, count_or_zero
from tallyforge.plans.ordering import Order, unnamed_struct
from tallyforge.plans.windows import Feature, SlicedWindow, WindowStep, with_windows


def with_series_features(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    features: Mapping[str, Feature],
    *,
    source: DataFrame | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add feature columns, partitioning by ``keys``. With no keys, the whole table is one series.

    Null keys form their own group. End ``order`` with a unique tiebreaker, since the order of tied
    rows is nondeterministic. See :func:`tallyforge.plans.windows.with_windows` for the other options.
    """
    return with_windows(
        rows, WindowStep(keys, order, features), source=source, slices=slices
    )


def position() -> Feature:
    """Return the 1-based row number within the series."""
    return lambda window: count_or_zero(window.earlier(F.count("*"))) + window.place


def reverse_row_number() -> Feature:
    """Return the 1-based row number counted from the end of the series."""
    return (
        lambda window: count_or_zero(window.later(F.count("*"))) + window.place_from_end
    )


def lag(value: ColumnOrName, offset: int = 1) -> Feature:
    """Return the value ``offset`` rows before the current row, or null if there is no such row."""
    column = as_column(value)
    _require_positive("offset", offset)

    def build(window: SlicedWindow) -> Column:
        local_lag = window.local(F.lag(column, offset).over(window.forward))
        if not window.is_cut:
            return local_lag
        edge_index = offset - window.place
        return F.when(edge_index < 0, local_lag).otherwise(
            F.get(window.neighbours(column, offset), edge_index)
        )

    return build


def lead(value: ColumnOrName, offset: int = 1) -> Feature:
    """Return the value ``offset`` rows after the current row, or null if there is no such row."""
    column = as_column(value)
    _require_positive("offset", offset)

    def build(window: SlicedWindow) -> Column:
        local_lead = window.local(F.lead(column, offset).over(window.forward))
        if not window.is_cut:
            return local_lead
        edge_index = (offset - window.place_from_end).try_cast("int")
        edge_value = F.get(window.neighbours(column, offset, after=True), edge_index)
        return F.when(edge_index >= 0, edge_value).otherwise(local_lead)

    return build


def running_sum(value: ColumnOrName) -> Feature:
    """Return the cumulative sum through the current row, ignoring nulls."""
    total = F.sum(as_column(value))

    def build(window: SlicedWindow) -> Column:
        frame = window.forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return null_safe_add(window.earlier(total), window.local(total.over(frame)))

    return build


def rolling_sum(value: ColumnOrName, n_rows: int) -> Feature:
    """Return the sum over the current row and up to ``n_rows - 1`` preceding rows.

    Nulls count towards the frame size but not the sum. ``value`` must have an integer or floating-point type.
    """
    # Adding a bigint zero widens the value to SUM's result type.
    column = as_column(value) + F.lit(0).cast("bigint")
    _require_positive("n_rows", n_rows)

    def build(window: SlicedWindow) -> Column:
        local_sum = window.local(
            F.sum(column).over(
                window.forward.rowsBetween(1 - n_rows, Window.currentRow)
            )
        )
        if n_rows == 1 or not window.is_cut:
            return local_sum
        n_missing = n_rows - window.place
        edge_sum = array_sum(
            F.slice(
                window.neighbours(column, n_rows - 1),
                1,
                F.greatest(n_missing, F.lit(0)),
            )
        )
        return F.when(n_missing <= 0, local_sum).otherwise(
            null_safe_add(edge_sum, local_sum)
        )

    return build


def rolling_mean(value: ColumnOrName, n_rows: int) -> Feature:
    """Return the mean over the current row and up to ``n_rows - 1`` preceding rows, ignoring nulls."""
    total = rolling_sum(as_column(value).cast("double"), n_rows)
    count = rolling_sum(as_column(value).isNotNull().cast("int"), n_rows)
    return lambda window: F.try_divide(total(window), count(window))


def series_sum(value: ColumnOrName) -> Feature:
    """Return the sum of the whole series for each row."""
    return lambda window: window.total(F.sum(as_column(value)))


def series_mean(value: ColumnOrName) -> Feature:
    """Return the mean of the whole series for each row."""
    column = as_column(value)
    return lambda window: F.try_divide(
        window.total(F.sum(column)), window.total(F.count(column))
    )


def fill_forward(value: ColumnOrName, *, include_current: bool = True) -> Feature:
    """Return the last non-null value at or before the current row, across gaps of any length."""
    column = as_column(value)

    def build(window: SlicedWindow) -> Column:
        frame = window.forward.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        cross_slice_value = window.earlier(
            _boundary_non_null(window, column, last=True), _last_non_null
        )
        return F.coalesce(
            window.local(_last_non_null(column).over(frame)), cross_slice_value
        )

    return build


def fill_backward(value: ColumnOrName) -> Feature:
    """Return the first non-null value at or after the current row, across gaps of any length."""
    column = as_column(value)

    def build(window: SlicedWindow) -> Column:
        # A frame that ends at UNBOUNDED FOLLOWING takes quadratic time, so reverse the sort order instead.
        frame = window.backward.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cross_slice_value = window.later(
            _boundary_non_null(window, column, last=False), _last_non_null
        )
        return F.coalesce(
            window.local(_last_non_null(column).over(frame)), cross_slice_value
        )

    return build


def days_since(event: Column, date_col: ColumnOrName) -> Feature:
    """Return the calendar days since the last preceding row where ``event`` is true, excluding the current row."""
    last_event_date = fill_forward(
        F.when(event, as_column(date_col)), include_current=False
    )
    return lambda window: F.datediff(as_column(date_col), last_event_date(window))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _boundary_non_null(window: SlicedWindow, value: Column, last: bool) -> Column:
    """Build an aggregate that returns the first or last non-null value of a slice."""
    descending = window.order[0].descending
    if any(key.descending != descending for key in window.order):
        raise ValueError(
            "filling needs an order whose keys all have the same direction"
        )
    sort_key = F.when(
        value.isNotNull(), unnamed_struct([as_column(key.name) for key in window.order])
    )
    return (
        F.max_by(value, sort_key) if last != descending else F.min_by(value, sort_key)
    )


def _require_positive(name: str, number: int) -> None:
    if number < 1:
        raise ValueError(f"{name} must be at least 1, got {number}")
