"""Date gap filling: ensure every key has a row for every date.

Both operators fill from each key's start date through the table's maximum date. The start date is
the key's earliest non-null ``start`` value, clamped to the table's minimum date. Keys with no start
date and rows before it are dropped. Padded rows have ``is_padded`` set to true and null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column, as_columns
from tallyforge.operators.joins import skew_join
from tallyforge.plans.skew import get_shuffle_partitions

IS_PADDED = "is_padded"


def pad_dates(
    df: DataFrame, keys: Sequence[str], date_col: str, start: str
) -> DataFrame:
    """Add a row for each missing date, allowing multiple input rows per key and date.

    The ``start`` column is overwritten with its minimum for each key. Keys must not be null.
    """
    min_date, max_date = date_range(df, date_col)
    start_dates_df = (
        df.groupBy(*as_columns(keys)).agg(F.min(as_column(start)).alias(start)).dropna()
    )
    key_dates = _days(F.greatest(as_column(start), min_date), max_date)
    date_spine_df = _repartition_by_keys(start_dates_df, keys).withColumn(
        date_col, F.explode(key_dates)
    )
    existing_df = df.drop(start).withColumn(IS_PADDED, F.lit(False))
    padded_df = skew_join(
        date_spine_df, existing_df, [*keys, date_col], "left", unique="left"
    )
    return padded_df.select(
        *as_columns(df.columns), F.coalesce(IS_PADDED, F.lit(True)).alias(IS_PADDED)
    )


def fill_calendar(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    date_bounds: tuple[Column, Column],
    *,
    start: str | None = None,
) -> DataFrame:
    """Add a row for each missing date, given at most one input row per key and date.

    ``date_bounds`` is the table's :func:`date_range`. If ``start`` is omitted, each key starts at its
    earliest date. Each row is exploded to fill the gap before the next row, which avoids a join and
    lets later windows over the same keys reuse the partitioning. Group size is bounded by the date range.
    """
    min_date, max_date = date_bounds
    row_date = as_column(date_col)
    window = Window.partitionBy(*as_columns(keys)).orderBy(row_date)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_start = F.min(as_column(start or date_col)).over(unbounded_window)
    # The first row of each key also generates the dates that precede it.
    from_date = F.greatest(
        key_start, min_date, F.when(F.row_number().over(window) > 1, row_date)
    )
    to_date = F.coalesce(F.date_sub(F.lead(row_date).over(window), 1), max_date)

    ranges_df = _repartition_by_keys(df, keys).withColumn(
        "_days", F.when(key_start.isNotNull(), _days(from_date, to_date))
    )
    is_padded = F.col("_day") != row_date
    columns = {
        name: as_column(name) if name in keys else F.when(~is_padded, as_column(name))
        for name in df.columns
    }
    columns |= {date_col: F.col("_day"), IS_PADDED: is_padded}
    return ranges_df.withColumn("_day", F.explode("_days")).select(
        *(c.alias(name) for name, c in columns.items())
    )


def date_range(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """Return the minimum and maximum dates as literal columns, both null if the DataFrame is empty."""
    bounds = df.agg(
        F.unix_date(F.min(as_column(date_col))), F.unix_date(F.max(as_column(date_col)))
    ).first()
    min_date, max_date = (
        F.date_from_unix_date(F.lit(epoch_day).cast("int")) for epoch_day in bounds
    )
    return min_date, max_date


def _repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition with an explicit count, since Spark would size partitions on the data before the explode."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *as_columns(keys))


def _days(start_date: Column, end_date: Column) -> Column:
    """Return the inclusive date sequence, or null if ``start_date`` is after ``end_date``."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))
