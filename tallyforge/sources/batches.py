"""Helpers for processing a backlog in batches."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column

_MONTHS_PER_PERIOD = {"year": 12, "month": 1}


def split_by_period(
    df: DataFrame, time_col: str, period: Literal["year", "month"]
) -> list[DataFrame]:
    """Split ``df`` into one batch per non-empty calendar period, oldest first, then one for any null timestamps.

    Each batch is a time range filter on ``df`` that is pushed down to the scan. An empty input yields
    a single empty batch.
    """
    timestamp = as_column(time_col)
    period_start = F.unix_date(F.trunc(timestamp.cast("date"), period))
    start_days = [row[0] for row in df.select(period_start).distinct().collect()] or [
        None
    ]

    def filter_to_period(start_day: int | None) -> DataFrame:
        if start_day is None:
            return df.filter(timestamp.isNull())
        start_date = F.date_from_unix_date(F.lit(start_day))
        start, end = (
            F.add_months(start_date, n).cast(df.schema[time_col].dataType)
            for n in (0, _MONTHS_PER_PERIOD[period])
        )
        return df.filter((timestamp >= start) & (timestamp < end))

    return [
        filter_to_period(start_day)
        for start_day in sorted(start_days, key=lambda day: (day is None, day))
    ]
