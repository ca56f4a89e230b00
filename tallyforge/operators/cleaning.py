"""Deduplication that keeps the latest revision of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column, as_columns


def keep_latest(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``by`` values. Nulls sort lowest.

    Null keys are grouped like any other. End ``by`` with a unique tiebreaker for deterministic results.
    Partial aggregation runs before the shuffle, so a key may have any number of rows.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_record = F.max_by(
        F.struct(*as_columns(value_cols)), F.struct(*as_columns(by))
    )
    latest_df = rows.groupBy(*as_columns(keys)).agg(latest_record.alias("_winner"))
    return latest_df.select(
        *(
            as_column(name) if name in keys else F.col("_winner")[name].alias(name)
            for name in rows.columns
        )
    )
