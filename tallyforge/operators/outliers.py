"""Outlier detection using Tukey's fences, 1.5 interquartile ranges (IQR) beyond the quartiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_columns
from tallyforge.functions.numbers import finite
from tallyforge.operators.joins import skew_join
from tallyforge.operators.percentiles import group_percentiles, summarise_columns

IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fences:
    """Quartiles and derived outlier bounds as column expressions. All are null if the input has no values."""

    q1: Column
    q3: Column

    @classmethod
    def of(cls, q1: float | None, q3: float | None) -> Fences:
        """Create fences from literals, which allows predicate pushdown and data skipping."""
        return cls(F.lit(q1).cast("double"), F.lit(q3).cast("double"))

    @property
    def lower(self) -> Column:
        """The inclusive lower bound for non-outliers."""
        return self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def upper(self) -> Column:
        """The inclusive upper bound for non-outliers."""
        return self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)

    def is_outlier(self, value: ColumnOrName) -> Column:
        """Return whether the value is strictly outside the bounds, or null if it is null or non-finite."""
        return ~finite(value).between(self.lower, self.upper)


def exact_fences(rows: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Compute each column's fences from its exact, interpolated quartiles. Requires two scans."""
    summaries = summarise_columns(rows, columns, [25, 75])
    return {
        name: Fences.of(*summary.percentiles.values())
        for name, summary in summaries.items()
    }


def approximate_fences(
    rows: DataFrame, columns: Sequence[str], *, rank_error: float = 0.001
) -> dict[str, Fences]:
    """Estimate each column's fences in one scan, from quartiles with relative rank error up to ``rank_error``."""
    values_df = rows.select(
        *(finite(name).alias(f"_{index}") for index, name in enumerate(columns))
    )
    quartiles = values_df.approxQuantile(values_df.columns, [0.25, 0.75], rank_error)
    return {
        name: Fences.of(*(pair or (None, None)))
        for name, pair in zip(columns, quartiles, strict=True)
    }


def flag_outliers(
    rows: DataFrame, fences: Mapping[str, Fences], *, suffix: str = "_is_outlier"
) -> DataFrame:
    """Add a boolean outlier flag for each column in ``fences``."""
    return rows.withColumns(
        {name + suffix: bounds.is_outlier(name) for name, bounds in fences.items()}
    )


def with_group_fences(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound`` from the exact quartiles of each row's group.

    ``rows`` is read multiple times, so materialize it first if it is expensive to compute.
    """
    # Wrap the keys in a struct to make the join null-safe.
    group_key = F.struct(*as_columns(keys)).alias("_group")
    fences = Fences(F.col("percentiles")[0], F.col("percentiles")[1])
    quartiles_df = group_percentiles(rows, keys, value_col, [25, 75])
    bounds_df = quartiles_df.select(
        group_key, fences.lower.alias("lower_bound"), fences.upper.alias("upper_bound")
    )
    return skew_join(
        rows.select("*", group_key), bounds_df, ["_group"], "left", unique="right"
    ).drop("_group")
