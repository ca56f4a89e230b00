"""Statistics for summary tables, histograms, box plots and violin plots.

Results are small and ready to plot; the raw data is never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.labels import first_match
from tallyforge.functions.literals import inline_rows
from tallyforge.functions.names import as_column, quoted
from tallyforge.functions.numbers import count_or_zero, is_finite, percent_of
from tallyforge.operators.outliers import Fences
from tallyforge.operators.percentiles import summarise_columns
from tallyforge.sources.local import create_dataframe

QUARTILES = (25, 50, 75)
DECILES = tuple(range(0, 101, 10))

_SUMMARY_STATS = ("count", "mean", "stddev", "min", "max")
_DENSITY_EPSILON = 1e-12
_GRID_MARGIN_IN_BANDWIDTHS = 2


def describe(
    df: DataFrame, columns: Sequence[str], percents: Sequence[float] = QUARTILES
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact percentiles of finite values.

    The result has one row per statistic, named in ``summary``, and one double column per input column.
    """
    data = {"summary": [*_SUMMARY_STATS, *(f"{percent:g}%" for percent in percents)]}
    for name, summary in summarise_columns(df, columns, percents).items():
        data[name] = [
            *(getattr(summary, stat) for stat in _SUMMARY_STATS),
            *(summary.percentiles[p] for p in percents),
        ]
    schema = ", ".join(
        ["summary string", *(f"{quoted(name)} double" for name in columns)]
    )
    return create_dataframe(df.sparkSession, data, schema)


def histogram(
    df: DataFrame, column: str, edges: Sequence[float], *, count: str = "n_rows"
) -> DataFrame:
    """Return one row per bin, including empty bins, with its count and ``percent`` of all rows.

    Bins are half-open, ``[start, end)``, except the last, which includes both edges. Nulls and
    out-of-range values are not binned but still count toward the total.
    """
    bins = list(pairwise(edges))
    if not bins or any(start >= end for start, end in bins):
        raise ValueError("edges must be at least two numbers in increasing order")
    value, no_bin = as_column(column), -1
    rules = [
        (value < edges[0], no_bin),
        *((value < end, index) for index, (_, end) in enumerate(bins)),
    ]
    bin_index = first_match([*rules, (value == edges[-1], len(bins) - 1)], no_bin)
    count_map = F.map_from_entries(F.collect_list(F.struct("bin", "count")))
    totals_df = (
        df.groupBy(bin_index.alias("bin"))
        .count()
        .agg(count_map.alias("counts"), F.sum("count").alias("total"))
    )
    bin_rows = inline_rows(
        {"bin": index, "bin_start": start, "bin_end": end}
        for index, (start, end) in enumerate(bins)
    )
    bin_count = count_or_zero(F.col("counts")[F.col("bin")])
    return totals_df.select("*", bin_rows).select(
        "bin_start",
        "bin_end",
        bin_count.alias(count),
        percent_of(bin_count, "total").alias("percent"),
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its exact quartiles, whiskers and outlier count.

    The whiskers are the minimum and maximum values within Tukey's fences, inclusive.
    """
    stats_exprs = []
    for name, summary in summarise_columns(df, columns, QUARTILES).items():
        q1, median, q3 = summary.percentiles.values()
        fences = Fences.of(q1, q3)
        inlier = F.when(~fences.is_outlier(name), as_column(name).cast("double"))
        stats_exprs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(summary.count).cast("bigint").alias("n_values"),
                fences.q1.alias("q1"),
                F.lit(median).cast("double").alias("median"),
                fences.q3.alias("q3"),
                F.min(inlier).alias("whisker_low"),
                F.max(inlier).alias("whisker_high"),
                F.count_if(fences.is_outlier(name)).alias("n_outliers"),
            )
        )
    return df.agg(F.array(*stats_exprs).alias("boxes")).select(F.inline("boxes"))


def density_curve(df: DataFrame, column: str, *, n_points: int = 100) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid, using Scott's rule for the bandwidth.

    The grid extends two bandwidths beyond the min and max. Values are pre-aggregated into counts, so the
    kernel is evaluated once per distinct value. The result is empty for fewer than two distinct values.
    """
    if n_points < 2:
        raise ValueError(f"n_points must be at least 2, got {n_points}")
    values_df = df.filter(is_finite(column)).select(
        as_column(column).cast("double").alias("value")
    )
    n, stddev, min_val, max_val = values_df.agg(
        *(fn("value") for fn in (F.count, F.stddev_samp, F.min, F.max))
    ).first()
    if min_val == max_val:
        return create_dataframe(
            df.sparkSession,
            [],
            "grid_index int, x double, density double, bandwidth double",
        )

    bandwidth = stddev * n**-0.2
    margin = _GRID_MARGIN_IN_BANDWIDTHS * bandwidth
    x = (min_val - margin) + F.col("grid_index") * (
        (max_val - min_val + 2 * margin) / (n_points - 1)
    )
    distance = (x - F.col("value")) / bandwidth
    density = F.sum(F.col("count") * F.exp(distance * distance / -2)) / (
        n * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        values_df.groupBy("value")
        .count()
        .withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .groupBy("grid_index")
        .agg(
            x.alias("x"),
            F.when(density < _DENSITY_EPSILON, 0.0).otherwise(density).alias("density"),
            F.lit(bandwidth).alias("bandwidth"),
        )
    )
