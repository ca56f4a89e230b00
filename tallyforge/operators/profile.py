"""Data profiling: missing values, distinct counts, frequencies and correlations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.conditions import all_of
from tallyforge.functions.names import as_column, as_columns, quoted
from tallyforge.functions.numbers import count_or_zero, finite, is_finite, percent_of
from tallyforge.operators.columns import numeric_columns, global_aggregate
from tallyforge.operators.sets import union_all
from tallyforge.sources.local import create_dataframe

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_BUCKETS = 512
# Sums of squares of numbers between 2 ** -400 and 2 ** 400 neither underflow nor overflow.
_SAFE_EXPONENT = 400


def missing_fractions(df: DataFrame, *, suffix: str = "_missing") -> DataFrame:
    """Return one row with each column's null fraction. All fractions are null for an empty DataFrame."""
    null_fractions = (
        F.avg(as_column(name).isNull().cast("int")).alias(name + suffix)
        for name in df.columns
    )
    return df.agg(*null_fractions)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return one row with each column's exact count of distinct non-null values."""
    counts_df = union_all(
        _distinct_count(df, value).withColumn("column", F.lit(index))
        for index, value in enumerate(as_columns(df.columns))
    )
    exprs = (
        F.max(F.when(F.col("column") == index, F.col("n"))).alias(name)
        for index, name in enumerate(df.columns)
    )
    return counts_df.agg(*exprs)


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``n_values`` and a HyperLogLog estimate, ``approx_distinct``.

    Each task emits one sketch of a few kilobytes per column, regardless of input size.
    Sketches are merged in two stages so that no single task receives all of them.
    """

    def build_stats(index: int, name: str) -> Column:
        partial = F.col("parts")[index]
        n_values = count_or_zero(F.sum(partial.n))
        estimate = F.least(
            F.hll_sketch_estimate(F.hll_union_agg(partial.sketch)), n_values
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            n_values.alias("n_values"),
            estimate.alias("approx_distinct"),
        )

    # Hash values first because the sketch supports only a few types. Hashing also normalizes -0.0 to 0.0.
    hashes = (
        F.when(value.isNotNull(), F.xxhash64(value)) for value in as_columns(df.columns)
    )
    hashed_df = df.select(F.spark_partition_id() % _SKETCH_MERGE_BUCKETS, *hashes).toDF(
        "_merger", *df.columns
    )
    sketches = (
        F.struct(
            F.count(value).alias("n"),
            F.hll_sketch_agg(value, _SKETCH_BITS).alias("sketch"),
        )
        for value in as_columns(df.columns)
    )
    partials_df = hashed_df.groupBy("_merger").agg(F.array(*sketches).alias("parts"))
    return _aggregate_to_rows(
        partials_df, [build_stats(index, name) for index, name in enumerate(df.columns)]
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, missing and distinct counts and, if numeric, its min and max.

    NaN and infinite values count as missing.
    """
    numeric_cols = set(numeric_columns(df))

    def build_stats(position: int, name: str, data_type: str) -> Column:
        value = finite(name) if name in numeric_cols else as_column(name)
        numeric_value = (value if name in numeric_cols else F.lit(None)).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(data_type).alias("data_type"),
            F.lit(name in numeric_cols).alias("is_numeric"),
            F.count_if(value.isNull()).alias("n_missing"),
            _distinct_count(df, value).scalar().alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )

    return _aggregate_to_rows(
        df,
        [
            build_stats(position, *field)
            for position, field in enumerate(df.dtypes, start=1)
        ],
    )


def frequency_table(
    df: DataFrame, keys: Sequence[str], measure: str, *, prefix: str = ""
) -> DataFrame:
    """Compute each group's count, mean, min and max of finite measures, and its ``percent`` of the total count."""
    value = finite(measure)
    agg_exprs = {
        "num": F.count(value),
        "avg": F.avg(value),
        "min": F.min(value),
        "max": F.max(value),
    }
    stats_df = df.groupBy(*as_columns(keys)).agg(
        *(expr.alias(prefix + name) for name, expr in agg_exprs.items())
    )
    return stats_df.withColumn(
        "percent", percent_of(prefix + "num", global_aggregate(df, F.count(value)))
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], *, count: str = "n_rows"
) -> DataFrame:
    """Compute Pearson's ``correlation`` for each ordered pair ``column_i``, ``column_j`` from one-pass covariances.

    Only rows where all the columns are finite are included. Correlations with a constant column are null.
    Columns that would overflow or underflow when squared are rescaled, which requires a second pass.
    """
    finite_df = df.filter(all_of(map(is_finite, columns)))
    values = {name: as_column(name).cast("double") for name in columns}
    pairs = list(combinations_with_replacement(values, 2))

    def build_covariances(exprs: dict[str, Column]) -> Column:
        return F.array(
            *(F.covar_pop(exprs[col_i], exprs[col_j]) for col_i, col_j in pairs)
        )

    max_abs = F.array(*(F.max(F.abs(value)) for value in values.values()))
    n_rows, scales, moments = finite_df.agg(
        F.count("*"), max_abs, build_covariances(values)
    ).first()
    if any(abs(math.frexp(scale or 0)[1]) > _SAFE_EXPONENT for scale in scales):
        scaled = {
            name: values[name] / (scale or 1)
            for name, scale in zip(values, scales, strict=True)
        }
        (moments,) = finite_df.agg(build_covariances(scaled)).first()
    covariance = {
        frozenset(pair): moment or 0
        for pair, moment in zip(pairs, moments, strict=True)
    }

    def compute_correlation(col_i: str, col_j: str) -> float | None:
        stddev_product = math.prod(
            math.sqrt(covariance[frozenset([name])]) for name in (col_i, col_j)
        )
        if not stddev_product:
            return None
        return (
            1.0
            if col_i == col_j
            else max(
                -1.0, min(1.0, covariance[frozenset([col_i, col_j])] / stddev_product)
            )
        )

    records = [
        (*pair, n_rows, compute_correlation(*pair))
        for pair in product(columns, repeat=2)
    ]
    schema = (
        f"column_i string, column_j string, {quoted(count)} bigint, correlation double"
    )
    return create_dataframe(df.sparkSession, records, schema)


def _distinct_count(df: DataFrame, value: Column) -> DataFrame:
    """Return one row with the distinct non-null count ``n``, reading and shuffling only this column.

    Multiple distinct counts in one aggregation would duplicate every full-width row once per column.
    """
    return (
        df.select(value.alias("value"))
        .filter("value IS NOT NULL")
        .distinct()
        .agg(F.count("*").alias("n"))
    )


def _aggregate_to_rows(df: DataFrame, agg_structs: list[Column]) -> DataFrame:
    return df.agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))
