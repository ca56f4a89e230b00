"""Construction of the sparse user-item matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.conditions import all_not_null
from tallyforge.functions.names import as_column
from tallyforge.operators.columns import global_aggregate
from tallyforge.operators.joins import skew_join
from tallyforge.operators.series import position, with_series_features
from tallyforge.plans.workspace import materialize


def to_entries(
    df: DataFrame, user_col: str, item_col: str, weight_col: str | None = None
) -> DataFrame:
    """Deduplicate by user and item, keeping the maximum weight (1 by default). Rows with a null are ignored."""
    weight = F.lit(1) if weight_col is None else as_column(weight_col)
    interactions = df.select(as_column(user_col), as_column(item_col), weight).toDF(
        "user", "item", "weight"
    )
    non_null = interactions.filter(all_not_null(interactions.columns))
    # Adding a bigint zero widens small integer types so that products of weights do not overflow.
    return non_null.groupBy("user", "item").agg(
        (F.max("weight") + F.lit(0).cast("bigint")).alias("weight")
    )


def build_matrix(
    df: DataFrame, user_col: str, item_col: str, weight_col: str | None = None
) -> DataFrame:
    """Materialize :func:`to_entries` to shared storage, since every measure reads the entries several times."""
    return materialize(to_entries(df, user_col, item_col, weight_col), "entries")


def squared_norms(entries: DataFrame) -> DataFrame:
    """Compute each item's ``squared_norm``, which equals its user count when all weights are 1."""
    return entries.groupBy("item").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("squared_norm")
    )


def matrix_columns(entries: DataFrame) -> DataFrame:
    """Return each item's zero-based ``column_number`` (in ascending item order) and Euclidean ``norm``."""
    items = materialize(squared_norms(entries), "items")
    return with_series_features(items, [], ["item"], {"place": position()}).select(
        (F.col("place") - 1).cast("int").alias("column_number"),
        "item",
        F.sqrt("squared_norm").alias("norm"),
    )


def matrix_rows(entries: DataFrame, item_index: DataFrame) -> DataFrame:
    """Return one sparse row per user: the sorted ``column_numbers`` of their items and the matrix width ``n_columns``."""
    indexed = skew_join(
        entries, item_index.select("item", "column_number"), ["item"], unique="right"
    )
    user_rows = indexed.groupBy("user").agg(
        F.sort_array(F.collect_list("column_number")).alias("column_numbers")
    )
    return user_rows.withColumn(
        "n_columns", global_aggregate(item_index, F.count("*")).cast("int")
    )
