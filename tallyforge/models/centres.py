"""Nearest-centroid assignment for points in an array column. Ties resolve to the lowest cluster index."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.literals import constant_array
from tallyforge.functions.names import as_column, as_columns, quoted

# Beyond this many squared differences per point, generated code gets too long for the JVM to
# compile well, and NumPy on Arrow batches is faster.
MAX_TERMS_IN_JVM = 64

Centroids = np.ndarray | Sequence[Sequence[float]]


def with_nearest_centroid(
    df: DataFrame, point_column: str, centroids: Centroids
) -> DataFrame:
    """Add the nearest centroid's index (``cluster``), ``squared_distance`` and coordinates (``centre``).

    Requires no shuffle. Distances between integer points and integer centroids are exact bigints.
    Returns an empty DataFrame if ``centroids`` is empty.
    """
    centroids = np.asarray(centroids)
    if not len(centroids):
        return with_nearest_centroid(df.limit(0), point_column, [[0.0]])
    assigned_df = with_nearest_centroids(df, point_column, [centroids]).drop("model")
    return assigned_df.withColumn(
        "centre",
        F.get(constant_array(centroids.tolist(), "array<array<double>>"), "cluster"),
    )


def with_nearest_centroids(
    df: DataFrame, point_column: str, centroid_sets: Sequence[np.ndarray]
) -> DataFrame:
    """Return each row once per centroid set, adding ``model`` (the set's index), ``cluster`` and ``squared_distance``."""
    is_integral = dict(df.dtypes)[point_column] in (
        "array<int>",
        "array<bigint>",
    ) and all(c.dtype.kind == "i" for c in centroid_sets)
    sql_type = "bigint" if is_integral else "double"
    if max(centroids.size for centroids in centroid_sets) <= MAX_TERMS_IN_JVM:
        return _nearest_in_jvm(df, point_column, centroid_sets, sql_type)
    nearest = F.array(
        *(
            _nearest_in_numpy(as_column(point_column), centroids, sql_type)
            for centroids in centroid_sets
        )
    )
    exploded_df = df.select("*", F.posexplode(nearest).alias("model", "_nearest"))
    return exploded_df.select(*as_columns(df.columns), "model", "_nearest.*")


def _nearest_in_jvm(
    df: DataFrame, point_column: str, centroid_sets: Sequence[np.ndarray], sql_type: str
) -> DataFrame:
    k, n_dimensions = max(centroids.shape for centroids in centroid_sets)
    # Pad smaller sets with duplicates, which are never selected because ties resolve to the lowest index.
    # Passing centroids as data instead of inlining them lets Spark compile the expression once per fit.
    padded_sets = [
        np.resize(centroids, k * n_dimensions).tolist() for centroids in centroid_sets
    ]
    exploded_sets = F.posexplode(
        constant_array(padded_sets, f"array<array<{sql_type}>>")
    ).alias("model", "_centres")

    def build_squared_distance_sql(cluster: int) -> str:
        diffs = (
            f"({quoted(point_column)}[{d}] - _centres[{cluster * n_dimensions + d}])"
            for d in range(n_dimensions)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = F.expr(f"array({', '.join(map(build_squared_distance_sql, range(k)))})")
    min_distance = F.array_min("_distances")
    return (
        df.select("*", exploded_sets)
        .withColumn("_distances", distances)
        .select(
            *as_columns(df.columns),
            "model",
            (F.array_position("_distances", min_distance) - 1)
            .cast("int")
            .alias("cluster"),
            min_distance.alias("squared_distance"),
        )
    )


def _nearest_in_numpy(
    point_column: Column, centroids: np.ndarray, sql_type: str
) -> Column:
    dtype = np.int64 if sql_type == "bigint" else np.float64

    def find_nearest(batch: pa.Array) -> pa.Array:
        points = (
            batch.flatten()
            .to_numpy()
            .astype(dtype)
            .reshape(len(batch), centroids.shape[1])
        )
        distances = np.stack(
            [
                np.einsum("ij,ij->i", diffs, diffs)
                for diffs in (points - centroid for centroid in centroids)
            ]
        )
        fields = [distances.argmin(axis=0).astype(np.int32), distances.min(axis=0)]
        return pa.StructArray.from_arrays(fields, ["cluster", "squared_distance"])

    return F.arrow_udf(find_nearest, f"cluster int, squared_distance {sql_type}")(
        point_column
    )
