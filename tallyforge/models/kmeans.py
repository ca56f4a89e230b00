"""K-means for one or more values of k at once, from scratch or from given initial centroids.

Points are stored in an array column and must have equal length and only finite values. They are
scanned once per iteration, so materialize them first if they are expensive to compute. Only
per-cluster aggregates are shuffled and collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column, quoted
from tallyforge.models.centres import (
    Centroids,
    with_nearest_centroid,
    with_nearest_centroids,
)
from tallyforge.sources.local import create_dataframe

_CENTROIDS_SCHEMA = "cluster int, centre array<double>, n_points bigint, sse double"


@dataclass(frozen=True)
class Clustering:
    """Centroids with the count, sum of squared errors (SSE) and mean of the points assigned to each.

    The mean of an empty cluster is its centroid.
    """

    centres: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray
    means: np.ndarray

    @property
    def largest_shift(self) -> float:
        """The maximum distance any centroid would move in the next iteration."""
        return float(np.linalg.norm(self.means - self.centres, axis=1).max())

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster`` with its ``centre``, ``n_points`` and ``sse``."""
        columns = (
            range(len(self.centres)),
            self.centres.tolist(),
            self.sizes.tolist(),
            self.errors.tolist(),
        )
        return create_dataframe(
            spark, list(zip(*columns, strict=True)), _CENTROIDS_SCHEMA
        )


def fit_kmeans(
    df: DataFrame,
    point_column: str,
    k_values: Sequence[int],
    *,
    seed: int = 1,
    candidates_per_cluster: int = 4,
    tolerance: float = 0.002,
    max_iterations: int = 300,
) -> dict[int, Clustering]:
    """Fit a clustering for each k in ``k_values``.

    Standard k-means often converges to a local optimum with two centroids in one true cluster and
    none in another, which would distort comparisons across k. To avoid this, MLlib first finds
    several candidates per cluster, and the closest are merged into initial centroids for each k.
    Lloyd's algorithm then refines all clusterings in shared passes, until no centroid would move
    more than ``tolerance`` times the points' RMS distance from their mean.

    No returned cluster is empty, and there are fewer than k clusters only if there are fewer than k
    distinct points. Raises ``ArithmeticError`` if any fit has not converged after ``max_iterations``.
    """
    size_row = df.select(F.size(as_column(point_column))).first()
    if size_row is None:
        empty = np.empty(0)
        return dict.fromkeys(
            k_values, Clustering(centres=empty, sizes=empty, errors=empty, means=empty)
        )
    variances = df.agg(
        F.expr(_per_dimension_agg_sql("var_pop", point_column, size_row[0]))
    ).first()[0]
    shift_tolerance = tolerance * math.sqrt(sum(variances))

    # The block solver, which MLlib picks for high-dimensional vectors, fails with fewer than k distinct points.
    estimator = KMeans(
        k=max(2, candidates_per_cluster * max(k_values)),
        seed=seed,
        tol=shift_tolerance,
        maxIter=5,
        solver="row",
    )
    initial_model = estimator.fit(
        df.select(array_to_vector(as_column(point_column)).alias("features"))
    )
    candidates = np.array(initial_model.clusterCenters())
    weights = np.array(initial_model.summary.clusterSizes[: len(candidates)])
    unconverged = {k: merge_closest_centroids(candidates, weights, k) for k in k_values}

    clusterings: dict[int, Clustering] = {}
    for _ in range(max_iterations):
        clusterings |= zip(
            unconverged,
            compute_cluster_stats(df, point_column, list(unconverged.values())),
            strict=True,
        )
        updates = {
            k: _update_centroids(df, point_column, clusterings[k], k, shift_tolerance)
            for k in unconverged
        }
        unconverged = {
            k: centroids for k, centroids in updates.items() if centroids is not None
        }
        if not unconverged:
            return clusterings
    raise ArithmeticError(
        f"k-means for k in {list(unconverged)} has not settled after {max_iterations} iterations"
    )


def refine_centroids(
    df: DataFrame, point_column: str, centroids: Centroids, n_iterations: int
) -> Clustering:
    """Run up to ``n_iterations`` of Lloyd's algorithm, leaving the centroids of empty clusters unchanged.

    Stops early once no centroid moves, as further iterations would have no effect.
    """
    (clustering,) = compute_cluster_stats(
        df, point_column, [np.asarray(centroids, dtype=float)]
    )
    for _ in range(n_iterations):
        if clustering.largest_shift == 0:
            break
        (clustering,) = compute_cluster_stats(df, point_column, [clustering.means])
    return clustering


def compute_cluster_stats(
    df: DataFrame, point_column: str, centroid_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Assign points and aggregate per-cluster statistics for every centroid set in a single pass."""
    sum_expr = F.expr(
        _per_dimension_agg_sql("sum", point_column, centroid_sets[0].shape[1])
    )
    stats_df = (
        with_nearest_centroids(
            df.select(as_column(point_column)), point_column, centroid_sets
        )
        .groupBy("model", "cluster")
        .agg(F.count("*"), F.sum("squared_distance"), sum_expr)
    )
    clusterings = [
        Clustering(c, np.zeros(len(c), dtype=np.int64), np.zeros(len(c)), c.copy())
        for c in centroid_sets
    ]
    for set_index, cluster, size, sse, coordinate_sums in stats_df.collect():
        clustering = clusterings[set_index]
        clustering.sizes[cluster], clustering.errors[cluster] = size, sse
        clustering.means[cluster] = np.array(coordinate_sums) / size
    return clusterings


def merge_closest_centroids(
    centroids: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Reduce weighted centroids to at most ``k`` by greedily merging the pair that adds the least SSE (Ward, 1963)."""
    centroids, weights = centroids[weights > 0].astype(float), weights[
        weights > 0
    ].astype(float)

    def compute_merge_costs(i: int) -> np.ndarray:
        costs = (
            np.square(centroids - centroids[i]).sum(axis=1)
            * weights
            * weights[i]
            / (weights + weights[i])
        )
        return np.where((weights > 0) & (np.arange(len(centroids)) != i), costs, np.inf)

    costs = np.array([compute_merge_costs(i) for i in range(len(centroids))])
    for _ in range(len(centroids) - k):
        i, j = np.unravel_index(costs.argmin(), costs.shape)
        centroids[i] = np.average(centroids[[i, j]], axis=0, weights=weights[[i, j]])
        weights[i], weights[j] = weights[i] + weights[j], 0
        costs[j, :] = costs[:, j] = np.inf
        costs[i, :] = costs[:, i] = compute_merge_costs(i)
    return centroids[weights > 0]


def _update_centroids(
    df: DataFrame,
    point_column: str,
    clustering: Clustering,
    k: int,
    shift_tolerance: float,
) -> np.ndarray | None:
    """Return the centroids for the next iteration, or ``None`` if the clustering has converged.

    Empty clusters are dropped, and missing centroids are reseeded at the points farthest from any centroid.
    """
    means = clustering.means[clustering.sizes > 0]
    reseeded = (
        _find_farthest_points(df, point_column, means, k - len(means))
        if len(means) < k
        else []
    )
    if (
        reseeded
        or len(means) < len(clustering.centres)
        or clustering.largest_shift > max(shift_tolerance, _rounding_tolerance(means))
    ):
        return np.vstack([means, *reseeded])
    return None


def _find_farthest_points(
    df: DataFrame, point_column: str, centroids: np.ndarray, n: int
) -> list[list[float]]:
    """Return up to ``n`` distinct points that match no centroid, by descending distance to the nearest one."""
    assigned_df = with_nearest_centroid(
        df.select(as_column(point_column).alias("point")), "point", centroids
    )
    candidates_df = assigned_df.filter(
        F.sqrt("squared_distance") > _rounding_tolerance(centroids)
    ).select("point", "squared_distance")
    return [
        row.point
        for row in candidates_df.distinct()
        .orderBy(F.desc("squared_distance"), "point")
        .take(n)
    ]


def _rounding_tolerance(means: np.ndarray) -> float:
    """Return the largest distance treated as floating-point error at the scale of ``means``."""
    return 1e-10 * float(np.abs(means).max())


def _per_dimension_agg_sql(
    agg_function: str, point_column: str, n_dimensions: int
) -> str:
    return f"array({', '.join(f'{agg_function}(double({quoted(point_column)}[{d}]))' for d in range(n_dimensions))})"
