"""Jobs for loading and clustering 2D points (ingested as tab-separated lines) and high-dimensional vectors."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.arrays import filter_finite
from tallyforge.models.centres import Centroids, with_nearest_centroid
from tallyforge.models.kmeans import fit_kmeans, refine_centroids
from tallyforge.operators.sets import union_all
from tallyforge.plans.workspace import materialize
from tallyforge.sources.lines import STATUS_OK, parse_integer_fields, read_lines
from tallyforge.sources.outputs import deliver
from tallyforge.sources.tables import read_table

COORDINATE_COLUMNS = ["col1", "col2"]
EMBEDDING_LENGTH = 64

# The initial centroids lie on a grid with four per row.
INITIAL_CENTROIDS = tuple(
    (160_000 + 230_000 * (c % 4), 160_000 + 230_000 * (c // 4)) for c in range(15)
)

log = logging.getLogger(__name__)


def point_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate lines, write valid ones to ``points`` and invalid ones to ``quarantine``, and return each line's status."""
    parsed_df = parse_integer_fields(
        read_table(spark, data_dir, "point_lines"), COORDINATE_COLUMNS
    )
    is_valid = F.col("status") == STATUS_OK
    tables = {
        "points": parsed_df.filter(is_valid).select("line_id", *COORDINATE_COLUMNS),
        "quarantine": parsed_df.filter(~is_valid).drop(*COORDINATE_COLUMNS),
    }
    points_df, quarantine_df = deliver(tables, output_dir).values()
    status_df = union_all(
        [points_df.withColumn("status", F.lit(STATUS_OK)), quarantine_df], by_name=True
    )
    log.info(
        "lines per status: %s",
        dict(sorted(status_df.groupBy("status").count().collect())),
    )
    return status_df.select("line_id", "status", *COORDINATE_COLUMNS)


def cluster_count_search(
    spark: SparkSession, path: str, ks: Sequence[int] = (13, 14, 15, 16)
) -> DataFrame:
    """Fit k-means for each k on points from a directory of text files, to choose k by the elbow method.

    Returns one row per k and cluster. ``wssse`` is the sum of squared distances to the centroids for that k.
    """
    points_df = materialize(_parse_points(read_lines(spark, path)), "points")
    summary_dfs = []
    for k, model in fit_kmeans(points_df, "point", ks).items():
        wssse = float(model.errors.sum())
        total_points = int(model.sizes.sum())
        log.info("k = %d: error %.6g over %d points", k, wssse, total_points)
        summary_dfs.append(
            model.as_table(spark).select(
                F.lit(k).alias("k"),
                "cluster",
                *_extract_coordinates("centre", prefix="centre_"),
                "n_points",
                F.lit(wssse).alias("wssse"),
                F.lit(total_points).cast("bigint").alias("total_points"),
            )
        )
    return union_all(summary_dfs)


def point_clustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 15
) -> DataFrame:
    """Cluster the points, write the ``centres`` table, and return each point with its centroid for plotting."""
    points_df = materialize(
        _parse_points(read_table(spark, data_dir, "point_lines")), "points"
    )
    model = fit_kmeans(points_df, "point", [k])[k]
    centroid_columns = _extract_coordinates("centre", prefix="centre_")
    deliver(
        {
            "centres": model.as_table(spark).select(
                "cluster", *centroid_columns, "n_points", "sse"
            )
        },
        output_dir,
    )
    assigned_df = with_nearest_centroid(points_df, "point", model.centres)
    return assigned_df.select(
        "line_id", *_extract_coordinates("point"), "cluster", *centroid_columns
    )


def point_scatter_grid(
    spark: SparkSession, data_dir: str, cell_size: int = 10_000
) -> DataFrame:
    """Count points per square grid cell, keyed by its lower corner, to visualize data too large for a scatter plot."""
    points_df = _parse_points(read_table(spark, data_dir, "point_lines")).select(
        *_extract_coordinates("point")
    )
    cell_keys = (
        (F.floor(F.col(name) / cell_size) * cell_size).alias(f"cell_{name}")
        for name in COORDINATE_COLUMNS
    )
    return points_df.groupBy(*cell_keys).agg(F.count("*").alias("n_points"))


def nearest_centre_assignment(
    spark: SparkSession, data_dir: str, *, centres: Centroids = INITIAL_CENTROIDS
) -> DataFrame:
    """Assign each point to the nearest of the given centroids without fitting a model."""
    assigned_df = with_nearest_centroid(
        _parse_points(read_table(spark, data_dir, "point_lines")), "point", centres
    )
    return assigned_df.select("line_id", "cluster", "squared_distance")


def kmeans_from_given_centres(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 20,
    *,
    centres: Centroids = INITIAL_CENTROIDS,
) -> DataFrame:
    """Warm-start k-means from the given centroids so that cluster IDs stay stable across runs."""
    points_df = materialize(
        _parse_points(read_table(spark, data_dir, "point_lines")).select("point"),
        "points",
    )
    centroids_df = refine_centroids(points_df, "point", centres, iterations).as_table(
        spark
    )
    return centroids_df.select(
        "cluster", *_extract_coordinates("centre", prefix="centre_"), "n_points", "sse"
    )


def vector_clustering(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Group complete embeddings into ``k`` clusters, and return each one's centroid and squared distance to it."""
    is_complete = (F.size("embedding") == EMBEDDING_LENGTH) & (
        F.size(filter_finite("embedding")) == EMBEDDING_LENGTH
    )
    vectors_df = materialize(
        read_table(spark, data_dir, "embeddings").filter(is_complete).drop("label"),
        "vectors",
    )
    # Use a loose tolerance: embedding clusters are poorly separated, so centroids keep drifting without improving the fit.
    model = fit_kmeans(vectors_df, "embedding", [k], tolerance=0.02)[k]
    assigned_df = with_nearest_centroid(vectors_df, "embedding", model.centres)
    return assigned_df.select("vec_id", "cluster", "squared_distance", "centre")


def _parse_points(lines_df: DataFrame) -> DataFrame:
    """Parse lines into a ``point`` array column, dropping invalid lines and the raw text."""
    valid_df = parse_integer_fields(lines_df, COORDINATE_COLUMNS).filter(
        F.col("status") == STATUS_OK
    )
    return valid_df.withColumn("point", F.array(*COORDINATE_COLUMNS)).drop(
        "line_text", "status", *COORDINATE_COLUMNS
    )


def _extract_coordinates(array_column: str, prefix: str = "") -> list[Column]:
    return [
        F.col(array_column)[index].alias(prefix + name)
        for index, name in enumerate(COORDINATE_COLUMNS)
    ]
