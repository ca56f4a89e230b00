"""App similarity and recommendation jobs based on user installs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.plans.workspace import resolve_output_dir
from tallyforge.similarity.backtest import backtest
from tallyforge.similarity.candidates import approximate_cosines, neighbour_candidates
from tallyforge.similarity.incremental import SimilarityStore
from tallyforge.similarity.matrix import build_matrix, matrix_columns, matrix_rows
from tallyforge.similarity.measures import item_similarity
from tallyforge.similarity.neighbours import nearest_neighbours, recommend
from tallyforge.sources.batches import split_by_period
from tallyforge.sources.outputs import deliver
from tallyforge.sources.tables import read_table

_APP_PAIR_EXPRS = ("item_i AS app_id_i", "item_j AS app_id_j")


def user_app_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each user's app column indices, and write the index-to-app mapping with column norms."""
    matrix_df = _build_install_matrix(spark, data_dir)
    outputs = deliver(
        {"columns": matrix_columns(matrix_df).withColumnRenamed("item", "app_id")},
        output_dir,
    )
    rows_df = matrix_rows(
        matrix_df, outputs["columns"].withColumnRenamed("app_id", "item")
    )
    return rows_df.toDF("user_id", "app_columns", "n_columns")


def app_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity, co-occurrence count, lift and Jaccard similarity for app pairs that share a user."""
    return item_similarity(_build_install_matrix(spark, data_dir)).selectExpr(
        *_APP_PAIR_EXPRS,
        "cosine AS cosine_similarity",
        "dot_product",
        "lift AS cond_probability",
        "jaccard AS jaccard_similarity",
    )


def app_similarity_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute app similarity weighted by each user's highest rating per app, to favour preference over installs alone."""
    rated_df = read_table(spark, data_dir, "installs").filter(
        F.col("star_rating").between(1, 6)
    )
    return item_similarity(
        build_matrix(rated_df, "user_id", "app_id", "star_rating")
    ).selectExpr(
        *_APP_PAIR_EXPRS,
        "dot_product",
        "norm_i",
        "norm_j",
        "cosine AS cosine_similarity",
        "jaccard AS jaccard_similarity",
    )


def app_cosine_approx(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Find app pairs with estimated cosine similarity of at least ``threshold``. Estimation is cheaper for popular apps."""
    installs_df = read_table(spark, data_dir, "installs").selectExpr(
        "user_id AS `user`", "app_id AS item"
    )
    return approximate_cosines(installs_df, threshold).selectExpr(
        *_APP_PAIR_EXPRS, "cosine AS approx_cosine"
    )


def top_similar_apps(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each app's top ``n`` neighbours by Jaccard similarity, for "users also have" recommendations."""
    return _find_jaccard_neighbours(
        _build_install_matrix(spark, data_dir), n
    ).selectExpr(
        "item AS app_id",
        "place AS neighbour_rank",
        "neighbour AS similar_app_id",
        "dot_product AS n_common_users",
        "closeness AS jaccard_similarity",
    )


def app_recommendations(
    spark: SparkSession, data_dir: str, n: int = 5, n_neighbours: int = 10
) -> DataFrame:
    """Recommend ``n`` new apps per user from the neighbours of their installed apps, scored by co-occurrence count."""
    matrix_df = _build_install_matrix(spark, data_dir)
    return recommend(
        matrix_df, _find_jaccard_neighbours(matrix_df, n_neighbours), n
    ).selectExpr(
        "`user` AS user_id", "place AS recommendation_rank", "item AS app_id", "score"
    )


def app_measure_backtest(
    spark: SparkSession, data_dir: str, known_before: str = "2024-04-01"
) -> DataFrame:
    """Backtest the four similarity measures by predicting later installs from those before ``known_before``."""
    is_train = F.col("installed_at") < F.lit(known_before).cast("timestamp_ntz")
    return backtest(
        read_table(spark, data_dir, "installs"), "user_id", "app_id", is_train
    )


def app_similarity_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge installs into a persisted similarity table in monthly batches, and return the table."""
    store = SimilarityStore(spark, resolve_output_dir(spark, output_dir))
    for batch_df in split_by_period(
        read_table(spark, data_dir, "installs"), "installed_at", "month"
    ):
        store.add(batch_df, "user_id", "app_id")
    return store.read().selectExpr(
        *_APP_PAIR_EXPRS,
        "dot_product AS n_common_users",
        "squared_norm_i AS n_users_i",
        "squared_norm_j AS n_users_j",
        "cosine AS cosine_similarity",
    )


def _build_install_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_matrix(read_table(spark, data_dir, "installs"), "user_id", "app_id")


def _find_jaccard_neighbours(matrix_df: DataFrame, n: int) -> DataFrame:
    return nearest_neighbours(
        neighbour_candidates(matrix_df, ["jaccard"], n), ["jaccard"], n
    )
