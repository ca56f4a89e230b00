"""Offline evaluation of similarity measures against held-out user interactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column
from tallyforge.functions.numbers import count_or_zero
from tallyforge.operators.joins import skew_join
from tallyforge.plans.workspace import materialize
from tallyforge.similarity.candidates import neighbour_candidates
from tallyforge.similarity.measures import MEASURES
from tallyforge.similarity.neighbours import nearest_neighbours, recommend
from tallyforge.sources.local import create_dataframe


def backtest(
    df: DataFrame,
    user_col: str,
    item_col: str,
    is_train: Column,
    *,
    measures: Sequence[str] = MEASURES,
    n: int = 5,
    n_neighbours: int = 10,
) -> DataFrame:
    """Generate recommendations from the training rows and evaluate them against each user's held-out items.

    Neighbours are scored by rank, from ``n_neighbours`` points downwards, so all measures use the same
    scale. Returns one row per ``measure`` with ``n_users`` (users with both training and held-out items),
    ``n_recommended``, ``n_hits`` and ``hit_rate`` (the fraction of those users with at least one hit).
    Rows with a null in ``user_col``, ``item_col`` or ``is_train`` are ignored.
    """
    interactions = (
        df.select(as_column(user_col), as_column(item_col), is_train)
        .toDF("user", "item", "is_early")
        .dropna()
    )
    entries = materialize(
        interactions.groupBy("user", "item").agg(F.max("is_early").alias("is_early")),
        "entries",
    )
    train_entries = entries.filter("is_early").selectExpr(
        "`user`", "item", "1L AS weight"
    )
    in_both_splits = F.max("is_early") & ~F.min("is_early")
    test_users = materialize(
        entries.groupBy("user")
        .agg(in_both_splits.alias("has_both"))
        .filter("has_both"),
        "tested-users",
    )
    n_users = F.lit(test_users.count()).cast("bigint")

    neighbours = nearest_neighbours(
        neighbour_candidates(train_entries, measures, n_neighbours),
        measures,
        n_neighbours,
    )
    scored_neighbours = neighbours.withColumn(
        "points", n_neighbours + 1 - F.col("place")
    )
    recommendations = recommend(
        skew_join(train_entries, test_users, ["user"], unique="right"),
        scored_neighbours,
        n,
        vote="points",
    )
    hit_user = F.when(F.col("is_early").isNotNull(), F.col("user"))
    metrics = (
        recommendations.join(
            entries.filter(~F.col("is_early")), ["user", "item"], "left"
        )
        .groupBy("measure")
        .agg(
            F.count("*").alias("chosen"),
            F.count(hit_user).alias("hits"),
            F.count_distinct(hit_user).alias("served"),
        )
    )
    return (
        create_dataframe(df.sparkSession, {"measure": list(measures)})
        .join(metrics, "measure", "left")
        .select(
            "measure",
            n_users.alias("n_users"),
            count_or_zero("chosen").alias("n_recommended"),
            count_or_zero("hits").alias("n_hits"),
            F.try_divide(count_or_zero("served"), n_users).alias("hit_rate"),
        )
    )
