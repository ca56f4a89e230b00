"""Item nearest neighbours and item-based recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.literals import inline_rows
from tallyforge.operators.joins import skew_join
from tallyforge.operators.ranks import top_n_rows
from tallyforge.plans.ordering import desc
from tallyforge.plans.workspace import materialize
from tallyforge.similarity.measures import closeness


def nearest_neighbours(pairs: DataFrame, measures: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` most similar items per ``measure`` and ``item``, breaking ties by lowest item ID.

    The other columns are ``neighbour``, ``dot_product``, ``closeness`` and ``place`` (the 1-based rank).
    """
    i = F.col("item_i")
    j = F.col("item_j")
    dot = F.col("dot_product")
    directed_pairs = inline_rows(
        {
            "measure": measure,
            "item": item,
            "neighbour": neighbour,
            "closeness": closeness(measure, dot),
        }
        for measure in measures
        for item, neighbour in ((i, j), (j, i))
    )
    return top_n_rows(
        pairs.select(directed_pairs, dot),
        [desc("closeness"), "neighbour"],
        n,
        keys=["measure", "item"],
    )


def recommend(
    entries: DataFrame, neighbours: DataFrame, n: int, *, vote: str = "dot_product"
) -> DataFrame:
    """Return the top ``n`` unseen items per ``measure`` and ``user``, with their ``score`` and rank (``place``).

    ``neighbours`` must be the unfiltered output of :func:`nearest_neighbours`. A candidate's score is the sum
    of the ``vote`` column over the user's items that have it as a neighbour. Ties are broken by lowest item ID.
    """
    # Each item also emits itself with a null score. This flags it as already owned and avoids an anti-join.
    owned_marker = F.when(
        F.col("place") == 1,
        F.struct(F.col("item").alias("choice"), F.lit(None).alias("score")),
    )
    neighbour_score = F.struct(
        F.col("neighbour").alias("choice"), F.col(vote).alias("score")
    )
    item_scores = neighbours.select(
        "measure",
        "item",
        F.inline(F.array_compact(F.array(neighbour_score, owned_marker))),
    )
    candidates = (
        skew_join(
            entries.select("user", "item"),
            materialize(item_scores, "ballots"),
            ["item"],
        )
        .groupBy("measure", "user", F.col("choice").alias("item"))
        .agg(
            F.sum("score").alias("score"),
            F.max(F.col("score").isNull()).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
        .drop("is_owned")
    )
    return top_n_rows(candidates, [desc("score"), "item"], n, keys=["measure", "user"])
