"""Cosine, Jaccard and lift for every pair of items that share a user."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_columns
from tallyforge.operators.columns import global_aggregate
from tallyforge.plans.workspace import materialize
from tallyforge.similarity.matrix import squared_norms
from tallyforge.similarity.products import dot_products

# Order-preserving score for each measure, computed from a dot product and two squared norms. Square
# roots are avoided so that pairs with mathematically equal measures get exactly equal scores.
_SIMILARITY_FUNCTIONS: dict[str, Callable[[Column, Column, Column], Column]] = {
    "cosine": lambda dot, sq_norm_i, sq_norm_j: F.try_divide(
        dot * F.abs(dot), sq_norm_i * sq_norm_j
    ),
    "dot_product": lambda dot, sq_norm_i, sq_norm_j: dot,
    "jaccard": lambda dot, sq_norm_i, sq_norm_j: F.try_divide(
        dot, sq_norm_i + sq_norm_j - dot
    ),
    "lift": lambda dot, sq_norm_i, sq_norm_j: F.try_divide(dot, sq_norm_i * sq_norm_j),
}
MEASURES = tuple(_SIMILARITY_FUNCTIONS)


def closeness(
    measure: str,
    dot_product: Column,
    sq_norm_i: ColumnOrName = "squared_norm_i",
    sq_norm_j: ColumnOrName = "squared_norm_j",
) -> Column:
    """Return a pair's ranking score for one of the ``MEASURES``, given its dot product and squared norms.

    The score equals the measure, except that cosine is squared and lift is not multiplied by the user count.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, got {measure!r}")
    return _SIMILARITY_FUNCTIONS[measure](
        *(
            term.cast("double")
            for term in as_columns([dot_product, sq_norm_i, sq_norm_j])
        )
    )


def item_similarity(entries: DataFrame) -> DataFrame:
    """Return one row per pair ``item_i`` < ``item_j`` with the measures of :func:`with_measures` and ``lift``.

    When all weights are 1, lift is how much more likely users of one item are to have the other,
    relative to all users. Measures that the caller does not select are not computed.
    """
    pairs = with_item_columns(
        dot_products(entries), materialize(squared_norms(entries), "norms")
    )
    n_users = global_aggregate(entries, F.count_distinct("user")).cast("double")
    sq_norm_product = F.col("squared_norm_i").cast("double") * F.col("squared_norm_j")
    return with_measures(pairs).withColumn(
        "lift", F.try_divide(n_users * F.col("dot_product"), sq_norm_product)
    )


def with_item_columns(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join the columns of ``items`` to both sides of each pair, with the suffixes ``_i`` and ``_j``.

    Pass a materialized ``items`` table so that Spark knows its size and can broadcast it if it is small enough.
    """
    for side in "ij":
        pairs = pairs.join(
            items.toDF(*(f"{name}_{side}" for name in items.columns)), f"item_{side}"
        )
    return pairs


def with_measures(pairs: DataFrame) -> DataFrame:
    """Return each pair's dot product and squared norms, along with both norms, ``cosine`` and ``jaccard``.

    For non-binary weights, ``jaccard`` is the Tanimoto coefficient.
    """
    dot = F.col("dot_product")
    sq_norm_i = F.col("squared_norm_i")
    sq_norm_j = F.col("squared_norm_j")
    return pairs.select(
        "item_i",
        "item_j",
        dot,
        sq_norm_i,
        sq_norm_j,
        F.sqrt(sq_norm_i).alias("norm_i"),
        F.sqrt(sq_norm_j).alias("norm_j"),
        F.try_divide(dot, F.sqrt(sq_norm_i.cast("double") * sq_norm_j)).alias("cosine"),
        F.try_divide(dot, sq_norm_i + sq_norm_j - dot).alias("jaccard"),
    )
