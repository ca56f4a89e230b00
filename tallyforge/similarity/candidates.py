"""Candidate generation for nearest-neighbour and threshold searches, avoiding an all-pairs comparison.

Most pairs come from *heavy users* (``collectors`` in column and attribute names): users with very
many items, such as test devices. Their entries are never fully paired. Instead, each item stores a
list of its heavy users in ascending order of item count, and their exact contribution to a pair's
count is computed by intersecting the two lists.

Two items that share only heavy users are matched on the first one they share. Their overlap cannot
exceed the shorter of the two list suffixes, which gives an upper bound on their similarity: this is
the prefix and length filter of Xiao, Wang, Lin and Yu (2008). A bitmap filter tightens the bound
before a pair is shuffled (Sandes, Teodoro and Melo 2017). Neither filter produces false negatives,
and both hold for any number of heavy users.

This module assumes a binary matrix (all weights are 1).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.randomness import deterministic_uniform
from tallyforge.operators.joins import join_summary
from tallyforge.operators.ranks import top_n_rows
from tallyforge.operators.series import position, with_series_features
from tallyforge.operators.sets import union_all
from tallyforge.plans.skew import get_shuffle_partitions
from tallyforge.plans.workspace import materialize
from tallyforge.similarity.measures import closeness, with_item_columns, with_measures
from tallyforge.similarity.neighbours import nearest_neighbours
from tallyforge.similarity.products import (
    BLOCK_LENGTH,
    add_up,
    list_lengths,
    pairing_task_count,
    user_products,
)

MIN_HEAVY_USER_ITEMS = BLOCK_LENGTH

# A heavy user's items are compared in chunks of roughly this size.
_CHUNK_SIZE = 1024
# Maximum 64-bit words per bitmap. Additional heavy users share bits, which gradually loosens the bound.
_BITMAP_WORDS = 8
# At the threshold, an estimate's standard error is about a quarter of the error tolerance.
_STANDARD_ERRORS = 4


def neighbour_candidates(
    entries: DataFrame, measures: Sequence[str], n: int
) -> DataFrame:
    """Return candidate pairs from which :func:`nearest_neighbours` finds the exact top ``n`` per item and measure.

    Pairs from regular users, plus pairs of items with similar heavy-user lists, give each item a
    provisional ``n``-th neighbour. The item is then compared only with representatives that could reach
    that score. Among items with the same heavy users, the representatives are the ``n + 1`` that gain
    the most from those users and therefore dominate the rest.

    Only the provisional neighbours are materialized. A pair that already ranks below them may be generated
    again without its regular users, which is safe because that can only lower its score.
    """
    matrix = _SplitMatrix(entries, F.count("*"))
    if not matrix.n_collectors:
        return matrix.measure(add_up(matrix.ordinary_pairs))
    sort_orders = {
        ("item",) if measure == "dot_product" else ("squared_norm", "item")
        for measure in measures
    }
    top_items = union_all(
        top_n_rows(matrix.collected, order, n + 1, keys=["collectors"])
        for order in sorted(sort_orders)
    )
    representatives = materialize(top_items.drop("place").distinct(), "leads")
    seed_pairs = matrix.measure(
        add_up(
            matrix.ordinary_pairs.union(
                _sorted_neighbourhood_pairs(representatives, 2 * (n + 1))
            )
        )
    )
    provisional = materialize(nearest_neighbours(seed_pairs, measures, n), "neighbours")

    thresholds = (
        provisional.filter(F.col("place") == n)
        .groupBy("item")
        .pivot("measure", list(measures))
        .max("closeness")
    )
    representative_flags = representatives.select("item", F.lit(True).alias("is_lead"))
    query_items = matrix.collected.join(thresholds, "item", "left").join(
        representative_flags, "item", "left"
    )
    # Lower bound: a non-representative is at least as similar to its representatives as to an item
    # with the same norm that shares exactly its heavy users.
    min_overlap = F.when(F.col("is_lead").isNull(), F.size("collectors")).otherwise(0)
    squared_norm = F.col("squared_norm")
    for name in measures:
        query_items = query_items.withColumn(
            name,
            F.greatest(name, closeness(name, min_overlap, squared_norm, squared_norm)),
        )

    def meets_any_threshold(overlap: Column) -> Column:
        return reduce(
            operator.or_,
            (closeness(name, overlap) >= F.col(f"{name}_i") for name in measures),
        )

    provisional_pairs = provisional.select(
        F.least("item", "neighbour"), F.greatest("item", "neighbour"), "dot_product"
    )
    pairs = (
        matrix.collector_pairs(query_items, representatives, meets_any_threshold)
        .union(provisional_pairs)
        .groupBy("item_i", "item_j")
    )
    return matrix.measure(
        pairs.agg(F.max("dot_product").alias("dot_product")), F.greatest
    )


def approximate_cosines(
    rows: DataFrame, threshold: float, *, error: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return ``item_i``, ``item_j`` and an estimated ``cosine`` for pairs likely to reach ``threshold``.

    ``rows`` must have ``user`` and ``item`` columns. Duplicates count once and rows with a null are ignored.

    Uses DIMSUM sampling (Zadeh and Carlsson, 2013). Rows of popular items are downsampled on read,
    before they are shuffled, so an item's cost grows only with the square root of its user count.
    Nearly all pairs at or above the threshold are returned and estimated within the relative
    ``error``. Rare items are not downsampled.
    """
    if not (0 < threshold <= 1 and 0 < error < 1):
        raise ValueError("threshold and error must lie between 0 and 1")
    rows = rows.select("user", "item").dropna()
    oversampling = (_STANDARD_ERRORS / error) ** 2 / threshold
    sampling_rates = rows.groupBy("item").agg(
        F.sqrt(oversampling / F.approx_count_distinct("user", 0.1)).alias("rate")
    )
    popular_items = materialize(sampling_rates.filter("rate < 1"), "popular-items")
    with_rates = join_summary(
        rows, popular_items, ["item"], popular_items.count()
    ).fillna({"rate": 1.0})
    sampled = with_rates.filter(
        deterministic_uniform(F.struct("user", "item"), seed, "cosine") < F.col("rate")
    ).distinct()

    # Sampling scales a dot product by both items' rates, so each squared norm must be scaled by its rate squared.
    matrix = _SplitMatrix(
        materialize(sampled, "entries").withColumn("weight", F.lit(1)), F.sum("rate")
    )
    min_cosine = threshold * (1 - error)
    heavy_user_items = matrix.collected
    candidates = matrix.collector_pairs(
        heavy_user_items,
        heavy_user_items,
        lambda overlap: closeness("cosine", overlap) >= min_cosine**2,
    )
    pairs = matrix.measure(add_up(matrix.ordinary_pairs.union(candidates)))
    similar_pairs = pairs.filter(F.col("cosine") >= min_cosine)
    return similar_pairs.select(
        "item_i", "item_j", F.least("cosine", F.lit(1.0)).alias("cosine")
    )


class _SplitMatrix:
    """A materialized matrix split into regular users' ``ordinary_pairs`` and per-item lists of heavy users.

    A heavy user has more than ``sqrt(number of entries) / 4`` items, which bounds the size of those lists.
    ``collected`` holds the items with at least one heavy user, along with those users' indices
    (``collectors``), their item counts (``lengths``) and a ``bitmap`` in which each of them flips one bit.
    """

    def __init__(self, entries: DataFrame, squared_norm: Column):
        heavy_threshold = max(MIN_HEAVY_USER_ITEMS, math.isqrt(entries.count()) // 4)
        item_counts = list_lengths(entries)
        heavy_users = item_counts.filter(F.col("length") > heavy_threshold)
        # Chunks are not split further, so a full chunk can use at most one task.
        chunk_pair_count = F.col("length") * F.least("length", F.lit(_CHUNK_SIZE))
        self.n_collectors, n_pairs = heavy_users.agg(
            F.count("*"), F.sum(chunk_pair_count)
        ).first()
        self._n_tasks = max(
            pairing_task_count(entries.sparkSession, n_pairs),
            get_shuffle_partitions(entries.sparkSession),
        )
        indexed_users = with_series_features(
            heavy_users, [], ["length", "user"], {"number": position()}, slices=1
        )
        joined = join_summary(entries, indexed_users, ["user"], self.n_collectors)
        is_heavy_user = F.col("length").isNotNull()
        regular_entries = joined.filter(~is_heavy_user).select("user", "item", "weight")
        self.ordinary_pairs = user_products(
            regular_entries, item_counts.filter(F.col("length") <= heavy_threshold)
        )

        self._n_words = min(self.n_collectors // 64 + 1, _BITMAP_WORDS)
        word_index = F.floor(F.col("number") / 64) % self._n_words
        bit_mask = F.expr("shiftleft(1L, int(number % 64))")
        bitmap = F.array(
            *(
                F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0))
                for index in range(self._n_words)
            )
        )
        heavy_user_list = F.sort_array(
            F.collect_list(F.when(is_heavy_user, F.struct("number", "length")))
        )
        items = joined.groupBy("item").agg(
            squared_norm, heavy_user_list["number"], heavy_user_list["length"], bitmap
        )
        self._items = materialize(
            items.toDF("item", "squared_norm", "collectors", "lengths", "bitmap"),
            "items",
        )
        self.collected = self._items.filter(F.size("collectors") > 0)

    def measure(
        self,
        pairs: DataFrame,
        combine: Callable[[Column, Column], Column] = operator.add,
    ) -> DataFrame:
        """Combine each pair's count with its heavy-user overlap and compute measures for pairs that share a user."""
        pairs = with_item_columns(pairs, self._items.drop("lengths"))
        dot_product = combine(
            F.col("dot_product"),
            F.size(F.array_intersect("collectors_i", "collectors_j")),
        )
        return with_measures(pairs.withColumn("dot_product", dot_product)).filter(
            "dot_product > 0"
        )

    def collector_pairs(
        self,
        query_items: DataFrame,
        candidate_items: DataFrame,
        meets_threshold: Callable[[Column], Column],
    ) -> DataFrame:
        """Return the pairs whose upper bound on heavy-user overlap satisfies ``meets_threshold``.

        In that predicate, query item columns have the suffix ``_i``. Candidate items with the same norm and
        number of ``remaining`` heavy users are first tested as one block. Each heavy user's query items are
        hashed into chunks, and every chunk is joined with all of that user's blocks.
        """
        blocks = (
            _explode_heavy_users(candidate_items)
            .withColumnsRenamed(
                {"squared_norm": "squared_norm_j", "remaining": "remaining_j"}
            )
            .groupBy("collector", "n_pieces", "piece", "squared_norm_j", "remaining_j")
            .agg(F.collect_list(F.struct("item", "size", "bitmap")).alias("block"))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1)))
        )
        # Use an explicit partition count, because chunks are small in bytes but expensive to process.
        queries = _explode_heavy_users(query_items).repartition(
            self._n_tasks, "collector", "piece"
        )
        queries = queries.toDF(*(f"{name}_i" for name in queries.columns))
        suffix_bound = F.least("remaining_i", "remaining_j")
        join_condition = (F.col("collector_i") == F.col("collector")) & (
            F.col("piece_i") == F.col("piece")
        )
        # Force a sort-merge join. If the queries were broadcast, the few tasks holding blocks would generate all pairs.
        pairs = queries.join(
            blocks.hint("merge"), join_condition & meets_threshold(suffix_bound)
        ).select("*", F.inline("block"))

        hamming_distance = sum(
            F.expr(f"bit_count(bitmap_i[{index}] ^ bitmap[{index}])")
            for index in range(self._n_words)
        )
        bitmap_bound = F.shiftright(
            F.col("size_i") + F.col("size") - hamming_distance, 1
        )
        return _placeholder_pairs(
            pairs.filter(meets_threshold(F.least(suffix_bound, bitmap_bound)))
        )


def _explode_heavy_users(items: DataFrame) -> DataFrame:
    exploded = items.select(
        "*",
        F.size("collectors").alias("size"),
        F.posexplode("collectors").alias("at", "collector"),
    )
    n_chunks = F.ceil(F.get("lengths", "at") / _CHUNK_SIZE)
    new_columns = {
        "remaining": F.col("size") - F.col("at"),
        "piece": F.pmod(F.xxhash64("item"), n_chunks),
    }
    return exploded.withColumns({**new_columns, "n_pieces": n_chunks}).drop(
        "collectors", "lengths"
    )


def _sorted_neighbourhood_pairs(items: DataFrame, window_size: int) -> DataFrame:
    """Sort items by their heavy-user lists and pair them within non-overlapping windows of ``window_size``."""
    sort_cols = ["collectors", "squared_norm", "item"]
    ranked = with_series_features(
        items.select(*sort_cols), [], sort_cols, {"place": position()}
    )
    windows = ranked.groupBy(F.ceil(F.col("place") / window_size)).agg(
        F.collect_list("item").alias("run")
    )
    return _placeholder_pairs(
        windows.withColumn("item_i", F.explode("run")).withColumn(
            "item", F.explode("run")
        )
    )


def _placeholder_pairs(rows: DataFrame) -> DataFrame:
    """Return (``item_i``, ``item``) pairs, lower item first, with a ``dot_product`` of 0. Self-pairs are dropped."""
    item_i = F.least("item_i", "item").alias("item_i")
    item_j = F.greatest("item_i", "item").alias("item_j")
    return rows.filter("item_i <> item").select(
        item_i, item_j, F.lit(0).cast("bigint").alias("dot_product")
    )
