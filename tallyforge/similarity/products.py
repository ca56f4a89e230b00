"""Tiled computation of dot products between the columns of a sparse matrix.

A self-join on the user would send all the work for a user with very many items to a single task,
and that work is quadratic in the item count. To avoid this skew, each user's items are split into
blocks of bounded length. Each pair of a user's blocks forms a tile, tiles are distributed across
all tasks, and each task pre-aggregates its products before the shuffle. Users with a single block
are paired in the task that builds the block. The task count scales with the number of products,
which bounds the aggregation state per task. No users or items are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.joins import join_summary
from tallyforge.operators.series import position, series_sum, with_series_features
from tallyforge.plans.ordering import desc
from tallyforge.plans.skew import (
    get_shuffle_partitions,
    repartition_by_keys,
    estimate_task_count,
)
from tallyforge.plans.workspace import materialize

BLOCK_LENGTH = 128

# Item lists up to this length are numbered by a single task; longer lists are sliced first.
_MAX_UNSLICED_LIST = 100_000
# Bounds aggregation state: a task keeps one partial sum per distinct pair it generates.
_PAIRS_PER_TASK = 1_000_000


def dot_products(
    entries: DataFrame,
    *,
    involving: str | None = None,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Compute the ``dot_product`` of every pair ``item_i`` < ``item_j`` that shares a user.

    ``involving`` names a boolean column that flags entries. If set, products of two unflagged entries
    are skipped. Flagging the new entries therefore gives their incremental contribution to the dot products.
    """
    return add_up(
        user_products(entries, list_lengths(entries), involving, block_length)
    )


def list_lengths(entries: DataFrame) -> DataFrame:
    """Return a materialized table of the item count (``length``) per ``user``."""
    return materialize(
        entries.groupBy("user").agg(F.count("*").alias("length")), "list-lengths"
    )


def pairing_task_count(spark: SparkSession, n_pairs: float | None) -> int:
    """Estimate the task count for generating ``n_pairs`` pairs. ``None`` (a sum over no users) is treated as 0."""
    return estimate_task_count(spark, int(n_pairs or 0), _PAIRS_PER_TASK)


def user_products(
    entries: DataFrame,
    item_counts: DataFrame,
    involving: str | None = None,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Return one :func:`dot_products` term per user and pair, given ``item_counts`` from :func:`list_lengths`."""
    flagged = entries.withColumn(
        "is_marked", F.col(involving).eqNullSafe(True) if involving else F.lit(True)
    )
    length = F.col("length")
    is_tiled = length > block_length
    n_pairs = length * (length - 1) / 2
    n_tiled_users, max_length, *pair_counts = item_counts.agg(
        F.count_if(is_tiled),
        F.max(length),
        F.sum(F.when(is_tiled, n_pairs)),
        F.sum(F.when(~is_tiled, n_pairs)),
    ).first()
    n_tile_tasks, n_block_tasks = (
        pairing_task_count(entries.sparkSession, count) for count in pair_counts
    )
    if n_tiled_users:
        joined = join_summary(
            flagged, item_counts.filter(is_tiled), ["user"], n_tiled_users
        )
        needs_split = length.isNotNull()
        blocks = _split_into_blocks(
            joined.filter(needs_split),
            block_length,
            1 if max_length <= _MAX_UNSLICED_LIST else None,
        )
        tiles = _pair_blocks(blocks, n_tile_tasks).union(
            _build_single_blocks(joined.filter(~needs_split), n_block_tasks)
        )
    else:
        tiles = _build_single_blocks(flagged, n_block_tasks)
    block_suffix = F.slice("block", F.col("index") + 2, block_length)
    return (
        tiles.select("*", F.posexplode("block").alias("index", "a"))
        # Flagged entries sort first, so an unflagged entry could only pair with other unflagged entries.
        .filter("a.is_marked")
        .select("a", F.explode(F.coalesce("later_block", block_suffix)).alias("b"))
        .select(
            F.least("a.item", "b.item"),
            F.greatest("a.item", "b.item"),
            F.col("a.weight") * F.col("b.weight"),
        )
        .toDF("item_i", "item_j", "dot_product")
    )


def add_up(products: DataFrame) -> DataFrame:
    """Sum the dot product terms for each item pair."""
    return products.groupBy("item_i", "item_j").agg(
        F.sum("dot_product").alias("dot_product")
    )


def _collect_sorted_entries() -> Column:
    return F.sort_array(
        F.collect_list(F.struct("is_marked", "item", "weight")), asc=False
    )


def _build_single_blocks(entries: DataFrame, n_tasks: int) -> DataFrame:
    blocks = (
        repartition_by_keys(entries, ["user"], n_tasks)
        .groupBy("user")
        .agg(_collect_sorted_entries().alias("block"))
    )
    return blocks.selectExpr("block", "NULL AS later_block")


def _split_into_blocks(
    entries: DataFrame, block_length: int, slices: int | None
) -> DataFrame:
    """Split each user's ``entries`` into blocks with a 1-based ``number`` and the total and flagged block counts."""
    features = {
        "number": position(),
        "n_blocks": series_sum(F.lit(1)),
        "n_marked_blocks": series_sum(F.col("is_marked").cast("int")),
    }
    numbered = with_series_features(
        entries, ["user"], [desc("is_marked"), "item"], features, slices=slices
    )
    with_blocks = numbered.withColumns(
        {name: F.ceil(F.col(name) / block_length) for name in features}
    )
    return with_blocks.groupBy("user", *features).agg(
        _collect_sorted_entries().alias("entries")
    )


def _pair_blocks(blocks: DataFrame, min_tasks: int) -> DataFrame:
    """Pair each ``block`` with each ``later_block`` of the same user. A null ``later_block`` denotes a self-pair."""
    number = F.col("number")
    partner = F.col("partner")
    n_flagged_blocks = F.col("n_marked_blocks")
    last_partner = F.when(number <= n_flagged_blocks, F.col("n_blocks")).otherwise(
        n_flagged_blocks
    )
    # Use an explicit partition count, because blocks and tiles are small in bytes but expensive to process.
    n_tasks = max(min_tasks, get_shuffle_partitions(blocks.sparkSession))
    return (
        blocks.filter(n_flagged_blocks > 0)
        # Repartition before exploding, or a single task would write every copy of a large user's blocks.
        .repartition(n_tasks, "user", "number")
        .withColumn("partner", F.explode(F.sequence(F.lit(1), last_partner)))
        .withColumn(
            "tile",
            F.struct("user", F.least(number, partner), F.greatest(number, partner)),
        )
        .repartition(n_tasks, "tile")
        .groupBy("tile")
        .agg(
            F.first(
                F.when(number <= partner, F.col("entries")), ignorenulls=True
            ).alias("block"),
            F.first(F.when(number > partner, F.col("entries")), ignorenulls=True).alias(
                "later_block"
            ),
        )
        .drop("tile")
    )
