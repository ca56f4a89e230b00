"""Equi-joins that handle key skew on either side.

Spark's adaptive skew handling cannot split the null-supplying side of an outer join or a join that
follows an aggregation on the same key, and it detects skew from input bytes rather than output rows.
This module detects skewed keys from a sample instead. For each skewed key, the side with more rows
is distributed across salt buckets and the other side's rows are replicated to every bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.conditions import all_not_null
from tallyforge.functions.names import as_columns
from tallyforge.operators.columns import global_aggregate
from tallyforge.operators.sets import union_all
from tallyforge.plans.ordering import unnamed_struct
from tallyforge.plans.skew import (
    CHUNKS_PER_TASK,
    join_null_safe,
    get_shuffle_partitions,
    with_salt,
)
from tallyforge.sources.local import LocalData, LocalSchema, from_arrow, to_arrow

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 250_000

# Sample this many rows per task from each side, regardless of its size, capped at this fraction.
_SAMPLES_PER_TASK = 200
_SAMPLE_FRACTION = 0.01
# Keys below this sample count have too few rows to cause a straggler task.
_MIN_SAMPLE_COUNT = 15

JoinType = Literal["inner", "left", "right", "full"]
JoinSide = Literal["left", "right"]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    *,
    unique: JoinSide | None = None,
) -> DataFrame:
    """Return the same result as ``left.join(right, keys, how)``, salting any skewed keys.

    Both sides are counted and sampled to detect skew, so they must be deterministic. ``unique``
    names a side with unique join keys, which is excluded from skew detection. Falls back to a
    regular join if no keys are skewed.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"how must be 'inner', 'left', 'right' or 'full', got {how!r}")
    sides = {"left": left, "right": right}
    skewed_keys_df = _find_skewed_keys(
        {side: df for side, df in sides.items() if side != unique}, keys
    )
    if skewed_keys_df is None:
        return left.join(right, list(keys), how)

    salted = {
        side: _salt_join_side(df, side, keys, skewed_keys_df, side == unique)
        for side, df in sides.items()
    }
    joined_df = salted["left"].join(salted["right"], [*keys, "_salt"], how)
    # A replicated row always matches in some salt bucket, so drop its unmatched replicas.
    left_is_replica = F.col("_left_is_copy")
    right_is_replica = F.col("_right_is_copy")
    should_keep = all_not_null([left_is_replica, right_is_replica]) | ~F.coalesce(
        left_is_replica, right_is_replica
    )
    return joined_df.filter(should_keep).drop(
        "_salt", "_left_is_copy", "_right_is_copy"
    )


def lookup_join(
    rows: DataFrame,
    key: str,
    lookup: LocalData,
    lookup_key: str,
    schema: LocalSchema = None,
) -> DataFrame:
    """Left join a driver-side lookup table, adding its non-key columns. Unmatched rows get nulls.

    See :func:`tallyforge.sources.local.create_dataframe` for ``lookup`` and ``schema``. Lookups of up
    to ``MAX_BROADCAST_BYTES`` are broadcast to avoid shuffling ``rows``.
    """
    arrow_table = to_arrow(lookup, schema)
    lookup_df = from_arrow(rows.sparkSession, arrow_table).withColumnRenamed(
        lookup_key, key
    )
    if arrow_table.nbytes <= MAX_BROADCAST_BYTES:
        joined_df = rows.join(F.broadcast(lookup_df), key, "left")
    else:
        joined_df = skew_join(rows, lookup_df, [key], "left")
    return joined_df.select(
        *as_columns(
            [*rows.columns, *(name for name in lookup_df.columns if name != key)]
        )
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], n_keys: int
) -> DataFrame:
    """Left join a narrow summary with one row per key and at most ``n_keys`` keys, using null-safe equality.

    Uses a broadcast join up to ``MAX_BROADCAST_ROWS`` keys and a skew join above that.
    """
    if n_keys <= MAX_BROADCAST_ROWS:
        return join_null_safe(rows, summary, keys, "left", broadcast=True)
    # Wrap the join keys in a struct so that nulls compare equal.
    left, right = (
        df.withColumn("_keys", unnamed_struct(as_columns(keys)))
        for df in (rows, summary)
    )
    return skew_join(left, right.drop(*keys), ["_keys"], "left", unique="right").drop(
        "_keys"
    )


def _find_skewed_keys(
    sides: dict[str, DataFrame], keys: Sequence[str]
) -> DataFrame | None:
    """Return keys exceeding one task's share of either input or the join output, with their salting parameters.

    There are fewer than three per task. They are collected to the driver so both sides use the same keys.
    """
    spark = next(iter(sides.values())).sparkSession
    row_counts = {side: df.count() for side, df in sides.items()}
    if max(row_counts.values()) * _SAMPLE_FRACTION < _MIN_SAMPLE_COUNT:
        return None
    n_samples = _SAMPLES_PER_TASK * get_shuffle_partitions(spark)
    fractions = {
        side: min(_SAMPLE_FRACTION, n_samples / max(row_counts.get(side, 0), 1))
        for side in ("left", "right")
    }
    sample_df = union_all(
        df.select(*as_columns(keys), F.lit(side).alias("_side")).sample(
            fraction=fractions[side], seed=seed
        )
        for seed, (side, df) in enumerate(sides.items())
    )
    key_counts_df = sample_df.groupBy(*as_columns(keys)).agg(
        *(
            F.count_if(F.col("_side") == side).cast("double").alias(f"_{side}")
            for side in ("left", "right")
        )
    )
    left_count = F.col("_left")
    right_count = F.col("_right")
    loads = [left_count, right_count, left_count * right_count]
    totals = global_aggregate(key_counts_df, F.array(*(F.sum(load) for load in loads)))
    load_fraction = F.greatest(
        *(
            F.try_divide(load, F.col("_totals")[index])
            for index, load in enumerate(loads)
        )
    )

    tasks_needed = load_fraction * get_shuffle_partitions(spark)
    is_left_larger = left_count / fractions["left"] >= right_count / fractions["right"]
    skewed_keys = (
        key_counts_df.withColumn("_totals", totals)
        .filter(
            (tasks_needed > 1)
            & (F.greatest(left_count, right_count) >= _MIN_SAMPLE_COUNT)
        )
        .select(
            *as_columns(keys),
            F.ceil(tasks_needed * CHUNKS_PER_TASK).cast("int").alias("_ways"),
            F.when(is_left_larger, "left").otherwise("right").alias("_dealt_side"),
        )
        .toArrow()
    )
    return from_arrow(spark, skewed_keys) if skewed_keys.num_rows else None


def _salt_join_side(
    rows: DataFrame,
    side: JoinSide,
    keys: Sequence[str],
    skewed_keys_df: DataFrame,
    is_unique: bool,
) -> DataFrame:
    """Salt one side of the join. Only rows distributed across buckets need the sort in :func:`with_salt`."""
    tagged_df = join_null_safe(rows, skewed_keys_df, keys, "left", broadcast=True)
    n_buckets = F.col("_ways")
    is_skewed = F.col("_ways").isNotNull()
    # Null keys never match, so both sides distribute them instead of replicating them.
    is_replica = is_skewed & (F.col("_dealt_side") != side) & all_not_null(keys)
    is_distributed = F.lit(False) if is_unique else is_skewed & ~is_replica
    salts = F.sequence(F.lit(0), F.when(is_replica, n_buckets - 1).otherwise(0))
    exploded_df = tagged_df.filter(~is_distributed).withColumn(
        "_salt", F.explode(salts)
    )
    salted_df = exploded_df.union(
        with_salt(tagged_df.filter(is_distributed), "_salt", n_buckets)
    )
    return salted_df.select(
        *as_columns(rows.columns), is_replica.alias(f"_{side}_is_copy"), "_salt"
    )
