"""Utilities for mitigating data skew by distributing hot keys across tasks."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column, as_columns

# Chunks are hash-partitioned, so several small chunks per task balance better than one large chunk.
CHUNKS_PER_TASK = 4
_MIN_PARTITIONS = 8
# More shuffle partitions are expensive to track, so only the session config can exceed this limit.
_MAX_PARTITIONS = 2**15
_UNHASHABLE_TYPE_PATTERN = re.compile("map<|variant")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions to plan for, with a minimum of eight."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        _MIN_PARTITIONS,
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Estimate the task count for up to about ``rows_per_task`` rows each. Use all cores if one task is not enough."""
    if n_rows <= rows_per_task:
        return 1
    target_tasks = max(
        math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
    return min(target_tasks, max(_MAX_PARTITIONS, get_shuffle_partitions(spark)))


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    """Repartition by ``keys`` for a window or aggregation. With no keys or one task, leave the shuffle to Spark.

    Spark coalesces the partitions of implicit shuffles by compressed size, which is a poor estimate
    of task memory usage, and never exceeds the session's configured partition count.
    """
    return df.repartition(n_tasks, *as_columns(keys)) if keys and n_tasks > 1 else df


def with_salt(df: DataFrame, salt_col: str, n_buckets: Column) -> DataFrame:
    """Add a salt in ``[0, n_buckets)`` that distributes a key's rows, including exact duplicates.

    The salt is derived from the row's position in its partition. Rows to be salted are first sorted
    by a content hash, so a retried task assigns the same salts regardless of read order.
    Hashing reads every column, so drop unused columns first.
    """
    hash_inputs = [
        (
            as_column(column).cast("string")
            if _UNHASHABLE_TYPE_PATTERN.search(data_type)
            else as_column(column)
        )
        for column, data_type in df.dtypes
    ]
    sorted_df = df.sortWithinPartitions(F.when(n_buckets > 1, F.xxhash64(*hash_inputs)))
    return sorted_df.withColumn(
        salt_col,
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_buckets).cast("int"),
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    broadcast: bool = False,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Only set ``broadcast`` when the size of ``right`` has a known bound.
    """
    aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    aliased_df = right.withColumnsRenamed(aliases)
    condition = [
        as_column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(
        F.broadcast(aliased_df) if broadcast else aliased_df, condition, how
    ).drop(*aliases.values())
