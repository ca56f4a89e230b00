"""Test that skew joins match plain joins and distribute hot keys across partitions."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyforge.jobs.installs import ZONES, marketplace_lookup_join
from tallyforge.operators import joins
from tallyforge.operators.joins import skew_join
from tallyforge.plans.skew import with_salt
from tallyforge.plans.workspace import enable_checkpoints
from tests.support import assert_same_rows, plan_of, collect_rows, settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def make_skewed_df(spark, value_col, hot_keys, rare_keys):
    """Build a DataFrame with 3,000 rows per entry in ``hot_keys`` and one per entry in ``rare_keys``."""
    hot_df = spark.range(3000).select(
        F.explode(F.lit(hot_keys).cast("array<int>")).alias("key"), "id"
    )
    rare_df = spark.range(1).select(
        F.explode(F.lit(rare_keys).cast("array<int>")).alias("key"), "id"
    )
    return hot_df.union(rare_df).select(
        "key", F.lit("x").alias("kind"), F.col("id").alias(value_col)
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_skew_join_matches_plain_join(spark, how):
    # Covers hot keys with two matches, unmatched and null hot keys, and matched and unmatched rare keys.
    left_df = make_skewed_df(spark, "l", [1, 2, None], [3, 3, 5, 6])
    right_df = make_skewed_df(spark, "r", [3, 4, None], [1, 1, 5, 7])

    joined_df = skew_join(left_df, right_df, ["key", "kind"], how)
    expected_df = left_df.join(right_df, ["key", "kind"], how)

    assert "_salt" in plan_of(joined_df)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)


def test_left_join_distributes_right_side_hot_key_across_partitions(spark):
    fact_df = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    dim_df = spark.range(70_000).toDF("key")

    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = skew_join(dim_df, fact_df, ["key"], "left", unique="left")
        sizes = [
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).agg(F.count("id"))
            )
        ]

    assert sum(sizes) == 60_000
    assert max(sizes) < 15_000


def test_skew_join_distributes_duplicate_rows_from_single_partition(spark):
    duplicates_df = spark.range(40_000, numPartitions=1).select(
        F.lit(0).alias("id"), F.create_map(F.lit(1), F.lit(2))
    )

    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = skew_join(
            duplicates_df, spark.range(5), ["id"], "left", unique="right"
        )
        sizes = [
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]

    assert sum(sizes) == 40_000
    assert max(sizes) < 12_000


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark):
    enable_checkpoints(spark)
    df = spark.range(300, numPartitions=3).select((F.col("id") % 7).alias("key"))
    n_salts = F.when(F.col("key") < 3, 16).otherwise(1)

    first_df, retry_df = (
        df.sortWithinPartitions(F.rand(seed)).checkpoint() for seed in (1, 2)
    )

    assert collect_rows(first_df) != collect_rows(retry_df)
    assert_same_rows(
        with_salt(first_df, "salt", n_salts), with_salt(retry_df, "salt", n_salts)
    )


def test_skew_join_skips_salting_without_hot_keys(spark):
    df = spark.range(5000)

    assert "_salt" not in plan_of(skew_join(df, df, ["id"]))


def test_skew_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="how must be"):
        skew_join(spark.range(1), spark.range(1), ["id"], "left_anti")


def test_lookup_join_is_consistent_across_input_formats(spark, odd_dir):
    columns = dict(
        zip(
            ["code", "zone_name", "zone_no"],
            map(list, zip(*ZONES, strict=True)),
            strict=True,
        )
    )
    expected_df = marketplace_lookup_join(spark, odd_dir)

    for zones in (columns, pd.DataFrame(columns), dict(reversed(columns.items()))):
        result_df = marketplace_lookup_join(spark, odd_dir, zones=zones)
        assert result_df.dtypes == expected_df.dtypes
        assert_same_rows(result_df, expected_df)


def test_lookup_is_broadcast_only_below_size_limit(spark, odd_dir, monkeypatch):
    with settings(spark, SHUFFLE_JOIN_CONF):
        broadcast_df = marketplace_lookup_join(spark, odd_dir)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
        shuffled_df = marketplace_lookup_join(spark, odd_dir)

        assert "BroadcastHashJoin" in plan_of(
            broadcast_df
        ) and "BroadcastHashJoin" not in plan_of(shuffled_df)
        assert_same_rows(shuffled_df, broadcast_df)
