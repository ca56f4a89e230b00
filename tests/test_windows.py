"""Sliced windows match Spark's native window functions and distribute large groups across tasks."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyforge.operators import joins, ranks, series
from tallyforge.operators.ranks import top_n_rows, with_ranks, with_global_ranks
from tallyforge.operators.series import with_series_features
from tallyforge.plans.ordering import desc, sort_columns
from tallyforge.plans.slices import SLICE, find_slice_boundaries
from tallyforge.plans.windows import WindowStep, with_windows
from tallyforge.sources.local import create_dataframe
from tests.support import (
    SIZE_BASED_COALESCE_CONF,
    assert_same_rows,
    max_partition_size,
    plan_of,
    collect_rows,
    settings,
)


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice(["big", "big", "big", None, None, "a", "b", f"lone{row_id}"]),
            rng.choice([None, *range(12)]),
            rng.choice([None, None, None, -4, 0, 3, 2**31 - 1]),
            rng.choice(
                [None, 7.0, 7.0, 7.0, 0.0, -0.0, math.nan, -math.inf, rng.random()]
            ),
            1.5 * row_id if row_id % 90 == 45 else None,
        )
        for row_id in range(400)
    ]
    return create_dataframe(
        spark,
        rows,
        "id int, key string, step int, amount int, score double, rare double",
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key and a null value."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(90_000).select(
        "id",
        F.when(is_hot, -1).otherwise(F.col("id") % 500).alias("key"),
        F.when(~is_hot, F.col("id")).alias("value"),
    )


@pytest.mark.parametrize("slices", [1, 2, 7, 300])
@pytest.mark.parametrize("keys", [["key"], []])
def test_series_features_match_native_windows(readings, keys, slices):
    window = Window.partitionBy(*keys).orderBy("step", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, 0)
    following_window = window.rowsBetween(0, Window.unboundedFollowing)
    partition_window = Window.partitionBy(*keys)
    cases = [
        (series.position(), F.row_number().over(window)),
        (series.reverse_row_number(), F.count("*").over(following_window)),
        (series.lag("amount"), F.lag("amount").over(window)),
        (series.lag("amount", 5), F.lag("amount", 5).over(window)),
        (series.lead("amount", 3), F.lead("amount", 3).over(window)),
        (series.running_sum("amount"), F.sum("amount").over(preceding_window)),
        (series.rolling_sum("amount", 1), F.col("amount")),
        (
            series.rolling_sum("amount", 4),
            F.sum("amount").over(window.rowsBetween(-3, 0)),
        ),
        (
            series.rolling_mean("amount", 20),
            F.avg("amount").over(window.rowsBetween(-19, 0)),
        ),
        (series.series_sum("amount"), F.sum("amount").over(partition_window)),
        (series.series_mean("amount"), F.avg("amount").over(partition_window)),
        (
            series.fill_forward("rare"),
            F.last("rare", ignorenulls=True).over(preceding_window),
        ),
        (
            series.fill_backward("rare"),
            F.first("rare", ignorenulls=True).over(following_window),
        ),
    ]
    features = {f"f{i}": feature for i, (feature, _) in enumerate(cases)}

    result_df = with_series_features(
        readings, keys, ["step", "id"], features, slices=slices
    )

    assert_same_rows(
        result_df, readings.select("*", *(expected_col for _, expected_col in cases))
    )


@pytest.mark.parametrize(
    "order", [[desc("step"), "id"], [desc("step"), desc("id")], ["step", desc("id")]]
)
def test_series_features_support_mixed_sort_directions(readings, order):
    window = Window.partitionBy("key").orderBy(*sort_columns(order))
    features = {"place": series.position(), "before": series.lag("id")}

    result_df = with_series_features(readings, ["key"], order, features, slices=20)

    assert_same_rows(
        result_df,
        readings.select("*", F.row_number().over(window), F.lag("id").over(window)),
    )


@pytest.mark.parametrize("slices", [1, 3, 100])
@pytest.mark.parametrize(("keys", "by"), [(["key"], "score"), ([], desc("score"))])
def test_ranks_match_native_windows(readings, keys, by, slices):
    window = Window.partitionBy(*keys).orderBy(*sort_columns([by]))
    null_split_window = Window.partitionBy(*keys, F.col("score").isNull())
    ordered_null_split_window = null_split_window.orderBy(*sort_columns([by]))
    mean_rank = (
        F.rank().over(ordered_null_split_window)
        + F.count("*").over(ordered_null_split_window)
    ) / 2
    features = {
        "rank": ranks.rank(),
        "dense": ranks.dense_rank(),
        "percent": ranks.percent_rank(),
        "fraction": ranks.average_rank_fraction(),
    }

    expected_df = readings.select(
        "*",
        F.rank().over(window),
        F.dense_rank().over(window),
        F.percent_rank().over(window),
        F.when(
            F.col("score").isNotNull(), mean_rank / F.count("*").over(null_split_window)
        ),
    )
    assert_same_rows(
        with_ranks(readings, keys, by, features, slices=slices), expected_df
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_global_ranks_match_native_windows(readings, monkeypatch, max_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    window = Window.orderBy(F.desc("score"))

    ranked_df = with_global_ranks(readings, desc("score"))

    assert_same_rows(
        ranked_df,
        readings.select("*", F.rank().over(window), F.dense_rank().over(window)),
    )


def test_high_cardinality_global_ranks_are_sliced_and_salted(skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)
    window = Window.orderBy("value")

    ranked_df = with_global_ranks(skewed, "value")

    assert SLICE in plan_of(ranked_df) and "_salt" in plan_of(ranked_df)
    assert_same_rows(
        ranked_df,
        skewed.select("*", F.rank().over(window), F.dense_rank().over(window)),
    )


@pytest.mark.parametrize("null_key", [-1, 7])
def test_multiple_windows_isolate_hot_key_without_losing_rows(skewed, null_key):
    df = skewed.select(
        "id",
        F.nullif("key", F.lit(null_key)).alias("key"),
        (F.col("id") % 2).alias("part"),
    )
    steps = [
        WindowStep(["key"], ["id"], {"before": series.lag("id")}),
        WindowStep(["key", "part"], [desc("id")], {"place": series.position()}),
    ]

    result_df = with_windows(df, *steps)

    native_windows = [
        Window.partitionBy(*step.keys).orderBy(*sort_columns(step.order))
        for step in steps
    ]
    assert "Union" in plan_of(result_df)
    assert_same_rows(
        result_df,
        df.select(
            "*",
            F.lag("id").over(native_windows[0]),
            F.row_number().over(native_windows[1]),
        ),
    )


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("string", ["", '"', "\\", "a", "é", "￮", "\U0001f600"]),
        (
            "date",
            [date(1, 1, 1), date(1582, 10, 10), date(2024, 2, 29), date(9999, 12, 31)],
        ),
        (
            "timestamp_ntz",
            [datetime(2024, 3, 10, 2, 30, 0, microsecond) for microsecond in range(6)],
        ),
        ("decimal(30,10)", [Decimal(10**19) + Decimal(i) / 10**5 for i in range(6)]),
        ("bigint", [-(2**63), 0, 2**63 - 2, 2**63 - 1]),
    ],
)
def test_slicing_supports_orderable_types(spark, data_type, values):
    df = create_dataframe(
        spark, [(value,) for value in reversed(values)], f"`a.b` {data_type}"
    )

    numbered_df = with_series_features(
        df, [], ["a.b"], {"place": series.position()}, slices=4
    )

    assert_same_rows(
        numbered_df,
        [(value, row_number) for row_number, value in enumerate(values, start=1)],
    )


def test_days_since_excludes_current_row_event(spark):
    rows = [
        (date(2024, 1, 1), False),
        (date(2024, 1, 5), True),
        (date(2024, 3, 1), True),
        (date(2024, 3, 2), False),
    ]
    df = create_dataframe(spark, rows, "day date, event boolean")

    result_df = with_series_features(
        df, [], ["day"], {"gap": series.days_since(F.col("event"), "day")}, slices=4
    )

    assert [gap for *_, gap in sorted(collect_rows(result_df))] == [None, None, 56, 1]


def test_only_hot_key_is_split_into_balanced_slices(skewed):
    (slicing,) = find_slice_boundaries(skewed, [(["key"], ["id"])])

    slice_sizes = collect_rows(slicing.assign(skewed).groupBy("key", SLICE).count())

    assert {slice_id for key, slice_id, _ in slice_sizes if key != -1} == {0}
    assert max(size for *_, size in slice_sizes) < 6000


def test_balanced_groups_use_native_window_with_one_shuffle(skewed):
    balanced_df = skewed.filter("key >= 0")

    plan = plan_of(
        with_series_features(
            balanced_df, ["key"], ["id"], {"sum": series.rolling_sum("value", 3)}
        )
    )

    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_ranking_distributes_skewed_value_across_partitions(spark, skewed):
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        },
    ):
        ranked_df = with_ranks(skewed, [], "value", {"rank": ranks.rank()})
        partition_stats = collect_rows(
            ranked_df.groupBy(F.spark_partition_id()).agg(
                F.count("*"), F.count_if(F.col("rank") == 1)
            )
        )

    assert sum(top_rank_count for *_, top_rank_count in partition_stats) == 30_000
    assert max(size for _, size, _ in partition_stats) < 15_000


def test_series_features_scale_to_thousands_of_slices(skewed):
    numbered_df = with_series_features(
        skewed, [], ["id"], {"place": series.position()}, slices=4000
    )

    assert numbered_df.filter(F.col("place") != F.col("id") + 1).isEmpty()


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_rows_per_group(skewed, n):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))

    top_n_df = top_n_rows(skewed, [desc("id")], n, keys=["key"])

    assert_same_rows(
        top_n_df, skewed.withColumn("place", row_number).filter(F.col("place") <= n)
    )


def test_top_n_rows_applies_limit_before_shuffle(skewed):
    plan = plan_of(top_n_rows(skewed, ["id"], 3, keys=["key"]))

    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_rejects_invalid_arguments(readings):
    with pytest.raises(ValueError, match="at least 1"):
        series.rolling_sum("amount", 0)
    with pytest.raises(ValueError, match="non-empty list"):
        with_series_features(readings, ["key"], [], {"place": series.position()})
    with pytest.raises(TypeError, match="list of columns"):
        with_series_features(readings, "key", ["id"], {"place": series.position()})


@pytest.mark.parametrize(
    "key", ["id % 5000", "if(id % 6 = 0, -1, id % 5000)", "id div 2000000"]
)
def test_partition_size_stays_bounded_for_large_tables(spark, key):
    df = spark.range(4_000_000).selectExpr("id", f"{key} AS key")

    with settings(spark, SIZE_BASED_COALESCE_CONF):
        numbered_df = with_series_features(
            df, ["key"], ["id"], {"place": series.position()}
        )

        assert max_partition_size(numbered_df) <= 650_000


def test_higher_parallelism_preserves_features_and_shuffle_count(skewed, monkeypatch):
    df = skewed.withColumn("side", F.col("id") % 7 == 0)
    steps = [
        WindowStep(
            ["key"],
            ["id"],
            {"recent": series.rolling_sum("value", 4), "next": series.lead("id")},
        ),
        WindowStep(["key", "side"], [desc("id")], {"place": series.position()}),
        WindowStep(["key"], ["value"], {"rank": ranks.rank()}, spread_ties=True),
    ]
    baseline_df = with_windows(df, *steps)
    monkeypatch.setattr("tallyforge.plans.slices._ROWS_PER_TASK", 5000)

    high_parallelism_df = with_windows(df, *steps)

    assert plan_of(high_parallelism_df).count(" Exchange ") == plan_of(
        baseline_df
    ).count(" Exchange ")
    assert_same_rows(high_parallelism_df, baseline_df)


@pytest.mark.parametrize(
    "key",
    [
        "if(key < 0, 1D, if(id % 2 = 0, 0D, -0D) * (key % 50) + key div 50 * 2)",
        "collate(if(key < 0, 'hot', concat(if(id % 7 = 0, 'k', 'K'), key)), 'UTF8_LCASE')",
    ],
)
def test_equal_keys_with_different_representations_stay_grouped_at_high_parallelism(
    skewed, monkeypatch, key
):
    monkeypatch.setattr("tallyforge.plans.slices._ROWS_PER_TASK", 10_000)
    df = skewed.selectExpr("id", f"{key} AS key")

    numbered_df = with_series_features(
        df, ["key"], ["id"], {"place": series.position()}
    )

    expected_col = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(numbered_df.drop("key"), df.select("id", expected_col))
