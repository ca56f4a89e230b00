"""Test percentiles, outlier fences, histograms and column profiles against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.jobs import quote_statistics
from tallyforge.operators import percentiles
from tallyforge.operators.columns import numeric_columns, share_of_total
from tallyforge.operators.distributions import (
    DECILES,
    density_curve,
    describe,
    histogram,
)
from tallyforge.operators.outliers import (
    approximate_fences,
    exact_fences,
    flag_outliers,
    with_group_fences,
)
from tallyforge.operators.percentiles import group_percentiles, summarise_columns
from tallyforge.operators.profile import approximate_distinct_counts, correlation_matrix
from tallyforge.sources.local import create_dataframe
from tests.support import assert_same_rows, data_dir, collect_rows, run_sql

PERCENTS = [100, 0, 0.01, 10, 25, 25.01, 33.3, 50, 90, 99.99]


def edge_case_columns(n_rows):
    rng = np.random.default_rng(n_rows)
    return {
        "long tail": rng.lognormal(0, 4, n_rows),
        "one.third": np.where(rng.random(n_rows) < 1 / 3, 0.5, rng.random(n_rows)),
        "ascending": np.arange(n_rows, dtype=float),
        "two values": (np.arange(n_rows) >= n_rows // 2).astype(float),
    }


@pytest.mark.parametrize("n", [1, 2, 11, 1999, 2000, 2001, 4999, 5000, 5001, 120_000])
def test_column_percentiles_are_exact(spark, n):
    columns = edge_case_columns(n)

    summaries = summarise_columns(
        create_dataframe(spark, columns), list(columns), PERCENTS
    )

    for name, values in columns.items():
        assert list(summaries[name].percentiles.values()) == pytest.approx(
            np.percentile(values, PERCENTS), rel=1e-9
        )
        assert (summaries[name].count, summaries[name].min, summaries[name].max) == (
            n,
            values.min(),
            values.max(),
        )


def test_percentiles_are_exact_when_brackets_exceed_task_limit(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "MAX_VALUES_PER_TASK", 10)
    values = edge_case_columns(30_000)["long tail"]

    actual = summarise_columns(create_dataframe(spark, {"x": values}), ["x"], PERCENTS)[
        "x"
    ].percentiles

    assert list(actual.values()) == pytest.approx(
        np.percentile(values, PERCENTS), rel=1e-9
    )


@pytest.mark.parametrize("n_sampled", [20, 3000])
def test_percentiles_are_exact_with_unrepresentative_sample(
    spark, monkeypatch, n_sampled
):
    monkeypatch.setattr(percentiles, "MAX_SAMPLED_ROWS", n_sampled)
    dense = edge_case_columns(300_000)["long tail"]
    # Too few values are sampled from this column for the estimated bounds to contain the true percentiles.
    sparse = np.where(np.arange(len(dense)) % 100 == 0, dense, np.nan)

    actual = summarise_columns(
        create_dataframe(spark, {"dense": dense, "sparse": sparse}),
        ["dense", "sparse"],
        PERCENTS,
    )

    for name, values in (("dense", dense), ("sparse", sparse)):
        assert list(actual[name].percentiles.values()) == pytest.approx(
            np.nanpercentile(values, PERCENTS), rel=1e-9
        )


def test_group_percentiles_are_exact_with_skewed_groups(spark):
    values = edge_case_columns(40_000)["one.third"]
    keys = np.where(np.arange(40_000) % 2 == 0, -1, np.arange(40_000) % 21)

    result_df = group_percentiles(
        create_dataframe(spark, {"key": keys, "x": values}), ["key"], "x", PERCENTS
    )

    groups = {int(key): values[keys == key] for key in set(keys)}
    assert_same_rows(
        result_df,
        [
            (key, len(x), np.percentile(x, PERCENTS).tolist())
            for key, x in groups.items()
        ],
    )


def test_out_of_range_percentiles_are_rejected(spark):
    with pytest.raises(ValueError, match="from 0 to 100"):
        summarise_columns(spark.range(3), ["id"], [101])


def test_describe_handles_columns_with_one_or_no_finite_values(spark):
    df = create_dataframe(
        spark, [(4, math.nan), (None, math.inf)], "one int, none double"
    )

    assert collect_rows(describe(df, ["one", "none"], [50])) == [
        ("count", 1, 0),
        ("mean", 4, None),
        ("stddev", None, None),
        ("min", 4, None),
        ("max", 4, None),
        ("50%", 4, None),
    ]


@pytest.mark.parametrize("find_fences", [exact_fences, approximate_fences])
def test_values_equal_to_fence_are_not_outliers(spark, find_fences):
    values = [-1.5, -1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 7.0, 7.5, None, math.inf]
    df = create_dataframe(spark, {"x": values})

    flagged_df = flag_outliers(df, find_fences(df, ["x"]))

    assert_same_rows(
        flagged_df, zip(values, [True, *[False] * 7, True, None, None], strict=True)
    )


def test_group_fences_support_null_keys(spark):
    df = create_dataframe(
        spark,
        [(None, 1.0), (None, 3.0), ("a", 5.0), ("b", None)],
        "key string, x double",
    )

    assert_same_rows(
        with_group_fences(df, ["key"], "x"),
        [
            (None, 1.0, 0.0, 4.0),
            (None, 3.0, 0.0, 4.0),
            ("a", 5.0, 5.0, 5.0),
            ("b", None, None, None),
        ],
    )


def test_histogram_with_uneven_bins_matches_numpy(spark):
    values = edge_case_columns(500)["one.third"]
    edges = [0.1, 0.2, 0.45, 0.5]

    bins = collect_rows(histogram(create_dataframe(spark, {"x": values}), "x", edges))

    assert [count for _, _, count, _ in bins] == np.histogram(values, edges)[0].tolist()
    with pytest.raises(ValueError, match="increasing"):
        histogram(spark.range(1), "id", [1, 1])


def test_density_integrates_to_one_and_requires_two_distinct_values(spark):
    curve = density_curve(spark.range(1000), "id").orderBy("x").toPandas()

    assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=0.01)
    assert density_curve(spark.range(9).select(F.lit(0.1).alias("x")), "x").isEmpty()


def test_correlations_are_stable_with_large_offsets_and_tiny_scales(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=2000)
    columns = {
        "far": 1e8 + base,
        "tiny": 1e-9 * (base + rng.normal(size=2000)),
        "mirror": -base,
    }
    expected = np.corrcoef(list(columns.values()))

    actual = {
        (i, j): r
        for i, j, _, r in collect_rows(
            correlation_matrix(create_dataframe(spark, columns), list(columns))
        )
    }

    assert [actual[i, j] for i in columns for j in columns] == pytest.approx(
        expected.ravel(), abs=1e-7
    )
    assert all(-1 <= r <= 1 for r in actual.values())


@pytest.mark.parametrize("scale", [1e100, 1e-100, 1e300, 1e-300])
def test_correlations_are_stable_at_extreme_magnitudes(spark, scale):
    columns = {
        "x": [0.0, 0.0, 0.0, scale],
        "y": [1.0, 2.0, 3.0, 6.0],
        "constant": [scale / 3] * 4,
    }

    actual = {
        (i, j): r
        for i, j, _, r in collect_rows(
            correlation_matrix(create_dataframe(spark, columns), list(columns))
        )
    }

    assert actual["x", "x"] == actual["y", "y"] == 1
    assert actual["x", "y"] == actual["y", "x"] == pytest.approx((6 / 7) ** 0.5)
    assert {r for pair, r in actual.items() if "constant" in pair} == {None}


def test_single_column_correlates_with_itself(spark):
    assert collect_rows(correlation_matrix(spark.range(3), ["id"])) == [
        ("id", "id", 3, 1.0)
    ]


def test_share_of_zero_total_is_null(spark):
    df = create_dataframe(spark, {"x": [2.0, -2.0]})

    assert collect_rows(df.select(share_of_total(df, "x"))) == [(None,), (None,)]


def test_numeric_columns_are_selected_by_data_type(spark):
    df = create_dataframe(
        spark,
        [],
        "a tinyint, b string, c decimal(9,2), d boolean, e float, f array<int>",
    )

    assert numeric_columns(df) == ["a", "c", "e"]


def test_approximate_distinct_counts_on_quotes(spark, any_dir):
    columns, (exact_counts,) = run_sql(
        "SELECT count(DISTINCT COLUMNS(*)) FROM prices", any_dir
    )
    _, (non_null_counts,) = run_sql("SELECT count(COLUMNS(*)) FROM prices", any_dir)

    actual = collect_rows(quote_statistics.price_distinct_counts_approx(spark, any_dir))

    assert [row[:2] for row in actual] == list(
        zip(columns, non_null_counts, strict=True)
    )
    assert [row[2] for row in actual] == pytest.approx(exact_counts, rel=0.03)


def test_approximate_distinct_counts_at_high_cardinality(spark):
    df = spark.range(600_000).select((F.col("id") % 400_000 / 7).alias("x"))

    assert approximate_distinct_counts(df).first().approx_distinct == pytest.approx(
        400_000, rel=0.03
    )


def test_approximate_deciles_are_within_rank_error_bound(spark, odd_dir):
    for input_dir in (odd_dir, data_dir("sf0.01")):
        sql = "SELECT exchange_code, list(price ORDER BY price) FROM prices WHERE isfinite(price) GROUP BY ALL"
        groups = dict(run_sql(sql, input_dir)[1])

        actual = collect_rows(quote_statistics.price_deciles_approx(spark, input_dir))

        assert_same_rows(
            [row[:2] for row in actual],
            [(code, percent) for code in groups for percent in DECILES],
        )
        for code, percent, n, price in actual:
            prices = groups[code]
            min_rank = np.searchsorted(prices, price, "left") + 1
            max_rank = np.searchsorted(prices, price, "right")
            tolerance = 0.002 * n + 1
            assert n == len(prices) and min_rank <= max_rank
            assert min_rank - tolerance <= n * percent / 100 <= max_rank + tolerance
            assert price == {0: prices[0], 100: prices[-1]}.get(percent, price)
