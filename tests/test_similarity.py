"""Test item similarity against dense matrix products."""

from __future__ import annotations

import heapq
import math
import re
from fractions import Fraction
from functools import partial

import numpy as np
import pytest

from tallyforge.jobs import apps, get_reference_sql
from tallyforge.plans.workspace import materialize
from tallyforge.similarity.candidates import approximate_cosines, neighbour_candidates
from tallyforge.similarity.measures import MEASURES, item_similarity
from tallyforge.similarity.neighbours import nearest_neighbours
from tallyforge.similarity.products import add_up, dot_products
from tallyforge.sources.local import create_dataframe
from tallyforge.sources.tables import read_table
from tests.support import (
    SIZE_BASED_COALESCE_CONF,
    assert_matches_sql,
    assert_same_rows,
    max_partition_size,
    plan_of,
    collect_rows,
    run_sql,
    settings,
)


def matrix_to_entries(spark, matrix, **extra_columns):
    users, items = np.nonzero(matrix)
    columns = {
        name: values[users, items]
        for name, values in {"weight": matrix, **extra_columns}.items()
    }
    return create_dataframe(spark, {"user": users, "item": items, **columns})


def upper_triangle_entries(products):
    return [
        (int(i), int(j), int(products[i, j]))
        for i, j in zip(*np.nonzero(np.triu(products, 1)), strict=True)
    ]


def exact_cosines(matrix):
    products = matrix.T @ matrix
    return {
        (i, j): dot / np.sqrt(products[i, i] * products[j, j])
        for i, j, dot in upper_triangle_entries(products)
    }


def exact_neighbours(matrix, measures, k):
    """Yield each item's top-k neighbours per measure, using exact fractions so that equal scores tie."""
    score_fns = {
        "cosine": lambda dot, a, b: Fraction(dot * dot, a * b),
        "dot_product": lambda dot, a, b: dot,
        "jaccard": lambda dot, a, b: Fraction(dot, a + b - dot),
        "lift": lambda dot, a, b: Fraction(dot, a * b),
    }
    products = (matrix.T @ matrix).tolist()
    for measure in measures:
        for i, row in enumerate(products):
            scored = [
                (-score_fns[measure](c, row[i], products[j][j]), j)
                for j, c in enumerate(row)
                if c and j != i
            ]
            yield from (
                (measure, i, j, rank)
                for rank, (_, j) in enumerate(heapq.nsmallest(k, scored), 1)
            )


def make_heavy_user_matrix(n_heavy_users):
    """Build a user-item matrix where heavy users have most of the 200 items and regular users have few.

    Half of the items have no regular users.
    """
    rng = np.random.default_rng(n_heavy_users)
    popularity = rng.permutation(
        np.append(np.geomspace(0.001, 0.15, 100), np.zeros(100))
    )
    return np.vstack(
        [rng.random((n_heavy_users, 200)) < 0.8, rng.random((400, 200)) < popularity]
    ).astype(np.int64)


def assert_good_estimates(estimates, exact):
    approx = {(i, j): cosine for i, j, cosine in estimates}
    is_close = [
        abs(approx.get(pair, 0) - cosine) <= 0.2 * cosine
        for pair, cosine in exact.items()
        if cosine >= 0.1
    ]
    assert len(approx) == len(estimates)
    assert sum(is_close) >= 0.95 * len(is_close)
    assert sum(exact[pair] < 0.05 for pair in approx) <= 0.05 * len(approx)
    assert all(0 < cosine <= 1 for cosine in approx.values())


@pytest.fixture(scope="module")
def ratings():
    """Return ratings where one user has every item, one item has nearly every user, and some users have 0-1 items."""
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 6, (40, 30)) * (rng.random((40, 30)) < 0.12)
    matrix[0, :], matrix[:35, 7] = 2, 5
    return matrix


@pytest.mark.parametrize("block_length", [1, 4, 30, 128])
def test_tiled_dot_products_match_matrix_product(
    spark, ratings, monkeypatch, block_length
):
    monkeypatch.setattr("tallyforge.similarity.products._MAX_UNSLICED_LIST", 10)
    monkeypatch.setattr("tallyforge.plans.slices._MIN_ROWS_PER_SLICE", 2)

    products_df = dot_products(
        matrix_to_entries(spark, ratings), block_length=block_length
    )

    assert_same_rows(products_df, upper_triangle_entries(ratings.T @ ratings))


@pytest.mark.parametrize("block_length", [3, 128])
def test_incremental_dot_products_return_delta(spark, ratings, block_length):
    is_new = np.random.default_rng(4).random(ratings.shape) < 0.3
    old_ratings = ratings * ~is_new

    delta_df = dot_products(
        matrix_to_entries(spark, ratings, is_new=is_new),
        involving="is_new",
        block_length=block_length,
    )

    assert_same_rows(
        delta_df,
        upper_triangle_entries(ratings.T @ ratings - old_ratings.T @ old_ratings),
    )


def test_similarity_measures_on_small_matrix(spark):
    matrix = np.array([[1, 1, 0], [1, 1, 0], [1, 0, 0], [1, 0, 0], [0, 0, 1]])

    scores_df = item_similarity(matrix_to_entries(spark, matrix)).select(
        "item_i", "item_j", "cosine", "jaccard", "lift"
    )

    assert_same_rows(scores_df, [(0, 1, 0.5**0.5, 0.5, 1.25)])


@pytest.mark.parametrize("n_collectors", [0, 1, 3, 70])
def test_candidates_include_all_nearest_neighbours(spark, n_collectors):
    matrix = make_heavy_user_matrix(n_collectors)

    neighbours_df = nearest_neighbours(
        neighbour_candidates(matrix_to_entries(spark, matrix), MEASURES, 4), MEASURES, 4
    )

    assert_same_rows(
        neighbours_df.select("measure", "item", "neighbour", "place"),
        exact_neighbours(matrix, MEASURES, 4),
    )


@pytest.mark.parametrize("n_collectors", [12, 64, 200])
def test_neighbours_are_exact_for_heavy_users_with_different_items(spark, n_collectors):
    matrix = (np.random.default_rng(1).random((n_collectors, 300)) < 0.55).astype(
        np.int64
    )

    pairs_df = materialize(
        neighbour_candidates(matrix_to_entries(spark, matrix), ["jaccard"], 3), "pairs"
    )

    neighbours_df = nearest_neighbours(pairs_df, ["jaccard"], 3).select(
        "measure", "item", "neighbour", "place"
    )
    assert_same_rows(neighbours_df, exact_neighbours(matrix, ["jaccard"], 3))
    assert pairs_df.count() <= 0.7 * len(upper_triangle_entries(matrix.T @ matrix))


@pytest.mark.parametrize("n_collectors", [1, 64])
def test_candidate_count_is_linear_in_heavy_user_items(spark, n_collectors):
    n_items = 50_000 // math.isqrt(n_collectors)
    entries_df = spark.range(n_collectors * n_items).selectExpr(
        f"id % {n_collectors}", f"id div {n_collectors}", "1L"
    )

    pairs_df = neighbour_candidates(
        entries_df.toDF("user", "item", "weight"), ["jaccard"], 4
    )

    assert pairs_df.count() <= 5 * n_items


def test_pairs_from_regular_users_are_pruned_to_top_k(spark):
    matrix = (np.random.default_rng(2).random((300, 200)) < 0.2).astype(np.int64)
    matrix[0] = 1

    pairs_df = materialize(
        neighbour_candidates(matrix_to_entries(spark, matrix), ["jaccard"], 3), "pairs"
    )

    neighbours_df = nearest_neighbours(pairs_df, ["jaccard"], 3).select(
        "measure", "item", "neighbour", "place"
    )
    assert_same_rows(neighbours_df, exact_neighbours(matrix, ["jaccard"], 3))
    assert pairs_df.count() <= 3 * 200


def test_heavy_user_blocks_are_repartitioned_before_replication(spark, ratings):
    plan = plan_of(dot_products(matrix_to_entries(spark, ratings), block_length=4))

    tiled_plan, single_block_plan = plan.split("Union", 1)[1].split("Scan", 1)
    assert re.search(
        r"Generate explode\(sequence.*\n.*Exchange hashpartitioning\(user#\w+, number#",
        tiled_plan,
    )
    assert single_block_plan.count(" Exchange ") == 1


@pytest.mark.parametrize("n_collectors", [3, 70])
def test_approximate_cosines_are_exact_for_rare_items_with_heavy_users(
    spark, n_collectors
):
    matrix = make_heavy_user_matrix(n_collectors)

    estimates_df = approximate_cosines(matrix_to_entries(spark, matrix), 0.1).filter(
        "cosine >= 0.1"
    )

    expected = [
        (*pair, float(cosine))
        for pair, cosine in exact_cosines(matrix).items()
        if cosine >= 0.1
    ]
    assert_same_rows(estimates_df, expected)


def test_approximate_cosines_are_within_tolerance_when_popular_items_are_downsampled(
    spark,
):
    rng = np.random.default_rng(5)
    matrix = (rng.random((40_000, 14)) < np.geomspace(0.01, 0.7, 14)).astype(np.int64)
    exact = exact_cosines(matrix)

    estimates = collect_rows(approximate_cosines(matrix_to_entries(spark, matrix), 0.1))

    assert any(abs(cosine - exact[i, j]) > 1e-6 for i, j, cosine in estimates)
    assert_good_estimates(estimates, exact)


@pytest.mark.parametrize(
    ("n_users", "length", "find_pairs"),
    [
        pytest.param(
            2000, 40, partial(approximate_cosines, threshold=0.1), id="single blocks"
        ),
        pytest.param(
            100, 140, partial(approximate_cosines, threshold=0.1), id="collectors"
        ),
        pytest.param(200, 140, dot_products, id="tiles"),
    ],
)
def test_partition_size_stays_bounded_as_pair_count_grows(
    spark, monkeypatch, n_users, length, find_pairs
):
    entries_df = spark.range(n_users * length).selectExpr(
        f"id div {length} AS `user`", "id AS item", "1L AS weight"
    )
    max_sizes = []

    def add_up_spy(products_df):
        max_sizes.append(max_partition_size(products_df))
        return add_up(products_df)

    monkeypatch.setattr(
        "tallyforge.similarity.products._PAIRS_PER_TASK", 40_000, raising=False
    )
    for module in ("candidates", "products"):
        monkeypatch.setattr(f"tallyforge.similarity.{module}.add_up", add_up_spy)
    with settings(spark, SIZE_BASED_COALESCE_CONF):
        assert find_pairs(entries_df).count() == n_users * math.comb(length, 2)

    assert max(max_sizes) <= 4 * 40_000


def test_app_cosine_approx_finds_similar_apps(spark, any_dir):
    exact = {
        (i, j): cosine
        for i, j, cosine, *_ in run_sql(get_reference_sql("app_similarity"), any_dir)[1]
    }

    assert_good_estimates(collect_rows(apps.app_cosine_approx(spark, any_dir)), exact)


def test_user_app_matrix_writes_column_metadata(spark, odd_dir, tmp_path):
    apps.user_app_matrix(spark, odd_dir, str(tmp_path))

    sql = """
        SELECT row_number() OVER (ORDER BY app_id) - 1 AS column_number, app_id, sqrt(count(DISTINCT user_id)) AS norm
        FROM installs WHERE app_id IS NOT NULL GROUP BY app_id
    """
    assert_matches_sql(spark.read.parquet(str(tmp_path / "columns")), sql, odd_dir)
