"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyforge.llm import embedding_dedup, jobs
from tallyforge.llm.cliques import Cliques
from tallyforge.llm.embedding_dedup import group_similar_embeddings
from tallyforge.llm.quantiser import ProductQuantiser, normalise_vectors
from tallyforge.sources.local import create_dataframe, to_arrow
from tests.llm.corpus import reference_components, with_clashing_columns
from tests.support import add_parquet_file, assert_same_rows, collect_rows


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_groups(vectors):
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), component, vec_id == component)
        for vec_id, component in components.items()
    ]


def test_full_recall_matches_brute_force(spark):
    """A third of the vectors are near-duplicates of one vector, many are identical, and small blocks force tiling."""
    rng = np.random.default_rng(1)
    base_vectors = normalise_vectors(rng.normal(size=(400, 16)))
    dense_cluster = make_vectors_at_cosine(
        rng, base_vectors[[0] * 400], rng.uniform(0.88, 1, (400, 1))
    )
    borderline = make_vectors_at_cosine(
        rng, base_vectors[:300], rng.uniform(0.895, 0.905, (300, 1))
    )
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, dense_cluster, 3 * borderline, dense_cluster[[1] * 100]]
        )
    ).astype(np.float32)
    df = create_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )

    assert_same_rows(
        group_similar_embeddings(df, recall=1, block_rows=100),
        reference_groups(vectors),
    )


def test_overlapping_cliques_and_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalise_vectors(rng.normal(size=(300, 8)))
    axes = make_vectors_at_cosine(
        rng, base_vectors[[0] * 3], np.array([[1], [0.92], [0.8]])
    )
    members = make_vectors_at_cosine(
        rng, axes.repeat(250, axis=0), rng.uniform(0.97, 1, (750, 1))
    )
    neighbours = make_vectors_at_cosine(
        rng, axes.repeat(100, axis=0), rng.uniform(0.75, 0.98, (300, 1))
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, members, neighbours, members[::10]])
    ).astype(np.float32)
    df = create_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )

    assert len(Cliques.find(normalise_vectors(vectors), 0.9).axes) >= 3
    assert_same_rows(
        group_similar_embeddings(df, recall=1, block_rows=100),
        reference_groups(vectors),
    )


def test_tight_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def fail(*args):
        raise AssertionError("a tile was searched")

    monkeypatch.setattr(embedding_dedup, "_shortlist", fail)
    vectors = np.random.default_rng(5).normal(1, 0.05, (3000, 16)).astype(np.float32)
    df = create_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )

    assert_same_rows(
        group_similar_embeddings(df),
        [(vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)],
    )


def test_job_has_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(2)
    base_vectors = normalise_vectors(rng.normal(size=(2000, 64)))
    borderline = [
        make_vectors_at_cosine(rng, base_vectors[:1500], 0.9001),
        make_vectors_at_cosine(rng, base_vectors[1500:], 0.8999),
    ]
    vectors = np.vstack([base_vectors, *borderline]).astype(np.float32)
    rows = [(vec_id, vector, vec_id % 7) for vec_id, vector in enumerate(vectors)]
    add_parquet_file(tmp_path, "embeddings", to_arrow(rows, jobs.SCHEMAS["embeddings"]))

    actual = np.array(
        sorted(collect_rows(jobs.embedding_duplicates(spark, str(tmp_path))))
    )

    expected = np.array(reference_groups(vectors))
    is_linked = actual[:, 1] > 0
    assert (actual[is_linked] == expected[is_linked]).all()
    assert actual[:, 1].sum() >= 0.97 * expected[:, 1].sum()


def test_estimated_distances_are_within_quantisation_error():
    vectors = normalise_vectors(np.random.default_rng(3).normal(size=(1500, 30)))
    quantiser = ProductQuantiser.fit(vectors[:1000], 8, 0.9, 0.99, seed=1)
    list_ids = quantiser.probes(vectors)[:, 0]
    codes = quantiser.encode(vectors, list_ids)

    estimated = np.sqrt(
        quantiser.squared_distances(vectors[:50], list_ids, codes).clip(0)
    )

    exact = np.linalg.norm(vectors[:, None] - vectors[:50], axis=2)
    errors = np.linalg.norm(vectors - quantiser.decode(list_ids, codes), axis=1)
    assert codes.shape == (1500, 8) and errors.mean() < 0.4
    assert (np.abs(estimated - exact) <= errors[:, None] + 1e-4).all()


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (3, [1e-300, 2e-300]),
        (None, [1.0, 2.0]),
    ]
    # Vectors 6 and 7 have a cosine similarity of exactly 9 / 10.
    rows += [
        (4, [-1.0, -2.0]),
        (5, [1.0]),
        (6, [3.0, 1.0, 0.0]),
        (7, [3.0, 0.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_clashing_columns(
        create_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )

    linked = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (None, 4, 5, *range(10, 22))]
    assert_same_rows(group_similar_embeddings(df), linked + singletons)


def test_distinct_vectors_with_same_id_share_links(spark):
    df = create_dataframe(
        spark,
        [(2, [1, 0]), (2, [0, 1]), (1, [1, 0.1])],
        "vec_id long, embedding array<float>",
    )

    assert_same_rows(
        group_similar_embeddings(df),
        [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False)],
    )


def test_empty_input_returns_no_groups(spark):
    result = group_similar_embeddings(
        create_dataframe(spark, [], jobs.SCHEMAS["embeddings"])
    )

    assert result.isEmpty() and result.columns == [
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ]


def test_rejects_non_positive_min_cosine(spark):
    with pytest.raises(ValueError, match="min_cosine"):
        group_similar_embeddings(spark.range(1), min_cosine=0)
