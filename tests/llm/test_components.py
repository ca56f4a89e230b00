"""Tests for connected components against a reference union-find implementation."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm.components import UnionFind, connected_components
from tallyforge.operators import joins
from tallyforge.sources.local import create_dataframe
from tests.llm.corpus import reference_components
from tests.support import assert_same_rows


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_find_returns_min_id_regardless_of_edge_order(edges):
    ids = np.arange(30) * 7 % 30 - 10
    union_find = UnionFind(ids)

    for batch in (edges[::2], edges[1::2]):
        union_find.link(*np.array(batch, int).reshape(-1, 2).T)

    expected = reference_components(ids, [(ids[src], ids[dst]) for src, dst in edges])
    assert union_find.roots().tolist() == [expected[node] for node in ids]


@pytest.mark.parametrize("max_broadcast", [0, 100_000])
def test_matches_reference_on_long_chain_large_star_and_edge_cases(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    chain = list(pairwise(random.Random(1).sample(range(-100, 100), 200)))
    star = [(5000, leaf) for leaf in range(1000, 9000)]
    edges = [*chain, *star, *star[:5], (2**63 - 1, -(2**63)), (700, 700)]

    components_df = connected_components(
        create_dataframe(
            spark, [*edges, (800, None), (None, None)], "one long, other long"
        )
    )

    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        components_df,
        [
            (node, component)
            for node, component in expected.items()
            if node != component
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert connected_components(
        create_dataframe(spark, [], "one long, other long")
    ).isEmpty()
