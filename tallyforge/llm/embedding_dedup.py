"""Find near-duplicate embeddings with a product-quantised index and verify them by exact cosine similarity.

Each distinct vector is assigned to its nearest inverted list, and its residual is encoded as one byte
per subspace. To probe nearby lists, only that code is shuffled, which is 1/16 of the vector's size.
Lookup tables give the distance from the code to each unquantised list member. A pair is pruned only
if that distance exceeds the threshold by more than the code's quantisation error, so false negatives
come only from unprobed lists, never from quantisation. Full vectors are then shuffled for the
shortlisted candidates only, to compute the exact cosine similarity.

Lists are split into tiles of bounded size, and each tile emits a link count and a root per vector
instead of all pairs. Each large clique of near-duplicates gets its own list (see
:mod:`tallyforge.llm.cliques`). Its members are known to be linked, so only nearby vectors outside
the clique probe that list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column
from tallyforge.functions.randomness import deterministic_uniform
from tallyforge.llm.cliques import Cliques
from tallyforge.llm.components import UnionFind, connected_components
from tallyforge.llm.quantiser import N_CODES, ProductQuantiser, normalise_vectors
from tallyforge.operators.joins import skew_join
from tallyforge.plans.skew import CHUNKS_PER_TASK, get_shuffle_partitions
from tallyforge.plans.workspace import materialize

BLOCK_ROWS = 4096

_ROWS_PER_CENTROID = 32
_MEMBER_BATCH_SIZE = 256
_MIN_RERANK_ROWS = 64
# Allows for rounding error in the single-precision lookup tables.
_LOOKUP_TABLE_TOLERANCE = 1e-3
_TILE_KEY = ["list", "member_block", "probe_block"]
# A vector is encoded relative to ``own_list`` and is a member of list ``home``. They differ only for clique members.
_INDEX_SCHEMA = "own_list int, home int, visits array<int>, codes binary, error float"
_CANDIDATE_SCHEMA = "list int, member_block long, probe_block long, node long, is_member boolean, n_member long, n_probe long"


def group_similar_embeddings(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    max_training_rows: int = 131_072,
    block_rows: int = BLOCK_ROWS,
    seed: int = 42,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings, returning each input row's ID, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found with a double-precision cosine similarity of at least
    ``min_cosine``. ``component_id`` is the smallest ID in the row's connected component, and ``kept``
    is true for the row with that ID.

    ``recall`` is the target recall for pairs at exactly ``min_cosine``. More similar pairs have higher
    recall, and 1 probes every list. The index is trained on at most ``max_training_rows`` vectors but
    contains every vector. For n vectors it has sqrt(n) lists, capped at one per 32 training rows, so
    increase ``max_training_rows`` for very large tables.

    A row has no links if its ID is null, or if its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Identical vectors are always
    linked, including in duplicate rows, and are searched only once. Different vectors with the same ID
    share their links.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError(
            f"min_cosine and recall must lie in (0, 1], got {min_cosine} and {recall}"
        )
    row_id = as_column(id_column).cast("long")
    valid_vector = F.when(
        row_id.isNotNull() & _is_finite_nonzero(as_column(vector)), as_column(vector)
    )
    input_df = vectors.select(row_id.alias("id"), valid_vector.alias("vector"))
    distinct_df = (
        input_df.dropna()
        .groupBy("vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    distinct_df = materialize(distinct_df, "vectors")

    edges = distinct_df.select(
        "node", (F.col("copies") - 1).alias("n_links"), F.col("node").alias("root")
    )
    for dim, n_vectors in (
        distinct_df.groupBy(F.size("vector")).count().filter("count > 1").collect()
    ):
        same_dim_df = distinct_df.filter(F.size("vector") == dim)
        quantiser, cliques = _fit_index(
            same_dim_df, n_vectors, max_training_rows, min_cosine, recall, seed
        )
        indexed_df = same_dim_df.mapInArrow(
            partial(_index, quantiser, cliques),
            f"{same_dim_df.schema.toDDL()}, {_INDEX_SCHEMA}",
        )
        indexed_df = materialize(indexed_df, "vector-index")
        edges = edges.union(
            _search_candidates(indexed_df, quantiser, min_cosine, block_rows)
        )
        if len(cliques.axes):
            edges = edges.union(_build_clique_edges(indexed_df))

    # Join the labels back on a 128-bit digest to avoid shuffling the vectors again.
    hashes = F.array(*(F.xxhash64(F.lit(salt), "vector") for salt in (0, 1)))
    digest = F.when(F.col("vector").isNotNull(), hashes).alias("digest")
    link_counts = distinct_df.select("node", digest).join(
        edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
    )
    labels = link_counts.join(
        connected_components(edges.select("node", "root")), "node", "left"
    )
    component = F.coalesce("component", "node", "id")
    return skew_join(
        input_df.select("id", digest), labels, ["digest"], "left", unique="right"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _fit_index(
    vectors: DataFrame,
    n_vectors: int,
    max_rows: int,
    min_cosine: float,
    recall: float,
    seed: int,
) -> tuple[ProductQuantiser, Cliques]:
    n_lists = max(1, min(math.isqrt(n_vectors), max_rows // _ROWS_PER_CENTROID))
    sample_size = min(max_rows, _ROWS_PER_CENTROID * max(n_lists, N_CODES))
    random_key = deterministic_uniform("vector", seed, "index")
    # Filter before the limit so that each task does not return a full sample's worth of rows.
    sample_df = (
        vectors.filter(random_key < (1.2 * sample_size + 64) / n_vectors)
        .orderBy(random_key, "node")
        .limit(sample_size)
    )
    unit_vectors = normalise_vectors(
        _to_scaled_matrix(sample_df.select("vector").toArrow()["vector"])
    )
    cliques = Cliques.find(unit_vectors, min_cosine)
    training_set = cliques.thin_out(unit_vectors)
    return (
        ProductQuantiser.fit(
            training_set,
            math.ceil(n_lists * len(training_set) / len(unit_vectors)),
            min_cosine,
            recall,
            seed,
        ),
        cliques,
    )


def _build_clique_edges(indexed_df: DataFrame) -> DataFrame:
    """Return each clique member's link count and root, treating it as linked to every other member.

    The totals are safe to broadcast: they have one row per clique, and the sample size bounds the clique count.
    """
    members = indexed_df.filter("home != own_list")
    totals = members.groupBy("home").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return members.join(F.broadcast(totals), "home").selectExpr(
        "node", "size - copies AS n_links", "root"
    )


def _search_candidates(
    indexed_df: DataFrame,
    quantiser: ProductQuantiser,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Compare each vector with the members of the lists it probes, and materialize the per-tile results."""
    members = indexed_df.select(
        "node", "vector", "own_list", F.col("home").alias("list")
    )
    probes = indexed_df.select(
        "node", "own_list", "codes", "error", F.explode("visits").alias("list")
    )

    # The block counts are safe to broadcast: one row per list, and the training sample bounds the number of lists.
    list_entries = indexed_df.select(
        F.posexplode(F.array_prepend("visits", F.col("home"))).alias("place", "list")
    )
    block_counts = list_entries.groupBy("list").agg(
        F.ceil(F.count_if(F.col("place") == 0) / block_rows).alias("n_member"),
        F.ceil(F.count_if(F.col("place") > 0) / block_rows).alias("n_probe"),
    )
    block_counts = F.broadcast(block_counts.filter("n_member > 0 AND n_probe > 0"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(block_counts, "list").select(
            *df.columns,
            F.pmod(F.xxhash64("node"), F.col(f"n_{side}")).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{other_side}") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    def shortlist_tile(tile: pa.Table) -> pa.Table:
        return _shortlist(quantiser, min_cosine, tile)

    def rerank_tile(tile: pa.Table) -> pa.Table:
        return _rerank(min_cosine, tile)

    tiles = assign_tiles(members, "member", "probe").unionByName(
        assign_tiles(probes, "probe", "member"), True
    )
    candidates = materialize(
        tiles.groupBy(*_TILE_KEY).applyInArrow(shortlist_tile, _CANDIDATE_SCHEMA),
        "shortlist",
    )
    candidate_vectors = (
        _split_skewed_tiles(candidates)
        .distinct()
        .join(indexed_df.select("node", "copies", "vector", "own_list"), "node")
    )
    subtiles = candidate_vectors.groupBy(*_TILE_KEY, "member_part", "probe_part")
    return materialize(
        subtiles.applyInArrow(rerank_tile, "node long, n_links long, root long"),
        "links",
    )


def _split_skewed_tiles(candidates: DataFrame) -> DataFrame:
    """Split tiles that hold a large share of the candidate pairs to balance reranking across tasks."""
    n_pairs = candidates.filter("is_member").agg(F.sum("n_probe")).first()[0] or 0
    target_chunks = CHUNKS_PER_TASK * get_shuffle_partitions(candidates.sparkSession)
    rows_per_part = max(_MIN_RERANK_ROWS, math.isqrt(n_pairs // target_chunks))
    for side, is_on_side in (
        ("member", F.col("is_member")),
        ("probe", ~F.col("is_member")),
    ):
        n_parts = F.ceil(F.col(f"n_{side}") / rows_per_part)
        part_ids = F.when(
            is_on_side, F.array(F.pmod(F.hash("node"), n_parts))
        ).otherwise(F.sequence(F.lit(0), n_parts - 1))
        candidates = candidates.withColumn(f"{side}_part", F.explode(part_ids)).drop(
            f"n_{side}"
        )
    return candidates


def _index(
    quantiser: ProductQuantiser, cliques: Cliques, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the index columns to each batch.

    Clique lists are numbered after the regular lists and are probed only from lower-numbered lists.
    """
    n_lists = len(quantiser.centroids)
    clique_lists = n_lists + np.arange(len(cliques.axes), dtype=np.int32)
    for batch in batches:
        unit_vectors = normalise_vectors(_to_scaled_matrix(batch["vector"]))
        probes = quantiser.probes(unit_vectors)
        clique_index = cliques.number_of(unit_vectors)[:, None]
        nearest_list = probes[:, :1]
        assigned_list = np.where(
            clique_index < 0, nearest_list, n_lists + clique_index
        ).astype(np.int32)
        codes = quantiser.encode(unit_vectors, nearest_list[:, 0])
        # Probe each pair of lists in one direction to avoid double counting. Choosing it by parity balances the load.
        probe_mask = (nearest_list == probes) | (
            (nearest_list < probes) == ((nearest_list + probes) % 2 == 0)
        )
        probe_mask = np.hstack(
            [
                probe_mask & (assigned_list == nearest_list),
                cliques.in_reach(unit_vectors) & (assigned_list < clique_lists),
            ]
        )
        list_ids = np.hstack([probes, np.tile(clique_lists, (len(unit_vectors), 1))])
        index_columns = {
            "own_list": nearest_list[:, 0],
            "home": assigned_list[:, 0],
            "visits": pa.ListArray.from_arrays(
                np.append(0, probe_mask.sum(axis=1).cumsum()), list_ids[probe_mask]
            ),
            "codes": [row.tobytes() for row in codes],
            "error": np.linalg.norm(
                unit_vectors - quantiser.decode(nearest_list[:, 0], codes), axis=1
            ),
        }
        yield pa.record_batch(
            dict(zip(batch.schema.names, batch.columns, strict=True)) | index_columns
        )


def _shortlist(
    quantiser: ProductQuantiser, min_cosine: float, tile: pa.Table
) -> pa.Table:
    """Return the tile's rows that remain in at least one candidate pair after pruning by approximate distance."""
    is_member = tile["codes"].is_null().to_numpy()
    probes = np.flatnonzero(~is_member)
    probe_rows = tile.filter(~is_member)
    codes = np.frombuffer(b"".join(probe_rows["codes"].to_pylist()), np.uint8).reshape(
        len(probe_rows), len(quantiser.codebooks)
    )
    thresholds = (
        math.sqrt(2 - 2 * min_cosine) + probe_rows["error"].to_numpy()[:, None]
    ) ** 2 + _LOOKUP_TABLE_TOLERANCE

    is_candidate = np.zeros(len(tile), bool)
    for members in _batch_members(is_member):
        queries = normalise_vectors(_to_scaled_matrix(tile["vector"].take(members)))
        is_close = (
            quantiser.squared_distances(
                queries, probe_rows["own_list"].to_numpy(), codes
            )
            <= thresholds
        )
        is_close &= _unique_pair_mask(tile, probes, members)
        is_candidate[probes[is_close.any(axis=1)]] = is_candidate[
            members[is_close.any(axis=0)]
        ] = True
    counts = {
        "n_member": (is_candidate & is_member).sum(),
        "n_probe": (is_candidate & ~is_member).sum(),
    }
    extra_columns = {"is_member": is_member} | {
        name: np.full(len(tile), count) for name, count in counts.items()
    }
    return pa.table(
        {name: tile[name] for name in (*_TILE_KEY, "node")} | extra_columns
    ).filter(is_candidate)


def _rerank(min_cosine: float, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidates by exact cosine similarity, returning each linked row's link count and root."""
    nodes, copies, is_member = (
        tile[name].to_numpy() for name in ("node", "copies", "is_member")
    )
    probes = np.flatnonzero(~is_member)
    vectors = _to_scaled_matrix(tile["vector"])
    n_links = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(nodes)
    for members in _batch_members(is_member):
        is_linked = (
            _cosine_similarity_matrix(vectors[probes], vectors[members]) >= min_cosine
        ) & _unique_pair_mask(tile, probes, members)
        n_links[probes] += is_linked @ copies[members]
        n_links[members] += copies[probes] @ is_linked
        rows, columns = np.nonzero(is_linked)
        union_find.link(probes[rows], members[columns])
    return pa.table(
        {"node": nodes, "n_links": n_links, "root": union_find.roots()}
    ).filter(n_links > 0)


def _batch_members(is_member: np.ndarray) -> list[np.ndarray]:
    members = np.flatnonzero(is_member)
    return [
        members[start : start + _MEMBER_BATCH_SIZE]
        for start in range(0, len(members), _MEMBER_BATCH_SIZE)
    ]


def _unique_pair_mask(
    tile: pa.Table, probes: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Return a mask that deduplicates pairs, since two vectors in the same list probe each other."""
    nodes = tile["node"].to_numpy()
    is_cross_list = tile["own_list"].to_numpy() != tile["list"].to_numpy()
    return is_cross_list[probes, None] | (nodes[probes, None] < nodes[members])


def _cosine_similarity_matrix(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        rows
        @ columns.T
        / np.sqrt(np.outer((rows**2).sum(axis=1), (columns**2).sum(axis=1)))
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two to avoid overflow when squared."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
