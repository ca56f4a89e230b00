"""Near-duplicate detection using SimHash (Charikar 2002) and the pigeonring principle.

Arrange a fingerprint's ``m`` segments in a ring. If two fingerprints differ in at most ``d`` bits,
there is a starting segment from which every chain of ``l`` consecutive segments has at most
``l * d / m`` differing bits (Qin and Xiao 2018). The short chains, which allow at most one differing
bit, provide the bucket keys. The distance thresholds of all chains then prune the candidate pairs in
each bucket, and only the remaining pairs get a full Hamming distance check. No matching pair is missed.

At a maximum distance of three bits, each fingerprint is assigned to 24 buckets with 32-bit keys, so
unrelated documents rarely collide, even in a corpus of billions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_column
from tallyforge.llm.components import UnionFind, connected_components
from tallyforge.llm.lookups import join_lookup, unique_column_name
from tallyforge.llm.texts import text_udf, sanitise_text
from tallyforge.operators.joins import skew_join
from tallyforge.plans.workspace import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
BLOCK_ROWS = 2048

# Expected number of sampled rows per full block when estimating bucket sizes.
_SAMPLES_PER_BLOCK = 64


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text after lowercasing ASCII letters.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, including duplicates.
    A text shorter than ``shingle_words`` forms a single shingle, and one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")
    fingerprint_udf = text_udf(
        lambda texts: [
            _compute_fingerprint(doc, shingle_words) for doc in texts.to_pylist()
        ],
        "long",
    )
    return fingerprint_udf(sanitise_text(text).cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row; see :func:`group_fingerprints`.

    Null and empty texts have fingerprint 0 and are grouped like any other text.
    """
    fingerprints = docs.select(
        as_column(id_column).cast("long"), simhash(text, shingle_words)
    ).toDF("id", "bits")
    groups = group_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)
    return groups.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are all kept.
    """
    doc_id = as_column(id_column)
    groups = group_near_duplicates(
        docs,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column=id_column,
        text=text,
    )
    canonical_ids = groups.filter(doc_id == F.col("component_id")).select(doc_id)
    rank_column = unique_column_name(docs, "place")
    ranked = docs.join(canonical_ids, id_column, "left_semi").withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(doc_id).orderBy(as_column(text))),
    )
    return docs.filter(doc_id.isNull()).unionByName(
        ranked.filter(F.col(rank_column) == 1).drop(rank_column)
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, *, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add a ``component`` column to a materialised DataFrame of ``id`` and ``bits``.

    ``component`` is the smallest id in the row's connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. Fingerprints are deduplicated before the search, and
    duplicate rows get the same result. Rows with a null id add no edges and get a null component.
    """
    ring = Ring(max_distance)
    has_id = F.col("id").isNotNull()
    distinct = materialize(
        fingerprints.filter(has_id).groupBy("bits").agg(F.min("id").alias("node")),
        "fingerprints",
    )
    tiles = (
        _assign_tiles(distinct, ring, block_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    components = connected_components(
        tiles.mapInArrow(partial(_search_tiles, ring), "node long, root long")
    )
    labels = distinct.join(components, "node", "left").selectExpr(
        "bits", "coalesce(component, node) AS component"
    )
    labelled = skew_join(fingerprints, labels, ["bits"], "left", unique="right")
    return labelled.select(
        "id", "bits", F.when(has_id, F.col("component")).alias("component")
    )


class Ring:
    """Pigeonring segment masks and chain thresholds for a given maximum Hamming distance."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must lie from 0 to {FINGERPRINT_BITS // 2 - 1}, got {max_distance}"
            )
        self.max_distance = max_distance
        n_segments = 2 * (max_distance + 1)
        bounds = [FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)]
        segments = np.array(
            [2**high - 2**low for low, high in pairwise(bounds)], dtype=np.uint64
        )
        # Both arrays are indexed by starting segment, then by position in the chain.
        self._segments = np.stack(
            [np.roll(segments, -start) for start in range(n_segments)]
        )
        self._chains = np.bitwise_or.accumulate(self._segments, axis=1)
        self._budgets = np.arange(1, n_segments + 1) * max_distance // n_segments

    def key_masks(self) -> list[tuple[int, int]]:
        """Return (starting segment, signed bitmask) pairs. Near-duplicates match under at least one mask.

        Each mask is the longest chain that allows one differing bit, minus the segment containing that bit.
        """
        chains = self._chains[:, np.flatnonzero(self._budgets <= 1)[-1:]]
        masks = (
            chains & ~self._segments[:, self._budgets == 1]
            if self.max_distance
            else chains[:1]
        )
        return [
            (start, mask)
            for start, row in enumerate(masks.astype(np.int64).tolist())
            for mask in row
        ]

    def close_pairs(self, xor_values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the XOR values that satisfy every chain threshold from their starting segment."""
        candidates = np.arange(len(xor_values))
        # Among chains with the same threshold, checking the longest is sufficient.
        for position in np.flatnonzero(np.diff(self._budgets)):
            chain_bits = (
                xor_values[candidates] & self._chains[starts[candidates], position]
            )
            candidates = candidates[
                np.bitwise_count(chain_bits) <= self._budgets[position]
            ]
        return candidates[np.bitwise_count(xor_values[candidates]) <= self.max_distance]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_buckets(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    masks = ", ".join(
        f"({start} AS start, {mask}L AS mask)" for start, mask in ring.key_masks()
    )
    bucket = F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("mask")))
    masked = fingerprints.selectExpr("*", f"inline(array({masks}))")
    return masked.select("node", "bits", "start", bucket.alias("bucket"))


def _assign_tiles(fingerprints: DataFrame, ring: Ring, block_rows: int) -> DataFrame:
    """Assign fingerprints to buckets, splitting skewed buckets into blocks with one tile per pair of blocks."""
    sample_step = max(1, block_rows // _SAMPLES_PER_BLOCK)
    sample = _assign_buckets(
        fingerprints.filter(F.pmod(F.hash("bits"), sample_step) == 0), ring
    )
    bucket_sizes = sample.groupBy("bucket").agg(
        F.ceil(F.count("*") * sample_step / block_rows).alias("n_blocks")
    )
    skewed = materialize(bucket_sizes.filter("n_blocks > 1"), "crowded-buckets")

    bucketed, match = join_lookup(
        _assign_buckets(fingerprints, ring),
        {"bucket": F.col("bucket")},
        skewed,
        skewed.count(),
    )
    n_blocks = F.coalesce(match["n_blocks"], F.lit(1))
    bucketed = bucketed.withColumns(
        {
            "own": F.pmod(F.xxhash64("bits"), n_blocks),
            "other": F.explode(F.sequence(F.lit(0), n_blocks - 1)),
        }
    )
    tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return bucketed.select(tile.alias("tile"), "start", "bits", "node")


def _search_tiles(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find edges in rows sorted by tile. Each batch's last tile is buffered, as it may continue in the next batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        tiles = rows["tile"].to_numpy()
        n_complete = np.searchsorted(tiles, tiles[-1])
        buffered = [rows[n_complete:]]
        yield _find_edges(ring, rows[:n_complete])
    yield from (_find_edges(ring, rows) for rows in buffered)


def _find_edges(ring: Ring, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compare all pairs of rows within each tile and return (node, root) edges connecting the near-duplicates."""
    tiles, starts, bits, nodes = (
        batch[name].to_numpy() for name in ("tile", "start", "bits", "node")
    )
    n_following = (
        np.searchsorted(tiles, tiles, side="right") - np.arange(len(tiles)) - 1
    )
    union_find = UnionFind(nodes)
    left = np.flatnonzero(n_following)
    for offset in range(1, n_following.max(initial=0) + 1):
        left = left[n_following[left] >= offset]
        matches = left[
            ring.close_pairs(
                (bits[left] ^ bits[left + offset]).view(np.uint64), starts[left]
            )
        ]
        union_find.link(matches, matches + offset)
    roots = union_find.roots()
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
