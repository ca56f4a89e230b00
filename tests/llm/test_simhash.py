"""Test SimHash deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyforge.llm import jobs, simhash
from tallyforge.llm.simhash import Ring, drop_near_duplicates, group_fingerprints
from tallyforge.sources.local import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    reference_components,
    with_clashing_columns,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows


def reference_fingerprint(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def generate_fingerprint_clusters(seed, n_centres, n_members, max_flips):
    """Generate signed fingerprints by flipping up to `max_flips` bits of randomly chosen cluster centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n_centres)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for _ in range(n_members)
    )
    return {
        doc_id: (rng.choice(centres) ^ mask) - 2**63
        for doc_id, mask in enumerate(flip_masks)
    }


def test_job_matches_brute_force(spark, tmp_path):
    long_text = generate_text(1, 30_000)
    rows = sample_rows("sf0.001", "documents", "doc_id", "text")
    rows += enumerate(
        [*EDGE_CASE_TEXTS, "ONE\tTWO", long_text, long_text + " more"], -20
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = reference_groups(fingerprints, 3)

    result = jobs.simhash_duplicates(spark, write_documents(tmp_path, rows))

    assert result.columns == ["doc_id", "fingerprint", "component_id"]
    assert_same_rows(
        result,
        [
            (doc_id, f"{bits:016x}", groups[doc_id])
            for doc_id, bits in fingerprints.items()
        ],
    )


def test_key_and_chain_filters_have_no_false_negatives_within_three_bits():
    ring = Ring(3)
    patterns = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    differences = np.array(patterns, np.uint64)

    is_found = np.zeros(len(patterns), bool)
    for start, mask in ring.key_masks():
        candidates = ring.close_pairs(differences, np.full(len(patterns), start))
        is_found[
            candidates[differences[candidates] & np.uint64(mask % 2**64) == 0]
        ] = True

    assert is_found.all()
    assert [(mask % 2**64).bit_count() for _, mask in ring.key_masks()] == [32] * 24


def test_chain_exceeding_distance_bound_is_pruned_before_verification():
    two_bits_in_third_segment = np.array([0b11 << 16] * 2, np.uint64)

    assert Ring(3).close_pairs(
        two_bits_in_third_segment, np.array([0, 3])
    ).tolist() == [1]


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(0, 2048), (3, 16), (6, 2048)]
)
def test_groups_match_brute_force_across_distances_and_skewed_buckets(
    spark, max_distance, block_rows
):
    fingerprints = generate_fingerprint_clusters(
        max_distance, 3, 600, 2 * max_distance + 1
    )

    df = create_dataframe(spark, list(fingerprints.items()), "id long, bits long")
    result = group_fingerprints(df, max_distance, block_rows=block_rows)

    assert_same_rows(
        result.drop("bits"), reference_groups(fingerprints, max_distance).items()
    )


def test_skewed_bucket_is_split_into_small_tiles(spark):
    same_high_bits_df = spark.range(2000).selectExpr(
        "id AS node", "xxhash64(id) & 4294967295 AS bits"
    )

    tiles = simhash._assign_tiles(same_high_bits_df, Ring(3), block_rows=128)

    assert (
        max(size for _, size in collect_rows(tiles.groupBy("tile").count())) < 3 * 128
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 400)
    other_text = generate_text(2, 400)
    rows = [(5, text), (3, text), (3, text), (9, text.replace(" ", "\t"))]
    rows += [(4, other_text), (None, other_text), (7, None), (8, "")]
    docs = with_clashing_columns(documents(spark, rows))

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "place"),
        [(*rows[n], "extra") for n in (1, 4, 5, 6)],
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
