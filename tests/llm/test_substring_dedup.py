"""Test substring deduplication against a reference that tracks every sliding window in a set."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.llm import jobs, lookups, super_kmers
from tallyforge.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    sha256,
    with_clashing_columns,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows, settings


def reference_retained_words(rows, window):
    seen, retained = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        retained[doc_id] = [word for i, word in enumerate(words) if i not in removed]
    return retained


def generate_overlapping_docs(n_docs):
    """Generate documents by concatenating full or partial shared passages and random text."""
    rng = random.Random(1)
    passages = [generate_text(seed, 70).split() for seed in range(4)] + [
        ["ha"] * 150,
        ["tick", "tock"] * 40,
    ]

    def sample_fragment():
        words = rng.choice([*passages, generate_text(rng.randrange(10**6), 25).split()])
        return " ".join(words[rng.randrange(12) : rng.randrange(15, 160)])

    return [
        (doc_id, "\n".join(sample_fragment() for _ in range(4)))
        for doc_id in rng.sample(range(-n_docs, n_docs), n_docs)
    ]


def assert_removes_duplicate_substrings(spark, rows, window):
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window_words=window, sample_step=2
    )

    retained = {
        doc_id: split_words(text)
        for doc_id, text in collect_rows(deduplicated_df.select("doc_id", "text"))
    }
    assert retained == reference_retained_words(rows, window)


def test_job_matches_reference_implementation(spark, tmp_path):
    long_text = generate_text(1, 400_000)
    rows = sample_rows("sf0.01", "documents", "doc_id", "text")
    rows += enumerate(
        [*EDGE_CASE_TEXTS, long_text, f"\t{long_text[-900:]} \r\n end  of it "], 10_000
    )
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in rows}

    report = jobs.repeated_passages(spark, write_documents(tmp_path, rows))

    retained = reference_retained_words(rows, 20).items()
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(words),
            sha256(" ".join(words)),
        )
        for doc_id, words in retained
    ]
    assert_same_rows(report, expected)


@pytest.mark.parametrize("window", [1, 4, 20, 53])
def test_matches_reference_with_frequent_passages_small_batches_and_shuffle_join(
    spark, monkeypatch, window
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ENTRIES", 0)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        assert_removes_duplicate_substrings(
            spark, generate_overlapping_docs(120), window
        )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        super_kmers,
        "rolling_hashes",
        lambda hashes, length: hashes[length - 1 :] % np.uint64(3),
    )

    assert_removes_duplicate_substrings(spark, generate_overlapping_docs(30), 20)


def test_shared_boilerplate_does_not_skew_buckets(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 15)} all rights are reserved by the owner {generate_text(n + 9000, 15)}",
        )
        for n in range(3000)
    ]
    texts = documents(spark, rows).selectExpr(
        "doc_id AS id", "0 AS version", "binary(text) AS text"
    )
    shuffle_config = super_kmers._ShuffleConfig(
        20, *super_kmers._find_frequent_slots(texts.filter("id % 8 = 0"), 3), b""
    )

    super_kmers_df = texts.mapInArrow(
        partial(super_kmers._emit_super_kmers, shuffle_config),
        f"{super_kmers._RUN_SCHEMA}, bucket int, words binary",
    )

    assert (
        max(Counter(collect_rows(super_kmers_df.select("bucket"))).values())
        < len(rows) / 10
    )


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    text = " a b\n\nc a b\td  e\n"
    rows = [
        (1, text),
        (1, text),
        (None, "x y x y"),
        (2, "x y b c"),
        (3, None),
        (4, ""),
        (5, "p q"),
        (5, "p  q"),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    deduplicated_df = remove_repeated_passages(docs, window_words=2)

    expected_first_row = (1, " a b\n\nc d  e\n", 7, 2, [{"start": 3, "end": 5}])
    unchanged = [(None, "x y x y", 4, 0, []), (3, None, 0, 0, []), (4, "", 0, 0, [])]
    results = deduplicated_df.select(
        "doc_id", "text", "n_words", "n_removed", "removed"
    )
    assert set(deduplicated_df.columns) == {*docs.columns, "n_removed"}
    assert_same_rows(results.filter("doc_id = 5").select("n_removed"), [(0,), (2,)])
    assert_same_rows(
        results.filter(~F.col("doc_id").eqNullSafe(5)),
        [
            expected_first_row,
            expected_first_row,
            (2, "x y ", 4, 2, [{"start": 2, "end": 4}]),
            *unchanged,
        ],
    )


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert jobs.repeated_passages(spark, write_documents(tmp_path, [])).isEmpty()
