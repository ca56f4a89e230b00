"""Test sequence packing against a reference that tokenizes each document separately."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyforge.llm import jobs
from tallyforge.llm.packing import assemble_sequences, best_two_fit, pack_documents
from tallyforge.llm.tokens import (
    TOKEN_DTYPE,
    tokenize_documents,
    resolve_tokenizer_path,
)
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0   　"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"      a1.,'é×žж中😀\0",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def reference_chunks(rows, tokenizer_name=jobs.TOKENIZER_FILENAME, length=1024):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_DTYPE,
        )
        start = 0
        for chunk_index, chunk in enumerate(
            np.split(
                token_ids,
                range(len(token_ids) % length or length, len(token_ids), length),
            )
        ):
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()
            start += len(chunk)


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_best_two_fit_swaps_smallest_item_for_better_fitting_pair():
    lengths = [5, 4, 4, 3, 2, 2]

    bins = [[lengths[item] for item in items] for items in best_two_fit(lengths, 10)]

    # Greedy packing alone needs three bins: 5 + 4, 4 + 3 + 2 and 2.
    assert bins == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 40), max_size=25))
def test_bin_fill_matches_best_of_greedy_packing_and_pair_swaps(lengths):
    unpacked = set(range(len(lengths)))

    for items in best_two_fit(lengths, 40):
        greedy, skipped = [], []
        for length in sorted((lengths[item] for item in unpacked), reverse=True):
            (greedy if sum(greedy) + length <= 40 else skipped).append(length)
        fills = [
            sum(greedy),
            *(sum(greedy[:-1]) + sum(pair) for pair in combinations(skipped, 2)),
        ]
        assert sum(lengths[item] for item in items) == max(
            fill for fill in fills if fill <= 40
        )
        for item in items:
            unpacked.remove(item)
    assert not unpacked


def test_rejects_chunk_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="every length"):
        list(best_two_fit([11], 10))


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))
                    for _ in range(4000)
                ),
            ]
        )
    )

    # Use several batches per task so that later batches hit the task's word cache.
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 300}):
        chunks = collect_rows(
            tokenize_documents(
                documents(spark, rows),
                resolve_tokenizer_path(name),
                max_length=16,
                end_id=2,
            )
        )

    assert_same_rows(chunks, reference_chunks(rows, name, 16))


def test_job_packs_all_chunks_with_near_optimal_sequence_count(spark, tmp_path):
    boundary_texts = [" the" * n_tokens for n_tokens in (1023, 1024, 2047)]
    rows = sample_rows("sf0.01", "documents", "doc_id", "text")
    rows += enumerate(
        [*EDGE_CASE_TEXTS, *boundary_texts, generate_text(1, 60_000)], 10_000
    )

    layout = jobs.sequence_layout(spark, write_documents(tmp_path, rows))

    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_chunks(rows)
    ]
    assert_same_rows(layout.drop("sequence_id", "offset", "copy"), expected)
    lengths = sequence_lengths(layout)
    assert max(lengths) == 1024 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 1024
    )


def test_sharded_packing_round_trips_duplicate_rows_and_null_ids(spark):
    rows = (
        [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(150)] * 2
        + [(None, "no id")] * 700
        + [(None, None)]
    )
    options = {"sequence_length": 64, "end_id": 2, "shard_pieces": 300}

    packed_df, packed_reversed_df = (
        pack_documents(
            with_clashing_columns(documents(spark, input_rows)),
            resolve_tokenizer_path(jobs.TOKENIZER_FILENAME),
            **options,
        )
        for input_rows in (rows, rows[::-1])
    )

    sequences = collect_rows(assemble_sequences(packed_df))
    unpacked = [
        (doc_id, chunk.tobytes())
        for _, _, token_bytes, doc_ids, offsets in sequences
        for doc_id, chunk in zip(
            doc_ids,
            np.split(np.frombuffer(token_bytes, TOKEN_DTYPE), offsets[1:]),
            strict=True,
        )
    ]
    assert_same_rows(
        unpacked,
        [
            (doc_id, token_bytes)
            for doc_id, *_, token_bytes in reference_chunks(rows, length=64)
        ],
    )
    assert all(
        len(token_bytes) == 4 * length <= 256
        for _, length, token_bytes, *_ in sequences
    )
    assert len({sequence_id >> 32 for sequence_id, *_ in sequences}) > 2
    assert_same_rows(packed_reversed_df, packed_df)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert jobs.sequence_layout(spark, write_documents(tmp_path, [])).isEmpty()
