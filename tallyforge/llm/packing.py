"""Pack tokenized documents into training sequences with best-two-fit bin packing (Friesen and Langston 1991).

Each sequence is filled greedily with the longest pieces that fit. If capacity remains, its smallest
piece is replaced with the best-fitting pair of unpacked pieces, provided this leaves less unused space.

Pieces are hash-partitioned into shards of bounded size, and each shard is packed by one task. Every
shard follows the corpus's length distribution, and the result is independent of the input partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column
from tallyforge.llm.tokens import tokenize_documents

PIECES_PER_SHARD = 32_768

_SEQUENCES_PER_SHARD = 2**32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    sequence_length: int,
    end_id: int,
    with_tokens: bool = True,
    shard_pieces: int = PIECES_PER_SHARD,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and pack the resulting pieces into sequences.

    Returns the pieces from :func:`~tallyforge.llm.tokens.tokenize_documents` with ``ids_crc32``,
    ``sequence_id`` and ``offset`` added. Pieces in a sequence are contiguous from offset 0. If
    ``with_tokens`` is false, only the layout is shuffled and returned, and ``token_ids`` is omitted.

    A null or empty text uses one token. Null IDs are preserved. Duplicate rows are packed
    independently and numbered from 0 in ``copy``.
    """
    tokenized_df = tokenize_documents(
        docs,
        tokenizer_path,
        max_length=sequence_length,
        end_id=end_id,
        id_column=id_column,
        text=text,
    )
    layout_columns = ["piece", "start", "length", "ids_crc32"]
    token_columns = ["token_ids"] if with_tokens else []
    pieces_df = tokenized_df.withColumns(
        {"id": as_column(id_column), "ids_crc32": F.crc32("token_ids")}
    )
    pieces_df = pieces_df.select("id", *layout_columns, *token_columns)
    # Every token is at least one byte, so the byte count bounds the piece count without tokenizing twice.
    n_docs, n_bytes = docs.select(
        F.count("*"), F.sum(F.octet_length(as_column(text).cast("string")))
    ).first()
    n_shards = max(
        1, math.ceil((n_docs + (n_bytes or 0) / sequence_length) / shard_pieces)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py() + n_shards * shard["overflow"][0].as_py()
        return _pack_shard(shard, shard_id, sequence_length).drop_columns(
            ["shard", "overflow", "draw"]
        )

    piece_hash = F.xxhash64("id", "piece", "ids_crc32")
    shard_window = Window.partitionBy("shard").orderBy("draw")
    sharded_df = pieces_df.withColumns(
        {"draw": piece_hash, "shard": F.pmod(piece_hash, n_shards)}
    )
    sharded_df = sharded_df.withColumn(
        "copy", F.row_number().over(shard_window) - F.rank().over(shard_window)
    )
    # Identical rows always hash to the same shard, so route excess duplicates to overflow shards.
    shards = sharded_df.withColumn(
        "overflow", F.floor(F.col("copy") / shard_pieces)
    ).groupBy("shard", "overflow")
    packed_df = shards.applyInArrow(
        pack_shard,
        f"{pieces_df.schema.toDDL()}, copy int, sequence_id long, offset long",
    )
    return packed_df.select(
        F.col("id").alias(id_column),
        *layout_columns,
        "sequence_id",
        "offset",
        "copy",
        *token_columns,
    )


def assemble_sequences(packed_df: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, ``token_ids``, and per-piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(
        F.collect_list(
            F.struct("offset", as_column(id_column).alias("id"), "token_ids")
        )
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``. Every length must be between 1 and ``capacity``."""
    if not all(1 <= length <= capacity for length in lengths):
        raise ValueError(f"every length must lie from 1 to {capacity}")
    pool = _UnpackedItemPool(lengths)
    while pool.lengths:
        items, free_space = [], capacity
        while length := pool.longest_within(free_space):
            items.append(pool.take(length))
            free_space -= length
        min_length = lengths[items[-1]]
        if (
            free_space
            and sum(pair := pool.best_pair_within(free_space + min_length)) > min_length
        ):
            replaced_item = items.pop()
            items += [pool.take(length) for length in pair]
            pool.put(replaced_item, min_length)
        yield items


class _UnpackedItemPool:
    """Unpacked items indexed by length. ``lengths`` holds the distinct lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def longest_within(self, capacity: int) -> int:
        """Return the largest available length that fits in ``capacity``, or 0 if none does."""
        index = bisect_right(self.lengths, capacity)
        return self.lengths[index - 1] if index else 0

    def best_pair_within(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill ``capacity``, or an empty tuple if no pair fits.

        Ties are broken in favour of the most balanced pair, which saves short items for small gaps.
        """
        best_pair: tuple[int, ...] = ()
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, capacity // 2)]
        ):
            longer = self.longest_within(capacity - shorter)
            if longer + shorter > sum(best_pair) and (
                longer > shorter or len(self._items[shorter]) > 1
            ):
                best_pair = (longer, shorter)
                if sum(best_pair) == capacity:
                    break
        return best_pair


def _pack_shard(shard: pa.Table, shard_id: int, capacity: int) -> pa.Table:
    # Sort by copy number first so that duplicates of a document rarely share a sequence.
    order = np.lexsort([shard["draw"].to_numpy(), shard["copy"].to_numpy()])
    lengths = shard["length"].to_numpy()[order].tolist()
    sequence_ids, offsets = np.empty((2, len(order)), np.int64)
    for sequence_id, items in enumerate(
        best_two_fit(lengths, capacity), shard_id * _SEQUENCES_PER_SHARD
    ):
        offset = 0
        for item in items:
            sequence_ids[order[item]], offsets[order[item]] = sequence_id, offset
            offset += lengths[item]
    return shard.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )
