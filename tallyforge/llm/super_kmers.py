"""Find every word window that also occurs earlier in a corpus, using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word trigrams, so identical windows have the same
minimiser. Consecutive windows usually share one, and are shuffled to that minimiser's bucket as a
single compressed string (a super-k-mer). Sorting each bucket then groups identical windows. Hashes
are only used for bucketing and pruning candidates: duplicates are confirmed by comparing bytes.

Two measures limit bucket skew. First, frequent n-grams are never used as minimisers, and a window
containing only frequent n-grams is bucketed by its full hash. Second, identical super-k-mers are
deduplicated within each chunk: only the first one's text is shuffled, since the rest are known
duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.texts import iter_chunks, word_count
from tallyforge.llm.words import WordBuffer, rolling_hashes, rolling_minima, mix_bits
from tallyforge.plans.skew import get_shuffle_partitions
from tallyforge.plans.workspace import materialize

MINIMISER_WORDS = 3

_MAX_WINDOWS_PER_STRING = 64
# Frequent n-grams are flagged in a bitmap of 2**26 bits. A collision only causes a rare n-gram to be skipped too.
_SLOT_BITS = 26
_MIN_SIGHTINGS, _MAX_SIGHTINGS = 16, 1024
_MAX_HASH_SENTINEL = np.iinfo(np.uint64).max

_DICTIONARY_BYTES = 2**18
_DICTIONARY_TEXTS = 1000
_DICTIONARY_TEXT_BYTES = 8192
_ZSTD_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS

# A run of ``count`` consecutive windows beginning at word offset ``start`` in a document.
_RUN_SCHEMA = "id long, version int, start int, count int"
_RUN_COLUMNS = ["id", "version", "start", "count"]


def find_repeated_windows(
    texts: DataFrame, window_words: int, sample_step: int
) -> DataFrame:
    """Return runs of ``count`` consecutive windows from word offset ``start``, each of which also occurs earlier.

    ``texts`` must have non-null ``id``, ``version`` and binary ``text`` columns. Occurrences are ordered
    by ``id``, ``version`` and ``start``. About one in ``sample_step`` texts is sampled up front to tune
    compression and partitioning, which never affects the result.
    """
    sample = materialize(
        texts.filter(F.pmod(F.xxhash64("id"), sample_step) == 0).select("text"),
        "window-sample",
    )
    config = _ShuffleConfig(
        window_words,
        *_find_frequent_slots(sample, min(MINIMISER_WORDS, window_words)),
        _build_compression_dictionary(sample),
    )
    # Which duplicates are shuffled depends on the chunk boundaries, so these must be deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("id", "version")
    super_kmers = sorted_texts.mapInArrow(
        partial(_emit_super_kmers, config), f"{_RUN_SCHEMA}, bucket int, words binary"
    )
    return (
        super_kmers.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_process_buckets, config), _RUN_SCHEMA)
    )


@dataclass(frozen=True)
class _ShuffleConfig:
    """Settings shared by both sides of the shuffle. The n-gram bitmap is stored as its non-zero 64-bit cells."""

    window: int
    frequent_cells: np.ndarray
    frequent_bits: np.ndarray
    dictionary: bytes

    def frequent_table(self) -> np.ndarray:
        bitmap = np.zeros(2**_SLOT_BITS // 64, np.int64)
        bitmap[self.frequent_cells] = self.frequent_bits
        return bitmap

    def packer(self) -> zstandard.ZstdCompressor:
        options = zstandard.ZstdCompressionParameters.from_level(
            3, dict_size=_DICTIONARY_BYTES, format=_ZSTD_FORMAT
        )
        return zstandard.ZstdCompressor(
            dict_data=self._shared(), compression_params=options
        )

    def unpacker(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(dict_data=self._shared(), format=_ZSTD_FORMAT)

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def _find_frequent_slots(
    sample: DataFrame, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a sparse bitmap of the n-grams that, as minimisers, would cause task skew or excessive memory use."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _iter_word_chunks(batches):
            hashes, counts = np.unique(
                _hash_windows(words.hashes(), ngram_size), return_counts=True
            )
            yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    n_words = sample.select(F.sum(word_count("text"))).first()[0] or 0
    # A super-k-mer covers about ten windows.
    threshold = int(
        np.clip(
            n_words / 10 / get_shuffle_partitions(sample.sparkSession),
            _MIN_SIGHTINGS,
            _MAX_SIGHTINGS,
        )
    )
    counts = (
        sample.mapInArrow(count_ngrams, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    slots = (
        counts.filter(F.col("count") >= threshold)
        .select(F.shiftrightunsigned("hash", 64 - _SLOT_BITS))
        .toDF("slot")
    )
    cells = (
        slots.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))"))
        .toArrow()
    )
    return cells[0].to_numpy(), cells[1].to_numpy()


def _build_compression_dictionary(sample: DataFrame) -> bytes:
    """Build a Zstandard dictionary from the sample. Super-k-mers are too short to compress well without one."""
    texts = (
        sample.filter(F.length("text") <= _DICTIONARY_TEXT_BYTES)
        .limit(_DICTIONARY_TEXTS)
        .toArrow()["text"]
    )
    data = WordBuffer.split(texts.to_pylist()).data
    if len(data) <= _DICTIONARY_BYTES:
        return data
    training_samples = [data[start : start + 256] for start in range(0, len(data), 256)]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, training_samples, k=200, d=6, level=3
    ).as_bytes()


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, WordBuffer]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            yield batch[chunk], WordBuffer.split(batch["text"][chunk].to_pylist())


def _hash_windows(word_hashes: np.ndarray, length: int) -> np.ndarray:
    return mix_bits(rolling_hashes(word_hashes, length))


def _emit_super_kmers(
    route: _ShuffleConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield compressed super-k-mers with their bucket keys. Known duplicates are emitted with null ``words``."""
    frequent_bitmap = route.frequent_table()
    compressor = route.packer()
    for texts, words in _iter_word_chunks(batches):
        first_occurrences, duplicates = _split_first_and_duplicates(
            _build_super_kmers(texts, words, route.window, frequent_bitmap)
        )
        compressed = pa.array(
            map(compressor.compress, first_occurrences["words"].to_pylist()),
            pa.binary(),
        )
        yield first_occurrences.drop_columns("words").append_column("words", compressed)

        duplicates = _merge_adjacent_runs(duplicates)
        arbitrary_buckets = (
            duplicates["id"].to_numpy() + duplicates["start"].to_numpy()
        ).astype(np.int32)
        yield duplicates.append_column("bucket", arbitrary_buckets).append_column(
            "words", pa.nulls(len(duplicates), pa.binary())
        )


def _build_super_kmers(
    texts: pa.RecordBatch,
    words: WordBuffer,
    window_words: int,
    frequent_bitmap: np.ndarray,
) -> pa.RecordBatch:
    ngram_size = min(MINIMISER_WORDS, window_words)
    word_hashes = words.hashes()
    starts = words.window_starts(window_words)
    ngram_hashes = _hash_windows(word_hashes, ngram_size)
    slots = (ngram_hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
    ngram_hashes[(frequent_bitmap[slots >> 6] >> (slots & 63)) & 1 == 1] = (
        _MAX_HASH_SENTINEL
    )
    minimisers = rolling_minima(ngram_hashes, window_words - ngram_size + 1)[starts]
    if (needs_fallback := minimisers == _MAX_HASH_SENTINEL).any():
        minimisers[needs_fallback] = _hash_windows(word_hashes, window_words)[
            starts[needs_fallback]
        ]

    text_indices = words.text_of[starts]
    positions = np.arange(len(starts))
    run_starts = np.maximum.accumulate(
        np.where(
            _run_start_mask(minimisers) | _run_start_mask(text_indices), positions, 0
        )
    )
    first_indices = np.flatnonzero(
        (positions - run_starts) % _MAX_WINDOWS_PER_STRING == 0
    )
    counts = np.diff(first_indices, append=len(starts))
    starts = starts[first_indices]
    text_indices = text_indices[first_indices]
    return pa.record_batch(
        {
            "id": texts["id"].take(text_indices),
            "version": texts["version"].take(text_indices),
            "start": (starts - words.first[text_indices]).astype(np.int32),
            "count": counts.astype(np.int32),
            "bucket": minimisers[first_indices].astype(np.int32),
            "words": pa.array(
                words.between(starts, starts + counts + window_words - 1), pa.binary()
            ),
        }
    )


def _process_buckets(
    route: _ShuffleConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in rows sorted by bucket. Each batch's last bucket is buffered, as it may be incomplete."""
    decompressor = route.unpacker()
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["words"].is_null()).select(_RUN_COLUMNS)
        super_kmers = pa.concat_batches(
            [*buffered, batch.filter(batch["words"].is_valid())]
        )
        n_complete = np.searchsorted(
            super_kmers["bucket"].to_numpy(), batch["bucket"][-1].as_py()
        )
        yield _find_repeats_in_buckets(
            super_kmers[:n_complete], route.window, decompressor
        )
        first_occurrences, duplicates = _split_first_and_duplicates(
            super_kmers[n_complete:]
        )
        buffered = [first_occurrences]
        yield duplicates.select(_RUN_COLUMNS)
    yield from (
        _find_repeats_in_buckets(last_bucket, route.window, decompressor)
        for last_bucket in buffered
    )


def _find_repeats_in_buckets(
    super_kmers: pa.RecordBatch,
    window_words: int,
    decompressor: zstandard.ZstdDecompressor,
) -> pa.RecordBatch:
    """Find duplicate windows in complete buckets, comparing bytes only where a hash occurs more than once."""
    words = WordBuffer(
        [
            decompressor.decompress(compressed)
            for compressed in super_kmers["words"].to_pylist()
        ]
    )
    starts = words.window_starts(window_words)
    hashes = rolling_hashes(words.hashes(), window_words)[starts]
    _, group_ids, group_sizes = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    starts = starts[group_sizes[group_ids] > 1]
    row_indices = words.text_of[starts]
    windows = {
        "id": super_kmers["id"].take(row_indices),
        "version": super_kmers["version"].take(row_indices),
        "start": (
            super_kmers["start"].to_numpy()[row_indices]
            + starts
            - words.first[row_indices]
        ).astype(np.int32),
        "count": np.ones(len(starts), np.int32),
        "words": pa.array(words.between(starts, starts + window_words), pa.binary()),
    }
    return _merge_adjacent_runs(
        _split_first_and_duplicates(pa.record_batch(windows))[1]
    )


def _split_first_and_duplicates(
    runs: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each distinct ``words`` value, and its duplicates at strictly later positions."""
    codes = runs["words"].dictionary_encode().indices.to_numpy()
    positions = np.stack([runs[name].to_numpy() for name in ("start", "version", "id")])
    order = np.lexsort([*positions, codes])
    first_indices = order[_run_start_mask(codes[order])]
    return runs.take(np.sort(first_indices)), runs.filter(
        (positions != positions[:, first_indices[codes]]).any(axis=0)
    )


def _merge_adjacent_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge contiguous runs within each document, representing the same windows in fewer rows."""
    runs = runs.select(_RUN_COLUMNS)
    runs = runs.take(
        pc.sort_indices(runs, [(name, "ascending") for name in _RUN_COLUMNS])
    )
    ids, versions, starts, counts = (column.to_numpy() for column in runs.columns)
    first_indices = np.flatnonzero(
        _run_start_mask(ids)
        | _run_start_mask(versions)
        | (starts != np.roll(starts + counts, 1))
    )
    merged_counts = np.add.reduceat(counts, first_indices, dtype=np.int32)
    return (
        runs.take(first_indices)
        .drop_columns("count")
        .append_column("count", merged_counts)
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
