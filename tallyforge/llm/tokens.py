"""Tokenize documents and split them into pieces that fit the training sequence length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyforge.functions.names import as_column
from tallyforge.llm.texts import iter_chunks, sanitise_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_DTYPE = "<u4"

_MAX_CACHE_BYTES = 24 * 2**20
_ENCODE_BATCH_BYTES = 2**14
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ž]+$"
# Byte-level vocabularies map bytes with no visible Latin-1 character to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, filename)


def tokenize_documents(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    *,
    max_length: int,
    end_id: int,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces.

    Returns ``id_column``, ``piece``, ``start``, ``length`` and ``token_ids`` (packed little-endian
    uint32). Only documents longer than ``max_length`` tokens are split. The first piece holds the
    remainder, so all later pieces are full length.

    ``tokenizer_path`` is a ``tokenizers`` file on the driver; its contents are serialized with the
    tasks. Null or empty text yields only ``end_id``. Each input row produces its own pieces, even
    if its id is null or duplicated.
    """
    if max_length < 1:
        raise ValueError(f"max_length must be at least 1, got {max_length}")
    tokenize_partition = partial(
        _cut, Path(tokenizer_path).read_text(encoding="utf-8"), max_length, end_id
    )
    texts_df = docs_df.select(
        as_column(id_column).cast("long"), sanitise_text(text).cast("binary")
    ).toDF("id", "text")
    pieces_df = texts_df.mapInArrow(
        tokenize_partition,
        "id long, piece int, start long, length long, token_ids binary",
    )
    return pieces_df.withColumnRenamed("id", id_column)


def _cut(
    definition: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or _CachingEncoder(definition)
        for chunk in iter_chunks(batch["text"]):
            yield _split_into_pieces(
                batch["id"][chunk],
                encoder.encode(batch["text"][chunk]),
                max_length,
                end_id,
            )
    # The worker process outlives the task, and Arrow's memory pool would otherwise retain the freed memory.
    del encoder
    pa.default_memory_pool().release_unused()


class _CachingEncoder:
    """Tokenizer wrapper with a bounded cache of token ids per word, used for plain byte-level BPE."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, identical to tokenizing the whole text without the cache."""
        if not _is_plain_byte_level(self._tokenizer):
            return list(
                self._by_tokenizer(texts.cast(pa.string())).to_numpy(
                    zero_copy_only=False
                )
            )
        data = b"".join(texts.to_pylist())
        text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets[1:-1])],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        is_plain = pc.match_substring_regex(cache_misses, _PLAIN_WORD_PATTERN)
        plain_words = cache_misses.filter(is_plain)
        other_words = cache_misses.filter(pc.invert(is_plain))
        new_entries = [
            pa.table(
                [plain_words, self._by_model(plain_words)], schema=cache_hits.schema
            ),
            pa.table(
                [other_words, self._by_tokenizer(other_words)], schema=cache_hits.schema
            ),
        ]
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, *new_entries])
        lookup = pa.concat_tables([cache_hits, *new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _by_tokenizer(self, strings: pa.Array) -> pa.Array:
        batches = (
            strings[chunk].to_pylist()
            for chunk in iter_chunks(strings, _ENCODE_BATCH_BYTES)
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            (encoding.ids for batch in batches for encoding in encode(batch)),
            _TOKEN_IDS_TYPE,
            size=len(strings),
        )

    def _by_model(self, words: pa.Array) -> pa.Array:
        """Encode words that need no pre-tokenization directly with the BPE model, which is several times faster."""
        mapped_words = (
            word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            for word in words.cast(pa.large_binary()).to_pylist()
        )
        ids = (
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, mapped_words)
        )
        return pa.array(ids, _TOKEN_IDS_TYPE, size=len(words))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether only standard byte-level pre-tokenization is used and special tokens look like ``<|name|>``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_standard = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_only_tags = all(
        re.fullmatch(r"<[\w|/]+>", token.content) and not token.rstrip
        for token in added_tokens
    )
    return is_standard and has_only_tags and tokenizer.normalizer is None


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of byte offsets that are safe to split at because no token spans them.

    These are spaces after a visible character, and periods or commas after a lowercase ASCII letter.
    """
    padded = np.frombuffer(b"\0\0" + data + b"\0", np.uint8)
    lead_byte = padded[:-2]
    prev_byte = padded[1:-1]
    curr_byte = padded[2:]
    # Printable ASCII or U+00C0 to U+07FF; neither range contains whitespace.
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    return (after_visible & (curr_byte == ord(" "))) | (
        after_letter & ((curr_byte == ord(".")) | (curr_byte == ord(",")))
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded_docs: list[np.ndarray], max_length: int, end_id: int
) -> pa.RecordBatch:
    rows = []
    for doc_index, tokens in enumerate(encoded_docs):
        tokens = np.append(tokens, end_id).astype(TOKEN_DTYPE)
        for piece, end in enumerate(
            range((len(tokens) - 1) % max_length + 1, len(tokens) + 1, max_length)
        ):
            start = max(end - max_length, 0)
            rows.append(
                (doc_index, piece, start, end - start, tokens[start:end].tobytes())
            )
    doc_index, piece, start, length, token_ids = map(list, zip(*rows, strict=True))
    columns = {
        "piece": pa.array(piece, pa.int32()),
        "start": start,
        "length": length,
        "token_ids": token_ids,
    }
    return pa.record_batch({"id": doc_ids.take(doc_index), **columns})
