"""Remove repeated passages from a corpus, keeping the first occurrence of each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column, as_columns
from tallyforge.llm.lookups import join_lookup
from tallyforge.llm.super_kmers import find_repeated_windows
from tallyforge.llm.texts import text_udf, sanitise_text
from tallyforge.plans.workspace import materialize

_WORD_BYTE_MASK = bytes(chr(byte) not in string.whitespace for byte in range(256))


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 20,
    sample_step: int = 64,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate passages from each text, and add ``n_words``, ``n_removed`` and ``removed``.

    A word is removed if it is in a window of ``window_words`` words that also occurs earlier, either in
    a document with a smaller id or in the same document. All windows are matched against the original
    input. ``removed`` holds the ``start`` and ``end`` word offsets of each removed span; whitespace
    after a removed word is removed too. ``sample_step`` only affects the execution plan (see
    :mod:`tallyforge.llm.super_kmers`).

    No rows are dropped. Null, empty and short texts are unchanged. Rows with a null id are also
    unchanged and are excluded from matching. Duplicate rows count as one document and get the same
    result. Different texts that share an id are ordered by their hash.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, got {window_words}")
    text_bytes = sanitise_text(text).cast("binary")
    join_keys = {
        "id": as_column(id_column).cast("long"),
        "version": F.hash(as_column(text)),
    }
    texts = (
        docs.select(*join_keys.values(), text_bytes)
        .toDF(*join_keys, "text")
        .filter("id IS NOT NULL")
    )
    passages = materialize(
        _merge_runs_into_spans(
            find_repeated_windows(texts, window_words, sample_step), window_words
        ),
        "passages",
    )

    joined, match = join_lookup(
        docs, join_keys, passages, passages.select(F.explode("removed")).count()
    )
    removed = F.coalesce(match["removed"], F.array())
    deduplicated = text_udf(
        _remove_spans_batch, "text binary, n_words long, n_removed long"
    )(text_bytes, removed)
    output_columns = {
        text: F.when(as_column(text).isNotNull(), deduplicated["text"].cast("string")),
        "n_words": deduplicated["n_words"],
        "n_removed": deduplicated["n_removed"],
        "removed": removed,
    }
    passthrough_columns = as_columns(docs.drop(*output_columns).columns)
    return joined.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in output_columns.items()),
    )


def _merge_runs_into_spans(runs: DataFrame, window_words: int) -> DataFrame:
    """Merge overlapping or adjacent runs of windows into a sorted array of word spans per document."""
    intervals = runs.withColumn(
        "end", F.col("start") + F.col("count") + (window_words - 1)
    )
    window_spec = Window.partitionBy("id", "version").orderBy("start", "end")
    continues_span = F.col("start") <= F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("begins", F.when(continues_span, 0).otherwise(1))
    numbered = flagged.withColumn("passage", F.sum("begins").over(window_spec))
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = numbered.groupBy("id", "version", "passage").agg(span.alias("stretch"))
    return spans.groupBy("id", "version").agg(
        F.sort_array(F.collect_list("stretch")).alias("removed")
    )


def _remove_spans_batch(
    texts: pa.Array, removed: pa.Array
) -> list[tuple[bytes, int, int]]:
    return list(map(_cut, texts.to_pylist(), removed.to_pylist()))


def _cut(text: bytes, removed: list[dict[str, int]]) -> tuple[bytes, int, int]:
    is_word_byte = np.frombuffer((b" " + text).translate(_WORD_BYTE_MASK), bool)
    word_starts = np.append(
        np.flatnonzero(is_word_byte[1:] & ~is_word_byte[:-1]), len(text)
    )
    bounds = [
        0,
        *(word_starts[span[key]] for span in removed for key in ("start", "end")),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return (
        remaining_text,
        len(word_starts) - 1,
        sum(span["end"] - span["start"] for span in removed),
    )
