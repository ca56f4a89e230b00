"""Text processing helpers for Spark column expressions and executor-side Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyforge.functions.names import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 * 2**20


def sanitise_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(sanitise_text(text), F.lit(WORD_PATTERN)).cast("long")


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices that each hold at most ``max_bytes`` plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def text_udf(
    func: Callable[..., Sequence | pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on one chunk of rows at a time to bound memory usage.

    The UDF's first argument must be the text column, with no nulls.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunks(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return F.arrow_udf(apply, spark_type)


def mask_spans(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """Replace each (kind, start, end) span with a ``[KIND]`` placeholder.

    ``spans`` must be sorted by start offset. Overlapping spans share the first span's placeholder.
    """
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
