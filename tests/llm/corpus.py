"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.jobs import SCHEMAS
from tallyforge.sources.local import from_arrow, to_arrow
from tallyforge.sources.tables import table_path
from tests.support import add_parquet_file, data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One two",
    "  ÄÖ İK no break  sep\x1cara\x85ted \0 😀😀 end\n",
    "again " * 90,
    "x" * 5000,
]

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "id version match _match place row key size epoch bucket start end count node bits component fingerprint shard "
    "draw copy piece length offset n_words failure_bits score kept removed target taken secrets personal_data "
    "vector copies grade features segment turns"
).split() + ["odd.name", "Match`"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vé dor pli ne ga shu bö an te".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + (" " if index % 12 else "\n") for index, word in enumerate(words, 1)
    ).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from rows of ID, text and optional source."""
    return from_arrow(spark, _document_table(rows)).repartition(3)


def write_documents(folder: Path, rows: Iterable[tuple]) -> str:
    """Write the rows as a two-file documents table in ``folder``, and return the folder path."""
    table = _document_table(rows)
    for part in (table[: len(table) // 2], table[len(table) // 2 :]):
        add_parquet_file(folder, "documents", part)
    return str(folder)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def sample_rows(scale: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir(scale), name))
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component using a simple union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return {node: find_root(node) for node in parents}


def format_spans(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )


def _document_table(rows: Iterable[tuple]) -> pa.Table:
    records = [
        (doc_id, text, "en", *(source or ["web"]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return to_arrow(records, SCHEMAS["documents"])
