"""Merge-on-read Parquet tables with atomic batch updates.

Plain Parquet has no ``MERGE``, and rewriting a large table for every small batch is too expensive.
Instead, each table has a combine function that merges rows by key, e.g. last-write-wins or a sum.
Each batch is combined and written to its own delta folder. Once several deltas together reach the
size of the base (first) folder, all are compacted into one; until then readers merge the changed keys.

A versioned JSON manifest lists the current folders, and writing it is the only step that changes
what readers see. An update that fails before this commit leaves the tables unchanged and can be retried.
Concurrent writers are not supported.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.names import as_column, as_columns
from tallyforge.plans.skew import join_null_safe
from tallyforge.sources.folders import Folder

# Minimum number of delta folders for an automatic full compaction.
MIN_FOLDERS_TO_COMPACT = 4
# At this many delta folders, compact the deltas together without rewriting the large base folder.
MAX_WAITING_FOLDERS = 64
# Up to this many delta rows, broadcast their keys to avoid shuffling the base folder.
MAX_BROADCAST_CHANGES = 250_000

CombineFn = Callable[[DataFrame], DataFrame]
MergeFn = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedCombiner:
    """A combine function that returns one row per key, so unchanged keys need not be recombined."""

    keys: Sequence[str]
    combine: CombineFn

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows)


class StreamProgress(NamedTuple):
    """The source stream's checkpoint ID and the ID of the last batch committed to the tables."""

    stream: str | None = None
    last_batch: int = -1


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the combine function for append-only tables."""
    return rows


def sum_by(*keys: str) -> CombineFn:
    """Return a combine function that groups by ``keys`` and sums all other columns."""

    def combine(rows: DataFrame) -> DataFrame:
        sums = (
            F.sum(as_column(name)).alias(name)
            for name in rows.columns
            if name not in keys
        )
        return (
            rows.groupBy(*as_columns(keys)).agg(*sums).select(*as_columns(rows.columns))
        )

    return KeyedCombiner(keys, combine)


class _TableMetadata(NamedTuple):
    """A table's schema as JSON and the size in bytes of each of its folders, oldest first."""

    schema: dict
    folders: dict[str, int]


class StoredTables:
    """The tables under ``path``, as of the latest committed update.

    ``combine`` maps each table name to its combine function. The function must preserve the schema
    and return the same rows regardless of how its input is batched or ordered.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Mapping[str, CombineFn]
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._combine = combine
        self._version = bisect.bisect(
            range(1, 10**9), False, key=lambda n: not self.folder.has(_version_file(n))
        )
        manifest = (
            json.loads(self.folder.read_text(_version_file(self._version)))
            if self._version
            else {}
        )
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self.progress = StreamProgress(
            manifest.get("stream"), manifest.get("last_batch", -1)
        )

    @property
    def is_new(self) -> bool:
        """True until the first update is committed."""
        return self._version == 0

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot of a table. Later updates do not affect the returned DataFrame."""
        if name not in self._tables:
            raise LookupError(
                f"nothing has been merged into {self.folder.child(name)} yet"
            )
        return self._combined(name, self._tables[name])

    @contextmanager
    def update(self, progress: StreamProgress | None = None) -> Iterator[MergeFn]:
        """Yield ``merge(name, rows)``, and commit all merges atomically when the block exits successfully.

        ``merge`` returns the batch as written. ``progress`` is recorded in the same commit.
        """
        tables = dict(self._tables)

        def merge(name: str, rows: DataFrame) -> DataFrame:
            changes_df = self._combine[name](rows)
            schema, folders = tables.get(
                name, _TableMetadata(changes_df.schema.jsonValue(), {})
            )
            new_folders = self._write(name, _conform_to_schema(changes_df, schema))
            tables[name] = self._compacted(
                name, _TableMetadata(schema, folders | new_folders)
            )
            return self._combined(name, _TableMetadata(schema, new_folders))

        yield merge
        self._publish(tables, progress or self.progress)

    def compact(self) -> None:
        """Compact each table into a single folder, so that reading it is a plain scan."""
        tables = {
            name: self._compacted(name, table, always=True)
            for name, table in self._tables.items()
        }
        if tables != self._tables:
            self._publish(tables, self.progress)

    def unused_folders(self) -> list[str]:
        """List folders that are superseded or orphaned by failed updates. Delete only while no job uses the tables."""
        referenced = {
            folder for table in self._tables.values() for folder in table.folders
        }
        existing = (
            f"{name}/{entry}"
            for name in self._combine
            for entry in self.folder.names_in(name)
        )
        return [
            self.folder.child(folder) for folder in existing if folder not in referenced
        ]

    def _combined(self, name: str, table: _TableMetadata) -> DataFrame:
        def scan(*folders: str) -> DataFrame:
            return self.spark.read.schema(StructType.fromJson(table.schema)).parquet(
                *map(self.folder.child, folders)
            )

        combine, (base, *deltas) = self._combine[name], table.folders
        if not deltas:
            return scan(base)
        base_df, changes_df = scan(base), scan(*deltas)
        is_base_larger = 2 * table.folders[base] > sum(table.folders.values())
        if not (
            isinstance(combine, KeyedCombiner)
            and is_base_larger
            and changes_df.count() <= MAX_BROADCAST_CHANGES
        ):
            return combine(scan(*table.folders))
        keys_df = changes_df.select(*as_columns(combine.keys))
        matched_df, unmatched_df = (
            join_null_safe(base_df, keys_df, combine.keys, how, broadcast=True)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(combine(matched_df.union(changes_df)))

    def _compacted(
        self, name: str, table: _TableMetadata, always: bool = False
    ) -> _TableMetadata:
        (base, base_bytes), *deltas = table.folders.items()
        needs_full_compaction = (
            len(deltas) >= MIN_FOLDERS_TO_COMPACT
            and sum(size for _, size in deltas) >= base_bytes
        )
        if needs_full_compaction or (always and deltas):
            return _TableMetadata(
                table.schema, self._write(name, self._combined(name, table))
            )
        if len(deltas) >= MAX_WAITING_FOLDERS:
            changes_df = self._combined(
                name, _TableMetadata(table.schema, dict(deltas))
            )
            return _TableMetadata(
                table.schema, {base: base_bytes} | self._write(name, changes_df)
            )
        return table

    def _write(self, name: str, rows: DataFrame) -> dict[str, int]:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(self.folder.child(folder))
        return {folder: self.folder.bytes_in(folder)}

    def _publish(
        self, tables: dict[str, _TableMetadata], progress: StreamProgress
    ) -> None:
        manifest = {
            "tables": {name: table._asdict() for name, table in tables.items()},
            **progress._asdict(),
        }
        self.folder.create_text(_version_file(self._version + 1), json.dumps(manifest))
        self._version, self._tables, self.progress = self._version + 1, tables, progress


def _version_file(version: int) -> str:
    return f"_versions/{version:09d}.json"


def _conform_to_schema(rows: DataFrame, schema: dict) -> DataFrame:
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(schema)
    }
    if dict(rows.dtypes) != expected:
        raise ValueError(
            f"the batch has the columns {dict(rows.dtypes)}, but the stored table has {expected}"
        )
    return rows.select(*as_columns(expected))
