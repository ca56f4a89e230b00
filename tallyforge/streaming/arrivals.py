"""Streaming Parquet file sources and exactly-once sinks.

These streams accept arbitrarily late data, so there is no watermark for evicting state. Unbounded
state is kept in stored tables rather than in Spark's state store, so it uses no executor memory
and other jobs can read it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyforge.sources.folders import Folder
from tallyforge.sources.local import create_dataframe
from tallyforge.sources.stored import MergeFn, StreamProgress, StoredTables
from tallyforge.sources.tables import SCHEMAS, table_path

_CHECKPOINT_DIR = "_checkpoint"

BatchHandler = Callable[[DataFrame, MergeFn], None]


@dataclass(frozen=True)
class Pace:
    """Trigger interval and maximum files per micro-batch for a stream.

    With an interval such as ``every="5 minutes"``, the job runs until stopped. Without one, it
    processes the available files and returns, and the next run resumes from the checkpoint.
    """

    every: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = Pace()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read a table's existing and new files as a stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", trigger.files_per_batch
    )
    # Spark only streams from directories and glob patterns, so use a glob for a single-file table.
    is_single_file = Folder(spark, data_dir).has_file(f"{name}.parquet")
    return reader.parquet(
        table_path(data_dir, f"{{{name}}}" if is_single_file else name)
    )


def merge_stream(
    stream_df: DataFrame,
    store: StoredTables,
    handler: BatchHandler,
    trigger: Pace = AVAILABLE_NOW,
) -> None:
    """Call ``handler(batch_df, merge)`` once per micro-batch and commit its merges.

    Spark replays the last batch after a failure. Each batch ID is committed together with its
    changes, so an already committed batch is skipped. Batch IDs are specific to a checkpoint, so
    the job raises ``RuntimeError`` at startup if the checkpoint does not match the tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.last_batch:
            with store.update(
                StreamProgress(_read_checkpoint_progress(store.folder).stream, batch_id)
            ) as merge:
                handler(batch_df, merge)

    stored = store.progress
    checkpointed = _read_checkpoint_progress(store.folder)
    if stored.stream not in (
        None,
        checkpointed.stream,
    ) or stored.last_batch - checkpointed.last_batch not in (0, 1):
        raise RuntimeError(
            f"the checkpoint in {store.folder.path} does not belong to its tables: it is at {checkpointed} and they "
            f"are at {stored}; restore both from the same moment, or start again in a new folder"
        )
    _run_query(stream_df.writeStream.foreachBatch(process_batch), store.folder, trigger)
    if store.is_new:
        with store.update() as merge:
            handler(create_dataframe(store.spark, [], stream_df.schema), merge)


def append_stream(
    stream_df: DataFrame, folder: Folder, name: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append each streamed row exactly once to the Parquet table ``name`` in ``folder``, and return that table."""
    path = folder.child(name)
    _run_query(
        stream_df.writeStream.format("parquet").option("path", path), folder, trigger
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def _read_checkpoint_progress(folder: Folder) -> StreamProgress:
    """Read the streaming query ID and the last committed batch ID from the checkpoint."""
    metadata_path = f"{_CHECKPOINT_DIR}/metadata"
    if not folder.has(metadata_path):
        return StreamProgress()
    committed_ids = [
        int(name)
        for name in folder.names_in(f"{_CHECKPOINT_DIR}/commits")
        if name.isdigit()
    ]
    return StreamProgress(
        json.loads(folder.read_text(metadata_path))["id"],
        max(committed_ids, default=-1),
    )


def _run_query(writer: DataStreamWriter, folder: Folder, trigger: Pace) -> None:
    configured_writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = configured_writer.option(
        "checkpointLocation", folder.child(_CHECKPOINT_DIR)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
