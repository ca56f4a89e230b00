"""Manage shared storage directories for intermediate tables and default output locations."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory accessible to all executors.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyforge-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared root so iterative MLlib algorithms can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or generate and log a path under the shared root. The output is not cleaned up."""
    if output_dir:
        return str(output_dir).rstrip("/")
    path = f"{get_shared_root(spark)}/tallyforge/output-{uuid.uuid4().hex}"
    log.info("no output folder was given, so the output goes to %s", path)
    return path


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root, in a scratch directory scoped to the application's lifetime."""
    return f"{Folder(spark, f'{get_shared_root(spark)}/tallyforge').make_scratch(label)}/data"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage as Parquet and reading it back.

    Unlike a cache, the result survives executor loss, supports column pruning and provides
    accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
