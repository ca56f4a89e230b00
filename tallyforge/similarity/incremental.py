"""A persistent similarity table that is updated incrementally from batches of new rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.joins import join_summary
from tallyforge.plans.concurrency import run_together
from tallyforge.plans.workspace import materialize
from tallyforge.similarity.matrix import build_matrix, squared_norms
from tallyforge.similarity.measures import with_item_columns, with_measures
from tallyforge.similarity.products import dot_products
from tallyforge.sources.stored import StoredTables, keep_all, sum_by


class SimilarityStore:
    """Persistent store of user-item entries and the per-item and per-pair counts derived from them.

    Similarity measures are not stored. A new user of a popular item changes the cosine of all its pairs,
    so the measures are computed on read rather than rewritten with every batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        merge_functions = {
            "entries": keep_all,
            "norms": sum_by("item"),
            "products": sum_by("item_i", "item_j"),
        }
        self.tables = StoredTables(spark, path, merge_functions)

    def add(self, df: DataFrame, user_col: str, item_col: str) -> None:
        """Merge a batch. Only new entries are counted, so merging is idempotent and order-independent."""
        batch = build_matrix(df, user_col, item_col)
        affected = batch.withColumn("is_new", F.lit(True))
        if not self.tables.is_new:
            # Only users in this batch are affected. If there are few, the history is filtered without a shuffle.
            users = batch.select("user", F.lit(False).alias("is_new")).distinct()
            existing = join_summary(
                self.tables.read("entries"), users, ["user"], batch.count()
            ).dropna(subset="is_new")
            merged = (
                affected.unionByName(existing)
                .groupBy(*batch.columns)
                .agg(F.min("is_new").alias("is_new"))
            )
            affected = materialize(merged, "affected-entries")
        new_entries = affected.filter("is_new").drop("is_new")
        deltas = {
            "entries": new_entries,
            "norms": squared_norms(new_entries),
            "products": dot_products(affected, involving="is_new"),
        }
        with self.tables.update() as merge:
            run_together(
                df.sparkSession,
                [partial(merge, name, delta) for name, delta in deltas.items()],
            )

    def read(self) -> DataFrame:
        """The current table, with the columns of :func:`tallyforge.similarity.measures.with_measures`."""
        return with_measures(
            with_item_columns(self.tables.read("products"), self.tables.read("norms"))
        )
