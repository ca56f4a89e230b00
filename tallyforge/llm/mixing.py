"""Mix sources to target weights using only native Spark expressions.

Each source's documents are ordered by a pseudorandom hash key and sampled over successive epochs
until its word budget is exhausted. A document's offset is a prefix sum of document sizes. The sum
is computed within each key range and added to the totals of the preceding ranges, so work is
distributed across all tasks even when the corpus is skewed towards one source.

Planning uses only IDs and sizes. The plan reduces to one cutoff per source, so sampling the
documents does not require shuffling their text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.labels import first_match
from tallyforge.functions.names import as_column, as_columns
from tallyforge.llm.lookups import join_lookup, unique_column_name
from tallyforge.llm.texts import word_count
from tallyforge.operators.columns import global_aggregate
from tallyforge.operators.series import position, running_sum, with_series_features
from tallyforge.plans.skew import CHUNKS_PER_TASK, get_shuffle_partitions
from tallyforge.plans.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]


class SourceMixture:
    """A weighted sampling plan, with one row per source in ``targets`` and one per document in ``plan``.

    A budget of ``total_share`` times the corpus word count is allocated to sources by weight. Each
    target is capped at ``max_epochs`` times the source size. Any excess is redistributed to the other
    sources, and is dropped only if all are capped. ``weights`` maps sources to weights, defaulting to 0.
    If it is a list, weights are assigned round-robin to the sources in code point order, nulls last.

    ``plan`` contains the ID, ``source``, ``size``, ``source_size``, the source's ``target``, the
    document's random ``key`` and ``offset`` within an epoch, and ``taken``, its sampled word count over all epochs.
    Per source, ``taken`` sums to the rounded target. The mixture is deterministic for a given seed.

    Null is treated as a regular source. Null and empty texts have size 0. Duplicate rows are counted
    separately and are adjacent in the sort order. Rows with a null ID are keyed by their text.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        total_share: float = 1.0,
        max_epochs: float = 2.0,
        seed: int = 42,
        id_column: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and neither they nor total_share or max_epochs may be negative"
            )
        doc_id = as_column(id_column)
        self._docs = docs
        self._source = as_column(source)
        self._text = text
        self._key = F.xxhash64(
            F.lit(seed), doc_id, F.when(doc_id.isNull(), as_column(text))
        )

        sizes_df = docs.select(doc_id, self._source, self._key, word_count(text)).toDF(
            "id", "source", "key", "size"
        )
        range_bits = (
            CHUNKS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
        ).bit_length()
        key_range = F.struct(
            "source", F.shiftright("key", 64 - range_bits).alias("number")
        )
        sizes_df = materialize(sizes_df, "mix-sizes").withColumn("key_range", key_range)
        self.targets = _compute_source_targets(
            sizes_df, weights, total_share, max_epochs
        )
        self._n_sources = self.targets.count()
        self.plan = self._cut(_with_offsets(sizes_df)).withColumnRenamed(
            "id", id_column
        )

    def documents(self, *, whole: bool = False) -> DataFrame:
        """Return each input row once for every time it is sampled.

        The last copy of the document at a source's cutoff is truncated to fit the word budget. With
        ``whole``, text is never modified: that copy is kept in full if at least half of it fits, and
        dropped otherwise. Rows with the same sort key are treated the same way.
        """
        partial_epoch_words = F.col("taken") - _full_epochs() * F.col("size")
        cutoff = F.max(
            F.when(
                partial_epoch_words > 0,
                F.struct("key", "offset", "size", partial_epoch_words.alias("words")),
            )
        )
        cutoffs_df = self.plan.groupBy("source").agg(
            F.max(_full_epochs()).alias("epochs"), cutoff.alias("cut")
        )
        joined_df, match = join_lookup(
            self._docs,
            {"source": self._source},
            materialize(cutoffs_df, "mix-cuts"),
            self._n_sources,
        )

        cutoff = match["cut"]
        epoch_column = unique_column_name(joined_df, "epoch")
        is_at_cutoff = self._key == cutoff["key"]
        include_cutoff = 2 * cutoff["words"] >= cutoff["size"] if whole else F.lit(True)
        n_copies = match["epochs"] + F.when(
            (self._key < cutoff["key"]) | (is_at_cutoff & include_cutoff), 1
        ).otherwise(0)
        sampled_df = joined_df.withColumn(
            epoch_column,
            F.explode(F.when(n_copies > 0, F.sequence(F.lit(1), n_copies))),
        )
        if not whole:
            needs_truncation = (
                is_at_cutoff
                & (F.col(epoch_column) > match["epochs"])
                & (cutoff["words"] < cutoff["size"])
            )
            text = as_column(self._text)
            sampled_df = sampled_df.withColumn(
                self._text,
                F.when(
                    needs_truncation, _truncate_to_words(text, cutoff["words"])
                ).otherwise(text),
            )
        return sampled_df.select(*as_columns(self._docs.columns))

    def _cut(self, offsets_df: DataFrame) -> DataFrame:
        joined_df, match = join_lookup(
            offsets_df, {"source": F.col("source")}, self.targets, self._n_sources
        )
        joined_df = joined_df.withColumns(
            {name: match[name] for name in ("source_size", "target")}
        )
        remaining_budget = (
            _word_budget() - _full_epochs() * F.col("source_size") - F.col("offset")
        )
        sampled_words = _full_epochs() * F.col("size") + F.least(
            "size", F.greatest(remaining_budget, F.lit(0))
        )
        return joined_df.select(
            "id",
            "source",
            "size",
            "source_size",
            "target",
            "key",
            "offset",
            sampled_words.alias("taken"),
        )


def _compute_source_targets(
    sizes_df: DataFrame, weights: Weights, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling: each source gets its weight times a common level, up to its limit.

    Sources are sorted by the level at which they saturate. Assuming all preceding sources are saturated
    gives a lower bound on the common level, which is exact for the first unsaturated source.
    """
    sources_df = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        "mix-sources",
    )
    sources_df = _with_weights(sources_df, weights).withColumn(
        "limit", F.col("source_size") * float(max_epochs)
    )
    weight, limit = F.col("weight"), F.col("limit")
    cumulative_df = with_series_features(
        sources_df.filter(weight > 0).withColumn("full_at", limit / weight),
        [],
        ["full_at", "source"],
        {
            "limits_so_far": running_sum("limit"),
            "weights_so_far": running_sum("weight"),
        },
    )
    remaining_words = global_aggregate(sources_df, F.sum("source_size")) * float(
        total_share
    ) - (F.col("limits_so_far") - limit)
    remaining_weight = global_aggregate(sources_df, F.sum(weight)) - (
        F.col("weights_so_far") - weight
    )
    level = global_aggregate(
        cumulative_df.select(
            F.try_divide(remaining_words, remaining_weight).alias("level")
        ),
        F.max("level"),
    )
    target = F.least(limit, weight * F.coalesce(level, F.lit(0.0)))
    return materialize(
        sources_df.select("source", "source_size", "weight", target.alias("target")),
        "mix-targets",
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        weight_cases = (
            (source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
        )
        return sources_df.withColumn("weight", first_match(weight_cases, default=0.0))
    flagged_df = sources_df.withColumn("is_null", source.isNull())
    ranked_df = with_series_features(
        flagged_df, [], ["is_null", "source"], {"place": position()}
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked_df.withColumn(
        "weight", F.get(weight_array, ((F.col("place") - 1) % len(weights)).cast("int"))
    )


def _with_offsets(sizes_df: DataFrame) -> DataFrame:
    """Add ``offset``, the word count of the source's preceding documents in key order, via a two-level prefix sum."""

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size")

    range_totals_df = sizes_df.groupBy("key_range").agg(F.sum("size").alias("size"))
    range_start = exclusive_prefix_sum(
        Window.partitionBy("key_range.source").orderBy("key_range.number")
    )
    offset_in_range = exclusive_prefix_sum(
        Window.partitionBy("key_range").orderBy("key", "id", "size")
    )
    range_starts_df = range_totals_df.select(
        "key_range", range_start.alias("range_start")
    )
    return sizes_df.join(range_starts_df, "key_range").withColumn(
        "offset", F.col("range_start") + offset_in_range
    )


def _word_budget() -> Column:
    return F.floor(F.col("target") + 0.5)


def _full_epochs() -> Column:
    """Return the number of complete epochs that fit in a source's word budget."""
    return F.when(
        F.col("source_size") > 0,
        F.call_function("div", _word_budget(), F.col("source_size")),
    ).otherwise(0)


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate the text after its first ``n_words`` words."""
    return F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, n_words.cast("int")), ""
    )
