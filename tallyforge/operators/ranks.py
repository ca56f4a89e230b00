"""Ranking within groups of any size, and global or per-group top-N selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column, as_columns
from tallyforge.functions.numbers import count_or_zero
from tallyforge.operators import joins
from tallyforge.operators.series import position, running_sum, with_series_features
from tallyforge.plans.ordering import Order, SortKey, sort_columns, sort_keys
from tallyforge.plans.windows import Feature, SlicedWindow, WindowStep, with_windows
from tallyforge.plans.workspace import materialize


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    by: SortKey | str,
    ranks: Mapping[str, Feature],
    *,
    slices: int | None = None,
) -> DataFrame:
    """Add ranks ordered by one column within each group, or globally if ``keys`` is empty.

    Large groups and heavily skewed values are split across tasks. Nulls tie with each
    other and sort lowest.
    """
    return with_windows(
        df, WindowStep(keys, [by], ranks, spread_ties=True), slices=slices
    )


def with_global_ranks(
    df: DataFrame, by: SortKey | str, *, gapped: str = "rank", dense: str = "dense_rank"
) -> DataFrame:
    """Add each row's global :func:`rank` and :func:`dense_rank`, optimized for a column with many ties.

    Only the distinct values are ranked, using their counts. If they fit in a broadcast, the input
    rows are neither sorted nor shuffled; otherwise the values are ranked in slices and joined back.
    """
    (sort_key,) = sort_keys([by])
    counts_df = materialize(
        df.groupBy(as_column(sort_key.name)).agg(F.count("*").alias("_n_rows")),
        "value-counts",
    )
    n_distinct = counts_df.count()
    features = {
        gapped: lambda window: running_sum("_n_rows")(window) - F.col("_n_rows") + 1,
        dense: position(),
    }
    slices = 1 if n_distinct <= joins.MAX_BROADCAST_ROWS else None
    ranked_df = with_series_features(
        counts_df, [], [sort_key], features, slices=slices
    ).drop("_n_rows")
    return joins.join_summary(df, ranked_df, [sort_key.name], n_distinct)


def rank() -> Feature:
    """Compute SQL RANK: 1 plus the number of strictly preceding rows. Ties leave gaps: 1, 1, 3."""
    return lambda window: count_or_zero(window.earlier(F.count("*"))) + window.local(
        F.rank().over(window.forward)
    )


def dense_rank() -> Feature:
    """Compute SQL DENSE_RANK: 1 plus the number of strictly preceding distinct values. Ties leave no gaps: 1, 1, 2."""

    def build(window: SlicedWindow) -> Column:
        # Wrap the value in a struct so that null counts as a distinct value.
        n_preceding_values = window.earlier(
            F.count_distinct(F.struct(_rank_order_column(window)))
        )
        return count_or_zero(n_preceding_values) + window.local(
            F.dense_rank().over(window.forward)
        )

    return build


def percent_rank() -> Feature:
    """Compute SQL PERCENT_RANK: ``(rank - 1) / (row count - 1)``, or 0 for a single-row group."""
    return lambda window: (rank()(window) - 1) / F.greatest(
        window.total(F.count("*")) - 1, F.lit(1)
    )


def average_rank_fraction() -> Feature:
    """Compute the average rank of tied rows divided by the non-null count, like pandas' ``rank(pct=True)``.

    Nulls return null and do not affect other rows. Values 5, 7, 7, 9 give 0.25, 0.625, 0.625 and 1.
    """

    def build(window: SlicedWindow) -> Column:
        value = _rank_order_column(window)
        n_values = window.total(F.count(value))
        n_preceding = rank()(window) - 1
        if not window.order[0].descending:
            n_preceding -= window.total(F.count("*")) - n_values
        return F.when(
            value.isNotNull(), (n_preceding + (window.n_ties + 1) / 2) / n_values
        )

    return build


def top_n_rows(
    df: DataFrame,
    order: Order,
    n: int,
    *,
    keys: Sequence[str] = (),
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows globally or per group, with a 1-based row number in the ``place`` column.

    For small ``n``, each task keeps only its local top rows before the shuffle, so group size
    does not matter. Above Spark's window group limit threshold, the groups are processed in
    slices instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*as_columns(keys)).orderBy(*sort_columns(order))
        candidates_df = df if keys else df.orderBy(*sort_columns(order)).limit(n)
        ranked_df = candidates_df.withColumn(place, F.row_number().over(window))
    else:
        ranked_df = with_series_features(df, keys, order, {place: position()})
    return ranked_df.where(as_column(place) <= n).withColumn(
        place, as_column(place).cast("int")
    )


def _rank_order_column(window: SlicedWindow) -> Column:
    return as_column(window.order[0].name)
