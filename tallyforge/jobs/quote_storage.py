"""Storage jobs for stock quotes: sorted export, latest-quote upserts and streaming daily aggregates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numbers import count_or_zero, finite
from tallyforge.operators.cleaning import keep_latest
from tallyforge.operators.series import running_sum, with_series_features
from tallyforge.plans.ordering import desc
from tallyforge.plans.workspace import resolve_output_dir
from tallyforge.sources.batches import split_by_period
from tallyforge.sources.outputs import write_sorted
from tallyforge.sources.stored import KeyedCombiner, MergeFn, StoredTables, sum_by
from tallyforge.sources.tables import read_table
from tallyforge.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    merge_stream,
    stream_table,
)

QUOTE_KEY = ["ticker", "exchange_code", "trade_date", "trade_period"]


class LatestQuotesTable:
    """A persistent table holding the most recently received quote per ticker, exchange, trade date and period.

    Merges are idempotent and order-independent, so batches may be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        deduplicate = partial(
            keep_latest, keys=QUOTE_KEY, by=["received_at", "quote_id"]
        )
        self.tables = StoredTables(
            spark, path, {"quotes": KeyedCombiner(QUOTE_KEY, deduplicate)}
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of new, redelivered and corrected quotes."""
        price = finite("price").alias("price")
        with self.tables.update() as merge:
            merge(
                "quotes",
                batch.select(*QUOTE_KEY, "quote_id", price, "trade_vol", "received_at"),
            )

    def read(self) -> DataFrame:
        """Return the latest quote for each key."""
        return self.tables.read("quotes")


def prices_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all quotes globally sorted, latest date first, and return each quote's row position in the output."""
    sort_order = [desc("trade_date"), "ticker", "trade_period", "quote_id"]
    path = f"{resolve_output_dir(spark, output_dir)}/sorted_quotes"
    exported = write_sorted(read_table(spark, data_dir, "prices"), sort_order, path)
    return exported.select(
        "row_position", "quote_id", "trade_date", "ticker", "trade_period"
    )


def price_corrections_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert quotes into the latest quotes table, batched by year received, and return the table."""
    quotes_table = LatestQuotesTable(spark, resolve_output_dir(spark, output_dir))
    for batch in split_by_period(
        read_table(spark, data_dir, "prices"), "received_at", "year"
    ):
        quotes_table.merge(batch)
    return quotes_table.read()


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate streamed quotes into daily volume and average price per ticker; return them with cumulative volume.

    Only daily sums are stored. Cumulative volume is computed on read, so a late-arriving quote updates
    one stored row rather than all subsequent days.
    """

    def process_batch(batch: DataFrame, merge: MergeFn) -> None:
        price = finite("price")
        increments = batch.select(
            "ticker",
            "trade_date",
            F.lit(1).alias("n_quotes"),
            count_or_zero("trade_vol").alias("day_vol"),
            price.alias("price_sum"),
            price.isNotNull().cast("int").alias("n_prices"),
        )
        merge("days", increments)

    store = StoredTables(
        spark,
        resolve_output_dir(spark, output_dir),
        {"days": sum_by("ticker", "trade_date")},
    )
    merge_stream(
        stream_table(spark, data_dir, "prices", pace), store, process_batch, pace
    )
    avg_price = F.try_divide("price_sum", "n_prices").alias("avg_price")
    daily_stats = store.read("days").select(
        "ticker", "trade_date", "n_quotes", "day_vol", avg_price
    )
    return with_series_features(
        daily_stats,
        ["ticker"],
        ["trade_date"],
        {"cum_total_vol": running_sum("day_vol")},
        slices=1,
    )
