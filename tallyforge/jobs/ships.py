"""Jobs for ship position reports. The source may contain duplicate reports, and many have no longitude."""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.arrays import array_mean, filter_finite
from tallyforge.functions.numbers import finite
from tallyforge.functions.user_defined import apply_udf
from tallyforge.operators.series import (
    fill_backward,
    fill_forward,
    with_series_features,
)
from tallyforge.plans.workspace import resolve_output_dir
from tallyforge.sources.stored import KeyedCombiner, MergeFn, StoredTables
from tallyforge.sources.tables import read_table
from tallyforge.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    merge_stream,
    stream_table,
)


def finite_median(readings: list[float | None] | None) -> float | None:
    """Return the median of the finite readings, or ``None`` if there are none."""
    finite_readings = [
        reading
        for reading in readings or ()
        if reading is not None and math.isfinite(reading)
    ]
    return statistics.median(finite_readings) if finite_readings else None


def ship_track_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and backward-fill missing longitudes in each ship's track."""
    reports = read_table(spark, data_dir, "ship_tracks").select(
        "report_id",
        "ship_name",
        "timestamplast",
        finite("longitude").alias("longitude"),
    )
    fills = {
        "longitude_ffill": fill_forward("longitude"),
        "longitude_bfill": fill_backward("longitude"),
    }
    # Duplicates do not affect the first or last longitude, so the source does not need deduplicating.
    order_by = ["timestamplast", "report_id"]
    return with_series_features(
        reports.distinct(), ["ship_name"], order_by, fills, source=reports
    ).drop("longitude")


def recent_longitude_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each report's finite readings to smooth receiver noise."""
    means = read_table(spark, data_dir, "ship_tracks").select(
        "report_id",
        F.size(filter_finite("recent_longitudes")).alias("n_readings"),
        array_mean("recent_longitudes").alias("avg_longitude"),
    )
    return means.distinct()


def user_function_column(
    spark: SparkSession,
    data_dir: str,
    *,
    function: Callable[[list | None], Any] = finite_median,
    result_type: str = "double",
    name: str = "median_longitude",
) -> DataFrame:
    """Apply a Python UDF to each report's readings. Defaults to the median, which is robust to outliers."""
    reports = read_table(spark, data_dir, "ship_tracks")
    results = reports.select(
        "report_id", apply_udf(function, "recent_longitudes", result_type).alias(name)
    )
    return results.dropDuplicates(["report_id"])


def stream_ship_last_position(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each ship's latest report and last known longitude from the stream, and return them."""

    def process_batch(batch_df: DataFrame, merge: MergeFn) -> None:
        report = F.struct(
            "timestamplast", "report_id", finite("longitude").alias("longitude")
        )
        located_report = F.when(report.longitude.isNotNull(), report)
        merge(
            "positions",
            batch_df.select(
                "ship_name", report.alias("last"), located_report.alias("last_located")
            ),
        )

    combiners = {"positions": KeyedCombiner(["ship_name"], _get_latest_reports)}
    store = StoredTables(spark, resolve_output_dir(spark, output_dir), combiners)
    merge_stream(
        stream_table(spark, data_dir, "ship_tracks", pace), store, process_batch, pace
    )
    return store.read("positions").selectExpr(
        "ship_name",
        "last.report_id AS last_report_id",
        "last.timestamplast AS last_report_at",
        "last_located.longitude AS longitude_filled",
        "last_located.timestamplast AS longitude_at",
    )


def _get_latest_reports(positions: DataFrame) -> DataFrame:
    return positions.groupBy("ship_name").agg(
        *(F.max(name).alias(name) for name in ("last", "last_located"))
    )
