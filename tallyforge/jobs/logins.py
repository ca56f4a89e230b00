"""Daily user activity jobs. The source has no rows for inactive days and may have several per active day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numbers import count_or_zero
from tallyforge.operators.calendar import date_range, fill_calendar, pad_dates
from tallyforge.operators.reshape import melt
from tallyforge.operators.series import (
    days_since,
    rolling_sum,
    running_sum,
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

METRIC_COLUMNS = ["session_count", "minutes_active", "spend"]


def login_date_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill missing dates since each user's first login, so daily averages include inactive days."""
    padded = pad_dates(
        read_table(spark, data_dir, "logins"),
        ["user_id"],
        "activity_date",
        "first_login",
    )
    return padded.fillna(0, ["event_flag", *METRIC_COLUMNS])


def login_measures_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sessions, minutes and spend to long format, so one query or chart can handle every metric."""
    return melt(read_table(spark, data_dir, "logins"), METRIC_COLUMNS)


def user_days_since_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a purchase flag and the days since the previous purchase for each user and active day."""
    by_day = read_table(spark, data_dir, "logins").groupBy("user_id", "activity_date")
    active_days = by_day.agg(F.bool_or(_is_purchase()).alias("had_event"))
    features = {"days_since_event": days_since(F.col("had_event"), "activity_date")}
    return with_series_features(
        active_days, ["user_id"], ["activity_date"], features, slices=1
    )


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build churn features for each user and calendar day since their first login.

    The features are daily, rolling seven-day and cumulative session counts, and days since the last purchase.
    """
    logins = read_table(spark, data_dir, "logins")
    by_day = logins.distinct().groupBy("user_id", "activity_date")
    active_days = by_day.agg(
        F.min("first_login").alias("first_login"),
        F.sum("session_count").alias("sessions"),
        F.bool_or(_is_purchase()).alias("had_event"),
    )
    date_bounds = date_range(logins, "activity_date")
    calendar_days = fill_calendar(
        active_days, ["user_id"], "activity_date", date_bounds, start="first_login"
    )
    calendar_days = calendar_days.select(
        "user_id",
        "activity_date",
        count_or_zero("sessions").alias("sessions"),
        "had_event",
    )
    features = {
        "sessions_7d": rolling_sum("sessions", 7),
        "cum_sessions": running_sum("sessions"),
        "days_since_event": days_since(F.col("had_event"), "activity_date"),
    }
    return with_series_features(
        calendar_days, ["user_id"], ["activity_date"], features, slices=1
    ).drop("had_event")


def stream_days_since_event(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream logins and track the days between each user's latest activity date and the preceding purchase.

    Storing each user's two latest purchase dates is sufficient even with late-arriving data, because
    at most one of them can equal the latest activity date.
    """

    def process_batch(batch: DataFrame, merge: MergeFn) -> None:
        activity_date = F.col("activity_date")
        user_updates = batch.select(
            "user_id",
            activity_date.alias("last_activity_date"),
            F.when(_is_purchase(), activity_date).alias("last_purchase"),
            F.lit(None).cast("date").alias("purchase_before"),
        )
        merge("users", user_updates)

    store = StoredTables(
        spark,
        resolve_output_dir(spark, output_dir),
        {"users": KeyedCombiner(["user_id"], _get_latest_activity_days)},
    )
    merge_stream(
        stream_table(spark, data_dir, "logins", pace), store, process_batch, pace
    )
    last_activity = F.col("last_activity_date")
    last_purchase = F.col("last_purchase")
    previous_purchase = F.when(last_purchase < last_activity, last_purchase).otherwise(
        F.col("purchase_before")
    )
    return store.read("users").select(
        "user_id",
        last_activity,
        previous_purchase.alias("previous_event_date"),
        F.datediff(last_activity, previous_purchase).alias("days_since_event"),
    )


def _is_purchase() -> Column:
    return F.col("event_flag").eqNullSafe(1)


def _get_latest_activity_days(sightings: DataFrame) -> DataFrame:
    """Return each user's latest activity date and two latest purchase dates.

    The size of the collected sets is bounded by the number of calendar days.
    """
    purchase_dates = F.sort_array(
        F.array_union(F.collect_set("last_purchase"), F.collect_set("purchase_before")),
        asc=False,
    )
    return sightings.groupBy("user_id").agg(
        F.max("last_activity_date").alias("last_activity_date"),
        F.get(purchase_dates, 0).alias("last_purchase"),
        F.get(purchase_dates, 1).alias("purchase_before"),
    )
