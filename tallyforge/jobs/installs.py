"""App install jobs: ratings, marketplace lookups and reconciliation with logins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.labels import recode
from tallyforge.functions.numbers import percent_of
from tallyforge.operators.joins import skew_join, lookup_join
from tallyforge.operators.sets import except_all, find_new_rows
from tallyforge.plans.workspace import resolve_output_dir
from tallyforge.sources.local import LocalData
from tallyforge.sources.stored import MergeFn, StoredTables, sum_by
from tallyforge.sources.tables import read_table
from tallyforge.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    merge_stream,
    stream_table,
)

# Labels for one to four stars. Any other rating, including null, defaults to the top label.
RATING_LABELS = {1: "Poor", 2: "Fair", 3: "Average", 4: "Good"}
TOP_RATING_LABEL = "Excellent"

# Lookup table mapping each marketplace to its sales zone.
ZONE_SCHEMA = "code string, zone_name string, zone_no int"
ZONES = (
    ("xa", "North", 1),
    ("xb", "North", 1),
    ("xc", "South", 2),
    ("xd", "East", 3),
    ("xe", None, 4),
    ("zz", "West", 5),
)


def rating_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct star ratings per marketplace with their report labels."""
    ratings = (
        read_table(spark, data_dir, "installs")
        .select("marketplace", "star_rating")
        .distinct()
    )
    return ratings.select("*", _map_rating_label())


def marketplace_lookup_join(
    spark: SparkSession, data_dir: str, *, zones: LocalData = ZONES
) -> DataFrame:
    """Enrich each install with its marketplace's sales zone.

    ``zones`` is a list of rows, a mapping of columns or a pandas DataFrame matching ``ZONE_SCHEMA``.
    """
    installs = read_table(spark, data_dir, "installs").select(
        "user_id", "app_id", "marketplace"
    )
    return lookup_join(installs, "marketplace", zones, "code", ZONE_SCHEMA)


def installs_left_join_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join installs to logins on user and day; an unmatched install appears once."""
    installs = read_table(spark, data_dir, "installs").select(
        "user_id", "app_id", "installed_at"
    )
    logins = read_table(spark, data_dir, "logins").select(
        "user_id", "activity_date", "session_count", "event_flag"
    )
    return skew_join(
        installs.withColumn("day", F.to_date("installed_at")),
        logins.withColumn("day", F.col("activity_date")),
        ["user_id", "day"],
        "left",
    ).drop("day")


def install_days_bag_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, day) rows of installs EXCEPT ALL logins; each login row removes at most one install."""
    install_day = F.to_date("installed_at").alias("activity_date")
    return except_all(
        read_table(spark, data_dir, "installs").select("user_id", install_day),
        read_table(spark, data_dir, "logins").select("user_id", "activity_date"),
    )


def user_totals_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join install and login totals per user; a user missing from one source has nulls on that side."""
    installs = read_table(spark, data_dir, "installs").groupBy("user_id")
    logins = read_table(spark, data_dir, "logins").groupBy("user_id")
    install_totals = installs.agg(
        F.count("*").alias("n_installs"), F.count_distinct("app_id").alias("n_apps")
    )
    login_totals = logins.agg(
        F.count_distinct("activity_date").alias("n_active_days"),
        F.max("activity_date").alias("last_activity_date"),
    )
    return install_totals.join(login_totals, "user_id", "full")


def stream_rating_frequencies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain rating label counts per marketplace from the install stream and return them with percentages.

    Processed rated installs are also stored for deduplication, so a row counts once however late it is redelivered.
    """
    combiners = {
        "seen": _sort_partitions_by_day,
        "frequencies": sum_by("marketplace", "rating_description"),
    }
    store = StoredTables(spark, resolve_output_dir(spark, output_dir), combiners)

    def process_batch(batch: DataFrame, merge: MergeFn) -> None:
        rated = batch.where("star_rating IS NOT NULL").withColumn(
            "day", F.to_date("installed_at")
        )
        new_rows = (
            rated.distinct()
            if store.is_new
            else find_new_rows(rated, store.read("seen"), "day")
        )
        stored_rows = merge("seen", new_rows)
        merge(
            "frequencies",
            stored_rows.select(
                "marketplace", _map_rating_label(), F.lit(1).alias("n_ratings")
            ),
        )

    merge_stream(
        stream_table(spark, data_dir, "installs", pace), store, process_batch, pace
    )
    # Window partitions are small: each marketplace has at most one row per rating label.
    marketplace_total = F.sum("n_ratings").over(Window.partitionBy("marketplace"))
    return store.read("frequencies").withColumn(
        "percent", percent_of("n_ratings", marketplace_total)
    )


def _sort_partitions_by_day(seen: DataFrame) -> DataFrame:
    return seen.sortWithinPartitions("day")


def _map_rating_label() -> Column:
    return recode("star_rating", RATING_LABELS, TOP_RATING_LABEL).alias(
        "rating_description"
    )
