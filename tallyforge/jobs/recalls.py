"""Jobs that clean, search, diff, export and upsert the product recall register.

The source may contain duplicate entries, and all revisions of a recall share its ``recall_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.conditions import all_not_null
from tallyforge.functions.text import (
    parse_digits,
    remove_characters,
    translate_characters,
)
from tallyforge.jobs.postal import postal_directory
from tallyforge.operators.cleaning import keep_latest
from tallyforge.operators.joins import skew_join
from tallyforge.operators.profile import missing_fractions
from tallyforge.operators.sets import SURPLUS, row_differences
from tallyforge.plans.workspace import resolve_output_dir
from tallyforge.sources.csv_files import MULTILINE_DIALECT, read_csv, write_csv
from tallyforge.sources.outputs import deliver
from tallyforge.sources.stored import KeyedCombiner, MergeFn, StoredTables, keep_all
from tallyforge.sources.tables import SCHEMAS, read_table
from tallyforge.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    merge_stream,
    stream_table,
)

ADDRESS_COLUMNS = ["postal_code", "city", "country", "address_1"]
SYMBOL_REPLACEMENTS = {"$": "X", "#": "Y", ",": "Z"}


def latest_revisions(entries: DataFrame) -> DataFrame:
    """Return the most recently received entry for each recall."""
    return keep_latest(entries, ["recall_number"], ["received_at", "entry_id"])


def recall_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reported_from: str = "2013-01-01 00:00:00",
    reported_to: str = "2015-01-11 00:00:00",
) -> DataFrame:
    """Return the latest entry with a complete address for each recall reported in a date range, newest first.

    The date filter runs after deduplication, so a stale entry cannot match when a recall's date was revised.
    """
    columns = [
        "recall_number",
        "report_date",
        "product_type",
        "product_description",
        "city",
    ]
    complete_df = read_table(spark, data_dir, "recalls").filter(
        all_not_null(ADDRESS_COLUMNS)
    )
    latest_df = latest_revisions(
        complete_df.select(*columns, "received_at", "entry_id")
    ).select(*columns)
    cleaned_df = (
        latest_df.filter(
            F.col("report_date").between(
                _timestamp_literal(reported_from), _timestamp_literal(reported_to)
            )
        )
        .withColumnsRenamed({"recall_number": "id", "product_type": "type"})
        .orderBy(F.desc("report_date"), "id")
    )
    if output_dir:
        deliver({"clean_recalls": cleaned_df}, output_dir)
    return cleaned_df


def recall_city_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate predefined city filters in a single scan, returning one row per entry and matching filter."""
    city = F.col("city")
    filters = {
        "contains": city.contains("San Orvado"),
        "starts_with": city.startswith("San"),
        "ends_with": city.endswith("ice"),
        "is_null": city.isNull(),
        "is_not_null": city.isNotNull(),
        "wildcard": city.like("San%"),
        "pattern": city.rlike(r"[A-Z]*ice\z"),
        "in_list": city.isin("San Orvado", "Los Merrinos"),
    }
    matched_filters = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in filters.items()))
    )
    entries = (
        read_table(spark, data_dir, "recalls").select("entry_id", "city").distinct()
    )
    return entries.select(
        F.explode(matched_filters).alias("filter_name"), "entry_id", "city"
    )


def recall_symbol_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product descriptions in two forms: with ``$``, ``#`` and commas replaced by letters, and removed."""
    entries = (
        read_table(spark, data_dir, "recalls")
        .select("entry_id", "product_description")
        .distinct()
    )
    return entries.select(
        "entry_id",
        translate_characters("product_description", SYMBOL_REPLACEMENTS).alias(
            "translated"
        ),
        remove_characters("product_description", "".join(SYMBOL_REPLACEMENTS)).alias(
            "stripped"
        ),
    )


def recall_missing_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of nulls in each column of the register."""
    return missing_fractions(read_table(spark, data_dir, "recalls"))


def recall_snapshot_diff(
    spark: SparkSession, data_dir: str, as_of: str = "2015-01-01 00:00:00"
) -> DataFrame:
    """Return the rows found only in the ``as_of`` snapshot ('old') or only in the current snapshot ('new')."""
    columns = ["recall_number", "report_date", "product_description", "city"]
    keyed_df = read_table(spark, data_dir, "recalls").filter(
        "recall_number IS NOT NULL"
    )
    entries = keyed_df.select(*columns, "received_at", "entry_id")
    old_df = latest_revisions(
        entries.filter(F.col("received_at") < _timestamp_literal(as_of))
    )
    new_df = latest_revisions(entries)
    side = F.when(F.col(SURPLUS) > 0, "old").otherwise("new")
    return row_differences(old_df.select(*columns), new_df.select(*columns)).select(
        side.alias("side"), *columns
    )


def recall_zip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich entries with the postal directory's type and state, joining on the numeric ZIP code without its suffix."""
    zip_number = parse_digits(F.substring_index("postal_code", "-", 1)).alias(
        "zip_number"
    )
    entries = read_table(spark, data_dir, "recalls").select("entry_id", zip_number)
    enriched_df = skew_join(
        entries,
        postal_directory(spark, data_dir),
        ["zip_number"],
        "left",
        unique="right",
    )
    return enriched_df.select(
        "entry_id", "zip_number", "record_id", "zip_code_type", "state"
    ).distinct()


def recall_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the register as CSV files for a partner, then read them back and return the result.

    Carriage returns are removed from all string columns because CSV readers handle them inconsistently.
    """
    entries = read_table(spark, data_dir, "recalls")
    string_columns = [
        name for name, data_type in entries.dtypes if data_type == "string"
    ]
    path = f"{resolve_output_dir(spark, output_dir)}/recalls_csv"
    write_csv(
        entries.withColumns(
            {name: remove_characters(name, "\r") for name in string_columns}
        ),
        path,
    )
    return read_csv(spark, path, SCHEMAS["recalls"], MULTILINE_DIALECT)


def stream_recall_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each recall's latest complete entry from the stream into the register, and return the register.

    Entries missing a recall number or any address field are written to the ``quarantine`` table instead.
    """
    register_columns = [
        "recall_number",
        "entry_id",
        "report_date",
        "product_type",
        "city",
        "received_at",
    ]
    is_complete = all_not_null(["recall_number", *ADDRESS_COLUMNS])

    def process_batch(batch_df: DataFrame, merge: MergeFn) -> None:
        merge("register", batch_df.filter(is_complete).select(*register_columns))
        merge("quarantine", batch_df.filter(~is_complete))

    combiners = {
        "register": KeyedCombiner(["recall_number"], latest_revisions),
        "quarantine": keep_all,
    }
    store = StoredTables(spark, resolve_output_dir(spark, output_dir), combiners)
    merge_stream(
        stream_table(spark, data_dir, "recalls", pace), store, process_batch, pace
    )
    return store.read("register")


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")
