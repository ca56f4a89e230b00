"""Postal directory ingestion from JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import parse_digits
from tallyforge.operators.cleaning import keep_latest
from tallyforge.plans.workspace import resolve_output_dir
from tallyforge.sources.json_text import read_json_lines, with_json_fields
from tallyforge.sources.lines import LINE, write_lines
from tallyforge.sources.tables import read_table

MESSAGE_SCHEMA = "id bigint, timestamp timestamp_ntz"


def zip_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ZIP code, type and city from each JSON payload as string columns; malformed JSON yields nulls."""
    fields = {"zipcode": "Zipcode", "zip_code_type": "ZipCodeType", "city": "City"}
    return with_json_fields(
        read_table(spark, data_dir, "zip_records"), "payload", fields
    ).drop("payload")


def postal_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and state from the latest record for each postal code."""
    fields = {"code": "Zipcode", "zip_code_type": "ZipCodeType", "state": "State"}
    records = with_json_fields(
        read_table(spark, data_dir, "zip_records"), "payload", fields
    )
    parsed = records.select(
        parse_digits("code").alias("zip_number"), "record_id", "zip_code_type", "state"
    )
    return keep_latest(
        parsed.dropna(subset="zip_number"), ["zip_number"], ["record_id"]
    )


def load_message_files(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load message IDs and timestamps from JSON Lines files, and write invalid lines to ``quarantine``."""
    messages, invalid_lines = read_json_lines(
        spark, path, MESSAGE_SCHEMA, required=["id"]
    )
    write_lines(
        invalid_lines, LINE, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    )
    return messages.select("id", F.col("timestamp").alias("event_time"))
