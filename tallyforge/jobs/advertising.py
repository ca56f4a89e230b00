"""Jobs for advertising budget and sales data ingested as CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.labels import first_match
from tallyforge.operators.columns import share_of_total
from tallyforge.sources.lines import parse_decimal_fields, read_lines
from tallyforge.sources.tables import read_table

HEADER = ["TV", "Radio", "Newspaper", "Sales"]


def advertising_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of budget CSV files and derive regression features from the TV budget.

    ``tv_norm`` is the share of total TV spend, and ``log_tv`` is null unless the budget is positive. ``cond``
    is 1 for campaigns with high TV and low radio spend, otherwise 2 for high sales, otherwise 3.
    """
    budgets_df = parse_decimal_fields(read_lines(spark, path), HEADER).toDF(
        "tv", "radio", "newspaper", "units_sold"
    )
    tv = F.col("tv")
    category = first_match(
        [((tv > 100) & (F.col("radio") < 40), 1), (F.col("units_sold") > 10, 2)],
        default=3,
    )
    return budgets_df.withColumns(
        {
            "tv_norm": share_of_total(budgets_df, tv),
            "cond": category,
            "log_tv": F.log(tv),
            "tv_plus_10": tv + 10,
        }
    )


def advertising_filtered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract campaigns with high TV and low newspaper budgets, shortening column names and dropping sales."""
    budgets_df = parse_decimal_fields(
        read_table(spark, data_dir, "advertising_lines"), HEADER
    )
    return (
        budgets_df.filter((F.col("Newspaper") < 20) & (F.col("TV") > 100))
        .withColumnsRenamed({"TV": "a", "Radio": "b", "Newspaper": "paper"})
        .drop("file_name", "Sales")
    )
