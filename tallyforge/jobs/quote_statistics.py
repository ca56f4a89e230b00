"""Summary statistics for stock quotes: per ticker, per exchange and per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numbers import finite
from tallyforge.operators.distributions import DECILES, QUARTILES, describe
from tallyforge.operators.outliers import exact_fences
from tallyforge.operators.percentiles import approximate_percentiles, group_percentiles
from tallyforge.operators.profile import approximate_distinct_counts, distinct_counts
from tallyforge.operators.reshape import pivot_sum
from tallyforge.sources.tables import read_table

REPORT_YEARS = (2021, 2022, 2023, 2024)


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker: quote count, price range, volume and first and last trade date."""
    quotes = read_table(spark, data_dir, "prices").withColumn("price", finite("price"))
    return quotes.groupBy("ticker").agg(
        F.count("*").alias("n_quotes"),
        F.count("price").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.sum("trade_vol").alias("total_vol"),
        F.avg("trade_vol").alias("avg_vol"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def ticker_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles per ticker, which are more robust to bad quotes than the min and max."""
    percentiles = group_percentiles(
        read_table(spark, data_dir, "prices"), ["ticker"], "price", QUARTILES
    )
    quartile_cols = (
        F.col("percentiles")[index].alias(name)
        for index, name in enumerate(["q1", "median", "q3"])
    )
    return percentiles.select(
        "ticker", F.col("n_values").alias("n_prices"), *quartile_cols
    )


def volume_pivot_by_year(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = REPORT_YEARS
) -> DataFrame:
    """Pivot each ticker's total traded volume by year; if ``years`` is None or empty, use all years in the data."""
    quotes = read_table(spark, data_dir, "prices")
    return pivot_sum(
        quotes,
        ["ticker"],
        "trade_year",
        "trade_vol",
        categories=years or None,
        prefix="vol_",
    )


def price_describe_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact deciles of price and volume."""
    return describe(
        read_table(spark, data_dir, "prices"), ["price", "trade_vol"], DECILES
    )


def price_deciles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each exchange's price deciles in one pass, to within ``rank_error`` of their true rank."""
    quotes = read_table(spark, data_dir, "prices")
    deciles = approximate_percentiles(
        quotes, ["exchange_code"], "price", DECILES, rank_error=rank_error
    )
    return deciles.select(
        "exchange_code",
        "percentile",
        "n_values",
        F.col("estimate").alias("approx_price"),
    )


def price_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each quote column to distinguish keys from categorical columns."""
    return distinct_counts(read_table(spark, data_dir, "prices"))


def price_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each quote column without shuffling the values."""
    return approximate_distinct_counts(read_table(spark, data_dir, "prices"))


def volume_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes whose volume is outside the exact IQR fences computed over the whole table."""
    quotes = read_table(spark, data_dir, "prices")
    fences = exact_fences(quotes, ["trade_vol"])["trade_vol"]
    return quotes.filter(
        ~F.col("trade_vol").between(fences.lower, fences.upper)
    ).select(
        "quote_id",
        "trade_vol",
        fences.lower.alias("lower_bound"),
        fences.upper.alias("upper_bound"),
    )
