"""Time series jobs for stock quotes: window features, ranks, daily closes and price jump outliers.

The data may be heavily skewed by ticker, so no job here processes all of a ticker's quotes in a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numbers import count_or_zero, finite
from tallyforge.operators import ranks, series
from tallyforge.operators.calendar import date_range, fill_calendar
from tallyforge.operators.joins import join_summary
from tallyforge.operators.outliers import with_group_fences
from tallyforge.operators.ranks import top_n_rows, with_ranks, with_global_ranks
from tallyforge.operators.series import with_series_features
from tallyforge.plans.ordering import desc
from tallyforge.plans.windows import WindowStep, with_windows
from tallyforge.plans.workspace import materialize
from tallyforge.sources.tables import read_table

TIME_ORDER_COLUMNS = ["trade_date", "trade_period", "quote_id"]

# Tolerance for floating-point rounding error when comparing a ratio to an outlier fence.
_RATIO_TOLERANCE = 1e-9


def price_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-ticker window features for each quote, for use in trading models.

    The features are the row number by recency, overall and per exchange; the previous and next
    price; the price's percent rank within the year; four-quote rolling, cumulative, total and
    average volume; and the 20-quote moving average price.
    """
    time_window = WindowStep(
        ["ticker"],
        TIME_ORDER_COLUMNS,
        {
            "days_lookback": series.reverse_row_number(),
            "last_day_px": series.lag("price"),
            "next_day_px": series.lead("price"),
            "volume_3day": series.rolling_sum("trade_vol", 4),
            "cum_total_vol": series.running_sum("trade_vol"),
            "total_vol": series.series_sum("trade_vol"),
            "avg_trade_vol": series.series_mean("trade_vol"),
            "ma20": series.rolling_mean("price", 20),
        },
    )
    date_desc_order = [desc("trade_date"), "trade_period", "quote_id"]
    exchange_window = WindowStep(
        ["ticker", "exchange_code"],
        date_desc_order,
        {"exchange_lookback": series.position()},
    )
    price_window = WindowStep(
        ["ticker", "trade_year"],
        ["price"],
        {"perc_price": ranks.percent_rank()},
        spread_ties=True,
    )
    return with_windows(
        _read_quotes(spark, data_dir), time_window, exchange_window, price_window
    ).select(
        "quote_id",
        "days_lookback",
        "exchange_lookback",
        "last_day_px",
        "next_day_px",
        "perc_price",
        "volume_3day",
        "cum_total_vol",
        "total_vol",
        "avg_trade_vol",
        "ma20",
    )


def ticker_year_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quote, return its ticker's yearly total and average volume and a three-quote rolling sum."""
    quotes = _read_quotes(spark, data_dir)
    group_keys = ["ticker", "trade_year"]
    agg_exprs = [
        F.sum("trade_vol").alias("year_total_vol"),
        F.avg("trade_vol").alias("year_avg_vol"),
    ]
    yearly_stats = materialize(
        quotes.groupBy(*group_keys).agg(*agg_exprs), "yearly-volumes"
    )
    rolling_volumes = with_series_features(
        quotes,
        ["ticker"],
        TIME_ORDER_COLUMNS,
        {"rolling_vol_3": series.rolling_sum("trade_vol", 3)},
    )
    features = join_summary(
        rolling_volumes.select("quote_id", *group_keys, "rolling_vol_3"),
        yearly_stats,
        group_keys,
        yearly_stats.count(),
    )
    return features.select(
        "quote_id", "year_total_vol", "year_avg_vol", "rolling_vol_3"
    )


def price_global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's global rank and dense rank by descending price, with nulls last."""
    prices = _read_quotes(spark, data_dir).select("quote_id", "price")
    return with_global_ranks(
        prices, desc("price"), gapped="price_rank", dense="price_dense_rank"
    )


def price_average_rank_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price's percentile rank in (0, 1] per ticker and year, using the average rank for ties."""
    prices = _read_quotes(spark, data_dir).select(
        "quote_id", "ticker", "trade_year", "price"
    )
    ranked = with_ranks(
        prices,
        ["ticker", "trade_year"],
        "price",
        {"rank_fraction": ranks.average_rank_fraction()},
    )
    return ranked.select("quote_id", "rank_fraction")


def time_after_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days since the previous market alert on any ticker, as a number and as text such as '3 days'."""
    days_since_alert = series.days_since(F.col("event_flag") == 1, "trade_date")
    with_recency = with_series_features(
        _read_quotes(spark, data_dir),
        [],
        TIME_ORDER_COLUMNS,
        {"days_since_event": days_since_alert},
    )
    days_text = F.concat(
        F.coalesce(F.col("days_since_event").cast("string"), F.lit("NA")),
        F.lit(" days"),
    )
    return with_recency.select(
        "quote_id",
        "trade_date",
        "event_flag",
        "days_since_event",
        days_text.alias("tae"),
    )


def latest_quotes_preview(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Return the ``n`` most recently received quotes as a quick check of feed freshness."""
    latest_quotes = top_n_rows(
        _read_quotes(spark, data_dir),
        [desc("received_at"), desc("quote_id")],
        n,
        place="row_position",
    )
    return latest_quotes.select("row_position", "quote_id", "ticker", "received_at")


def latest_quotes_per_ticker(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the ``n`` latest quotes per ticker by trade time, numbered from newest to oldest."""
    time_desc_order = [desc(name) for name in TIME_ORDER_COLUMNS]
    latest_quotes = top_n_rows(
        _read_quotes(spark, data_dir),
        time_desc_order,
        n,
        keys=["ticker"],
        place="days_lookback",
    )
    return latest_quotes.select(
        "ticker", "days_lookback", "quote_id", "trade_date", "price"
    )


def daily_close_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw quotes to a gap-filled daily series per ticker, for charting and comparing tickers.

    Each day has its quote count, volume, forward-filled close price and that price's 20-day moving average.
    """
    quotes = _read_quotes(spark, data_dir)
    close_sort_key = F.when(
        F.col("price").isNotNull(), F.struct("trade_period", "quote_id")
    )
    daily_stats = quotes.groupBy(
        "ticker", F.col("trade_date").alias("calendar_date")
    ).agg(
        F.count("*").alias("n_quotes"),
        F.sum("trade_vol").alias("day_vol"),
        F.max_by("price", close_sort_key).alias("day_close"),
    )
    calendar_days = fill_calendar(
        daily_stats, ["ticker"], "calendar_date", date_range(quotes, "trade_date")
    )
    with_ticker_features = partial(
        with_series_features, keys=["ticker"], order=["calendar_date"], slices=1
    )
    calendar_days = with_ticker_features(
        calendar_days, features={"close_price": series.fill_forward("day_close")}
    )
    calendar_days = with_ticker_features(
        calendar_days, features={"ma20": series.rolling_mean("close_price", 20)}
    )
    count_cols = (count_or_zero(name).alias(name) for name in ("n_quotes", "day_vol"))
    return calendar_days.select(
        "ticker", "calendar_date", *count_cols, "close_price", "ma20"
    )


def ticker_price_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely price errors: quotes whose ratio to the previous price is outside the ticker's IQR fences."""
    valid_quotes = _read_quotes(spark, data_dir).filter(F.col("price") > 0)
    lagged = with_series_features(
        valid_quotes,
        ["ticker"],
        TIME_ORDER_COLUMNS,
        {"previous_price": series.lag("price")},
    )
    ratios = lagged.select(
        "quote_id",
        "ticker",
        (F.col("price") / F.col("previous_price")).alias("price_ratio"),
    )
    with_bounds = with_group_fences(
        materialize(ratios.dropna(), "price-ratios"), ["ticker"], "price_ratio"
    )
    ratio = F.col("price_ratio")
    return with_bounds.filter(
        F.greatest(F.col("lower_bound") - ratio, ratio - F.col("upper_bound"))
        > _RATIO_TOLERANCE
    )


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quotes, replacing NaN and infinite prices with null."""
    return read_table(spark, data_dir, "prices").withColumn("price", finite("price"))
