"""Test job query plans for column pruning, predicate pushdown and shuffle counts."""

from __future__ import annotations

import re

import pytest

from tallyforge.jobs import (
    clusters,
    credit,
    games,
    logins,
    mail,
    orders,
    quote_series,
    quote_statistics,
    recalls,
)
from tallyforge.sources.batches import split_by_period
from tallyforge.sources.tables import read_table
from tests.support import data_dir, plan_of, settings

# At this partition count, the hot ticker (10% of the sample quotes) is too large for a single task.
PLAN_TEST_CONF = {
    "spark.sql.shuffle.partitions": 200,
    "spark.sql.maxMetadataStringLength": 1000,
}


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (games.game_results, 0),
        (credit.credit_fill_and_recode, 0),
        (logins.login_measures_melt, 0),
        (mail.email_hashed_features, 0),
        (clusters.nearest_centre_assignment, 0),
        (orders.balances_union, 0),
        (quote_series.latest_quotes_preview, 0),
        (quote_statistics.ticker_summary, 1),
        (mail.email_word_counts, 1),
        (quote_series.price_window_features, 1),
        (quote_series.daily_close_calendar, 2),
        (logins.user_activity_features, 3),
    ],
)
def test_number_of_shuffles(spark, sample_dir, job, n_shuffles):
    assert plan_of(job(spark, sample_dir)).count(" Exchange ") == n_shuffles


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (quote_series.price_global_rank, {"quote_id", "price"}),
        (
            quote_series.time_after_event,
            {"quote_id", "trade_date", "trade_period", "event_flag"},
        ),
        (quote_statistics.volume_pivot_by_year, {"ticker", "trade_year", "trade_vol"}),
        (recalls.recall_city_filters, {"entry_id", "city"}),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, job, columns):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        schemas = re.findall(
            r"\.parquet\].*ReadSchema: struct<(.*)>", plan_of(job(spark, sample_dir))
        )

    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (orders.orders_right_join_customers, "EqualTo(o_orderpriority,1-URGENT)"),
        (recalls.recall_snapshot_diff, "IsNotNull(recall_number)"),
        (quote_statistics.volume_outlier_rows, "GreaterThan(trade_vol,"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, job, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert pushed in plan_of(job(spark, sample_dir))


@pytest.mark.parametrize(
    ("job", "n_scans", "n_whole_scans", "n_shuffles"),
    [
        (quote_series.price_window_features, 7, 0, 12),
        (quote_series.ticker_year_volume_features, 2, 1, 3),
        (quote_series.price_global_rank, 1, 1, 1),
    ],
)
def test_scan_and_shuffle_counts_for_skewed_quotes(
    spark, job, n_scans, n_whole_scans, n_shuffles
):
    with settings(spark, PLAN_TEST_CONF):
        plan = plan_of(job(spark, data_dir("sf0.1")))

    scan_filters = re.findall(r"prices\.parquet.*PushedFilters: (.*), ReadSchema", plan)
    assert (
        len(scan_filters) == n_scans
        and sum("(ticker," not in filters for filters in scan_filters) == n_whole_scans
    )
    assert plan.count(" Exchange ") == n_shuffles


def test_non_skewed_tickers_are_shuffled_once_despite_hot_ticker(spark):
    with settings(spark, PLAN_TEST_CONF):
        plan = plan_of(quote_series.price_window_features(spark, data_dir("sf0.1")))

    non_skewed_plan, _ = plan.split("ReadSchema", 1)
    assert non_skewed_plan.count(" Exchange ") == 1 and "Not(" in non_skewed_plan


@pytest.mark.parametrize(
    ("table", "time", "period"),
    [("installs", "installed_at", "month"), ("prices", "received_at", "year")],
)
def test_batch_time_range_is_pushed_down(spark, sample_dir, table, time, period):
    with settings(spark, PLAN_TEST_CONF):
        plan = plan_of(
            split_by_period(read_table(spark, sample_dir, table), time, period)[0]
        )

    assert f"GreaterThanOrEqual({time}," in plan and f"LessThan({time}," in plan
