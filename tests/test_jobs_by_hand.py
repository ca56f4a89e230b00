"""Test jobs on small synthetic tables against results computed by hand, independently of the jobs' SQL."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from tallyforge.jobs import (
    apps,
    cases,
    credit,
    games,
    installs,
    logins,
    quote_series,
    quote_statistics,
    recalls,
    ships,
)
from tests.support import add_parquet_file, assert_same_rows


def day(day_of_month):
    return date(2024, 1, day_of_month)


def noon(day_of_month, month=1):
    return datetime(2024, month, day_of_month, 12)


def new_year(year):
    return datetime(year, 1, 1)


TABLES = {
    "prices": [
        (
            "quote_id",
            "ticker",
            "exchange_code",
            "trade_year",
            "trade_date",
            "price",
            "trade_vol",
            "event_flag",
        ),
        (9, "A", "X", 2023, date(2023, 12, 31), 8.0, 10, 0),
        (1, "A", "X", 2024, day(1), 5.0, None, 1),
        (2, "A", "X", 2024, day(1), 7.0, 20, 2),
        (3, "A", None, 2024, day(3), 7.0, 30, 1),
        (4, "A", None, 2024, day(3), math.nan, 1000, None),
        (5, "a", "X", 2024, day(2), 2.0, 20, 0),
    ],
    "ship_tracks": [
        ("report_id", "ship_name", "timestamplast", "longitude"),
        *[
            (1, "S", noon(1), None),
            (2, "S", noon(2), 4.0),
            (2, "S", noon(2), 4.0),
            (3, "S", noon(2), math.inf),
        ],
        *[(4, "S", noon(9), 6.0), (5, None, noon(3), None)],
    ],
    "logins": [
        (
            "user_id",
            "activity_date",
            "first_login",
            "event_flag",
            "session_count",
            "spend",
        ),
        *[
            (1, day(1), day(3), 1, 9, 9.0),
            (1, day(2), day(2), 1, 2, math.nan),
            (1, day(2), day(2), 1, 2, math.nan),
        ],
        *[(1, day(4), None, None, 3, 1.5), (2, day(3), None, 1, 1, 0.0)],
    ],
    "installs": [
        ("user_id", "app_id", "installed_at"),
        *[
            (1, "a", noon(2)),
            (1, "a", noon(2)),
            (1, "b", noon(2)),
            (1, "b", noon(2, month=4)),
        ],
        *[
            (3, "a", noon(5)),
            (3, "b", noon(1, month=4)),
            (4, "b", noon(5)),
            (4, "c", noon(1, month=4)),
        ],
        (5, None, None),
    ],
    "recalls": [
        (
            "entry_id",
            "recall_number",
            "report_date",
            "city",
            "postal_code",
            "country",
            "address_1",
            "received_at",
        ),
        (1, "moved", new_year(2014), "Nice", "007-1", "", "", new_year(2014)),
        (2, "moved", new_year(2016), "Nice", " 7", "", "", new_year(2016)),
        (3, "kept", datetime(2015, 1, 11), "San Orvado", "8", "", "", new_year(2014)),
        (4, "kept", datetime(2015, 1, 11), "San Orvado", None, "", "", new_year(2015)),
        (5, None, new_year(2014), None, "7", "", "", new_year(2014)),
    ],
    "zip_records": [
        ("record_id", "payload"),
        *[
            (1, '{"Zipcode": 7, "State": "OLD"}'),
            (2, '{"Zipcode": "07", "State": "QZ"}'),
            (3, '{"zipcode": 8}'),
        ],
    ],
    "games": [
        (
            "game_id",
            "home_team_name",
            "away_team_name",
            "home_final_runs",
            "away_final_runs",
        ),
        *[
            (1, "Nats", "X", 10, 3),
            (2, "Nats", "X", 3, 3),
            (3, None, "Emberlarks", None, 1),
            (4, "nats", "X", 1, 0),
        ],
    ],
    "credit_accounts": [
        ("account_id", "sex", "age_years", "age_class", "credit_amount"),
        *[
            (1, "male", 20, "young", 10.0),
            (2, "Male", 24, "young", 30.0),
            (3, "female", 25, None, 50.0),
        ],
        *[(4, None, 28, "old", math.nan), (5, "female ", 95, "old", None)],
    ],
    "labelled_cases": [
        ("case_id", "screen_score", "target_class"),
        *[
            (1, 0.15, 0),
            (2, 0.1, 0),
            (3, 0.6, 1),
            (4, 0.7, 1),
            (5, 0.8, 0),
            (6, -1.0, 1),
            (7, 0.9, None),
        ],
    ],
}

# Maps each job to (columns to check, row filter, expected rows).
CASES = {
    quote_series.price_window_features: (
        "*",
        "true",
        [
            (9, 5, 3, None, 5.0, 0.0, 10, 10, 1060, 265.0, 8.0),
            (1, 4, 1, 8.0, 7.0, 1 / 3, 10, 10, 1060, 265.0, 6.5),
            (2, 3, 2, 5.0, 7.0, 2 / 3, 30, 30, 1060, 265.0, 20 / 3),
            (3, 2, 1, 7.0, None, 2 / 3, 60, 60, 1060, 265.0, 6.75),
            (4, 1, 2, 7.0, None, 0.0, 1050, 1060, 1060, 265.0, 6.75),
            (5, 1, 1, None, None, 0.0, 20, 20, 20, 20.0, 2.0),
        ],
    ),
    quote_series.ticker_year_volume_features: (
        "*",
        "quote_id IN (9, 3)",
        [(9, 10, 10.0, 10), (3, 1050, 350.0, 50)],
    ),
    quote_series.price_global_rank: (
        "quote_id price_rank price_dense_rank",
        "true",
        [(9, 1, 1), (2, 2, 2), (3, 2, 2), (1, 4, 3), (5, 5, 4), (4, 6, 5)],
    ),
    quote_series.price_average_rank_fraction: (
        "*",
        "true",
        [(9, 1.0), (1, 1 / 3), (2, 2.5 / 3), (3, 2.5 / 3), (4, None), (5, 1.0)],
    ),
    quote_series.time_after_event: (
        "quote_id tae",
        "true",
        [
            (9, "NA days"),
            (1, "NA days"),
            (2, "0 days"),
            (5, "1 days"),
            (3, "2 days"),
            (4, "0 days"),
        ],
    ),
    quote_series.daily_close_calendar: (
        "*",
        "calendar_date > DATE '2024-01-01'",
        [
            *[("A", day(2), 0, 0, 7.0, 22 / 3), ("A", day(3), 2, 1030, 7.0, 7.25)],
            *[("a", day(2), 1, 20, 2.0, 2.0), ("a", day(3), 0, 0, 2.0, 2.0)],
        ],
    ),
    quote_statistics.ticker_summary: (
        "*",
        "ticker = 'A'",
        [("A", 5, 4, 5.0, 6.75, 8.0, 1060, 265.0, date(2023, 12, 31), day(3))],
    ),
    quote_statistics.volume_pivot_by_year: (
        "*",
        "true",
        [("A", None, None, 10, 1050), ("a", None, None, None, 20)],
    ),
    quote_statistics.volume_outlier_rows: ("*", "true", [(4, 1000, 5.0, 45.0)]),
    ships.ship_track_fill: (
        "report_id longitude_ffill longitude_bfill",
        "true",
        [(1, None, 4.0), (2, 4.0, 4.0), (3, 4.0, 6.0), (4, 6.0, 6.0), (5, None, None)],
    ),
    logins.login_date_padding: (
        "activity_date first_login event_flag spend is_padded",
        "true",
        [(day(2), day(2), 1, 0.0, False)] * 2
        + [(day(3), day(2), 0, 0.0, True), (day(4), day(2), 0, 1.5, False)],
    ),
    logins.user_activity_features: (
        "*",
        "true",
        [(1, day(2), 2, 2, 2, None), (1, day(3), 0, 2, 2, 1), (1, day(4), 3, 5, 5, 2)],
    ),
    logins.user_days_since_event: (
        "*",
        "true",
        [
            (1, day(1), True, None),
            (1, day(2), True, 1),
            (1, day(4), False, 2),
            (2, day(3), True, None),
        ],
    ),
    installs.install_days_bag_difference: (
        "*",
        "user_id IN (1, 5)",
        [(1, day(2)), (1, date(2024, 4, 2)), (5, None)],
    ),
    installs.installs_left_join_logins: (
        "app_id session_count",
        "user_id IN (1, 2, 5)",
        [("a", 2)] * 4 + [("b", 2)] * 2 + [("b", None), (None, None)],
    ),
    installs.user_totals_full_join: (
        "*",
        "user_id IN (1, 2, 5)",
        [(1, 4, 2, 3, day(4)), (2, None, None, 1, day(3)), (5, 1, 0, None, None)],
    ),
    apps.app_measure_backtest: (
        "n_users n_recommended n_hits hit_rate",
        "true",
        [(2, 2, 1, 0.5)] * 4,
    ),
    recalls.recall_cleaning: (
        "id report_date",
        "true",
        [("kept", datetime(2015, 1, 11))],
    ),
    recalls.recall_snapshot_diff: (
        "side recall_number report_date",
        "true",
        [("old", "moved", new_year(2014)), ("new", "moved", new_year(2016))],
    ),
    recalls.recall_city_filters: (
        "entry_id filter_name",
        "entry_id IN (1, 3, 5)",
        [
            *((1, name) for name in ("ends_with", "pattern", "is_not_null")),
            *(
                (3, name)
                for name in (
                    "contains",
                    "starts_with",
                    "wildcard",
                    "in_list",
                    "is_not_null",
                )
            ),
            (5, "is_null"),
        ],
    ),
    recalls.recall_zip_enrichment: (
        "entry_id zip_number state",
        "true",
        [(1, 7, "QZ"), (2, None, None), (3, 8, None), (4, None, None), (5, 7, "QZ")],
    ),
    games.game_results: (
        "game_id game_winner game_title score_text",
        "true",
        [(1, "Nats", "Nats vs. X", "10:3"), (3, "Emberlarks", None, None)],
    ),
    credit.age_histogram: (
        "*",
        "n_accounts > 0",
        [(20, 25, 2, 40.0), (25, 30, 2, 40.0), (90, 95, 1, 20.0)],
    ),
    credit.age_class_frequency_table: (
        "age_class credit_num credit_avg percent_text",
        "true",
        [
            ("young", 2, 20.0, "   67%"),
            (None, 1, 50.0, "   33%"),
            ("old", 0, None, "    0%"),
        ],
    ),
    credit.credit_box_stats: (
        "*",
        "true",
        [
            ("age_years", 5, 24.0, 25.0, 28.0, 20.0, 28.0, 1),
            ("credit_amount", 3, 20.0, 30.0, 40.0, 10.0, 50.0, 0),
        ],
    ),
    credit.credit_fill_and_recode: (
        "credit_amount sex_text sex_code",
        "true",
        [
            (10.0, "1", 1),
            (30.0, "Male", None),
            (50.0, "0", 0),
            (-99.0, None, None),
            (-99.0, "female ", None),
        ],
    ),
    cases.threshold_sweep: ("*", "is_best", [(3, 0.15, 2, 1, 0, 2, 0.8, True)]),
    cases.classification_report: (
        "*",
        "true",
        [
            *[
                ("0", 1.0, 2 / 3, 0.8, 3),
                ("1", 2 / 3, 1.0, 0.8, 2),
                ("accuracy", None, None, 0.8, 5),
            ],
            *[
                ("macro avg", 5 / 6, 5 / 6, 0.8, 5),
                ("weighted avg", 13 / 15, 0.8, 0.8, 5),
            ],
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("by-hand")
    for table, (columns, *rows) in TABLES.items():
        add_parquet_file(
            path, table, [dict(zip(columns, row, strict=True)) for row in rows]
        )
    return str(path)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, folder, job):
    columns, condition, expected = CASES[job]

    assert_same_rows(
        job(spark, folder).filter(condition).select(columns.split()), expected
    )
