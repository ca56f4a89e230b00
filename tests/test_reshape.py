"""Test the melt, pivot, crosstab and calendar operators."""

from __future__ import annotations

from datetime import date

import pytest

from tallyforge.jobs.quote_statistics import volume_pivot_by_year
from tallyforge.operators.calendar import date_range, fill_calendar, pad_dates
from tallyforge.operators.reshape import Crosstab, melt, pivot_sum
from tallyforge.sources.local import create_dataframe
from tests.support import assert_same_rows, plan_of, settings


def test_melt_and_pivot_round_trip(spark):
    wide_df = create_dataframe(
        spark, {"the.id": [1, 2], "Age (years)": [30, None], "a`b": [0.5, 1.5]}
    )
    value_cols = wide_df.columns[1:]

    long_df = melt(wide_df, value_cols)
    pivoted_df = pivot_sum(long_df, ["the.id"], "key", "value")

    assert long_df.count() == 4 and "Exchange" not in plan_of(long_df)
    assert pivoted_df.columns == wide_df.columns
    assert_same_rows(pivoted_df, [(1, 30.0, 0.5), (2, None, 1.5)])


def test_pivot_infers_years_from_data(spark, odd_dir):
    pivoted_df = volume_pivot_by_year(spark, odd_dir, years=None)

    assert pivoted_df.columns == [
        "ticker",
        "vol_1999",
        "vol_2020",
        "vol_2021",
        "vol_2024",
    ]


def test_pivot_raises_when_inferred_values_exceed_limit(spark):
    with settings(spark, {"spark.sql.pivotMaxValues": 5}), pytest.raises(
        ValueError, match="more than 5"
    ):
        pivot_sum(
            spark.range(6).selectExpr("1 AS key", "id", "1 AS n"), ["key"], "id", "n"
        )


def test_wide_crosstab_disambiguates_colliding_column_names(spark):
    values = [None, "", "Kind", "a", "A", "null", "a"]
    df = create_dataframe(
        spark,
        [("x", value) for value in values] + [(None, "a")],
        "kind string, job string",
    )

    ((_, sheet_df, index_df),) = Crosstab(df, "kind", "job").wide()

    assert sheet_df.columns == [
        "kind",
        "(null)",
        "(empty)",
        "A",
        "Kind (2)",
        "a (2)",
        "null",
    ]
    assert_same_rows(sheet_df, [("x", 1, 1, 1, 1, 2, 1), (None, 0, 0, 0, 0, 1, 0)])
    assert_same_rows(
        index_df,
        zip(
            [None, "", "A", "Kind", "a", "null"],
            [1] * 6,
            sheet_df.columns[1:],
            strict=True,
        ),
    )


def test_wide_crosstab_splits_into_sheets_at_pivot_limit(spark):
    crosstab = Crosstab(spark.range(5).selectExpr("id % 2 AS down", "id"), "down", "id")

    with settings(spark, {"spark.sql.pivotMaxValues": 2}):
        sheets = [sheet.table for sheet in crosstab.wide()]

    assert [sheet.columns[1:] for sheet in sheets] == [["0", "1"], ["2", "3"], ["4"]]
    assert_same_rows(sheets[2], [(0, 1), (1, 0)])


def test_long_crosstab_supports_cardinality_above_pivot_limit(spark):
    long_df = Crosstab(
        spark.range(12_001).selectExpr("id % 3 AS down", "id"), "down", "id"
    ).long()

    assert_same_rows(
        long_df,
        [
            (row_key, n, int(n % 3 == row_key))
            for row_key in range(3)
            for n in range(12_001)
        ],
    )


def test_fill_calendar_and_pad_dates_match_on_daily_rows(spark):
    def feb_date(day):
        return day and date(2024, 2, day)

    starts_and_days = {
        "early": (1, [11, 14]),
        "late": (12, [10, 13]),
        "never": (None, [11]),
        "future": (20, [10]),
    }
    daily_df = create_dataframe(
        spark,
        [
            (key, feb_date(n), feb_date(start), n)
            for key, (start, days) in starts_and_days.items()
            for n in days
        ],
        "key string, day date, start date, value int",
    )
    values = {
        "early": {10: None, 11: 11, 12: None, 13: None, 14: 14},
        "late": {12: None, 13: 13, 14: None},
    }
    expected = [
        (key, feb_date(n), value, value is None)
        for key, days in values.items()
        for n, value in days.items()
    ]

    filled_df = fill_calendar(
        daily_df, ["key"], "day", date_range(daily_df, "day"), start="start"
    )

    assert_same_rows(filled_df.drop("start"), expected)
    assert_same_rows(
        pad_dates(daily_df, ["key"], "day", "start").drop("start"), expected
    )
