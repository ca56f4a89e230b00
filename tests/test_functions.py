"""Edge case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import pearson_corr
from tallyforge.functions.arrays import array_mean, array_sum
from tallyforge.functions.labels import recode, replace_values
from tallyforge.functions.numbers import finite, percent_text
from tallyforge.functions.text import (
    parse_date_time,
    parse_digits,
    remove_characters,
    translate_characters,
    words,
)
from tallyforge.functions.user_defined import apply_udf
from tallyforge.jobs.ships import user_function_column
from tallyforge.sources.local import create_dataframe
from tests.support import assert_matches_sql, collect_rows

CASES = {
    "finite": (
        finite,
        "double",
        [(1.0, 1.0), (math.nan, None), (-math.inf, None), (None, None)],
    ),
    "percent_text": (
        percent_text,
        "double",
        [(12.5, "   13%"), (0.49, "    0%"), (100.0, "  100%"), (None, None)],
    ),
    "array_mean": (
        array_mean,
        "array<double>",
        [([1.0, None, math.nan, 2.0], 1.5), ([], None), (None, None)],
    ),
    "array_sum": (
        array_sum,
        "array<bigint>",
        [([2**60, None, 1], 2**60 + 1), ([None], None)],
    ),
    "words": (
        words,
        "string",
        [("", [""]), ("a  b\tc ", ["a", "", "b\tc", ""]), (None, None)],
    ),
    "parse_digits": (
        parse_digits,
        "string",
        [("007", 7), ("7\n", None), (" 7", None), ("٧", None), ("", None)],
    ),
    "parse_date_time": (
        parse_date_time,
        "string",
        [
            ("2024-02-29T23:59:00", datetime(2024, 2, 29, 23, 59)),
            ("2023-02-29T00:00:00", None),
            ("2024-01-01", None),
        ],
    ),
    "swap_in_one_pass": (
        lambda x: translate_characters(x, {"a": "b", "b": "a"}),
        "string",
        [("abc", "bac")],
    ),
    "strip_special": (
        lambda x: remove_characters(x, "]^\\-\U0001f600"),
        "string",
        [("a]^\\-\U0001f600z", "az")],
    ),
    "recode": (
        lambda x: recode(x, {"a": 1, None: 0}, 9),
        "string",
        [("a", 1), ("A", 9), (None, 0)],
    ),
    "replace_values": (
        lambda x: replace_values(x, {"a": "b"}),
        "string",
        [("a", "b"), ("aa", "aa"), (None, None)],
    ),
    "own_numpy_function": (
        lambda x: apply_udf(
            lambda values: np.float64(values[0]) if values else None, x, "double"
        ),
        "array<double>",
        [([2.0], 2.0), ([math.nan], None), (None, None)],
    ),
    "own_function_keeps_big_integers": (
        lambda x: apply_udf(lambda n: n and [n, n + 1], x, "array<bigint>"),
        "bigint",
        [(2**62, [2**62, 2**62 + 1]), (None, None)],
    ),
    "own_function_of_dates": (
        lambda x: apply_udf(lambda day: day.isoformat(), x, "string"),
        "date",
        [(date(2024, 2, 29), "2024-02-29")],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    expression, data_type, examples = CASES[name]
    df = create_dataframe(
        spark, [(value,) for value, _ in examples], f"`a.b` {data_type}"
    )

    assert collect_rows(df.select(expression("a.b"))) == [
        (expected,) for _, expected in examples
    ]


def test_translate_characters_rejects_multi_character_keys():
    with pytest.raises(ValueError, match="one character"):
        translate_characters("text", {"ab": "c"})


def test_correlation_with_constant_is_null(spark):
    df = spark.range(1000, numPartitions=7).withColumn("constant", F.lit(0.1))

    assert collect_rows(
        df.agg(pearson_corr("id", "constant"), pearson_corr("id", -F.col("id")))
    ) == [(None, pytest.approx(-1))]


def test_user_function_column_accepts_custom_function_and_result_type(spark, odd_dir):
    result = user_function_column(
        spark,
        odd_dir,
        function=lambda longitudes: longitudes is None,
        result_type="boolean",
        name="is_bare",
    )

    sql = "SELECT DISTINCT report_id, recent_longitudes IS NULL AS is_bare FROM ship_tracks"
    assert_matches_sql(result, sql, odd_dir)
