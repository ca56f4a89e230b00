"""Tests for text, CSV, JSON and sorted Parquet I/O, and for creating DataFrames from local data."""

from __future__ import annotations

import csv
import itertools
import logging
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyforge.jobs import advertising, clusters, postal, quote_storage, recalls
from tallyforge.sources.batches import split_by_period
from tallyforge.sources.csv_files import (
    MULTILINE_DIALECT,
    infer_kinds,
    read_csv,
    write_csv,
)
from tallyforge.sources.json_text import with_json_fields
from tallyforge.sources.local import create_dataframe
from tallyforge.sources.tables import read_table
from tests.odd_rows import PAYLOADS, POINT_LINES
from tests.support import assert_same_rows, plan_of, collect_rows, run_sql, settings


def test_create_dataframe_preserves_column_types(spark):
    columns = {
        "name": ["a", None],
        "n": [1, 2**60],
        "x": [0.5, 1.0],
        "at": [datetime(2024, 3, 10, 2, 30)] * 2,
    }
    rows = list(zip(*columns.values(), strict=True))

    for data, column_names in (
        (rows, list(columns)),
        (columns, None),
        (pd.DataFrame(columns), None),
    ):
        df = create_dataframe(spark, data, column_names)
        assert df.dtypes == [
            ("name", "string"),
            ("n", "bigint"),
            ("x", "double"),
            ("at", "timestamp_ntz"),
        ]
        assert collect_rows(df) == rows


@pytest.mark.parametrize(
    ("schema", "complaint"), [(None, "needs column names"), (["a", "b"], "must have 2")]
)
def test_create_dataframe_rejects_missing_or_mismatched_column_names(
    spark, schema, complaint
):
    with pytest.raises(ValueError, match=complaint):
        create_dataframe(spark, [(1,)], schema)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic text: all strings of up to four of the characters that CSV dialects treat specially.
    texts = [
        None,
        *(
            "".join(chars)
            for n in range(5)
            for chars in itertools.product('",\\\r\n #\0é', repeat=n)
        ),
    ]
    rows = [(text, i, texts[-i]) for i, text in enumerate(texts)]
    schema = "first string, id int, last string"

    write_csv(create_dataframe(spark, rows, schema), str(tmp_path / "csv"))

    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), schema, MULTILINE_DIALECT), rows
    )
    stdlib_rows = []
    for path in (tmp_path / "csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [tuple(record.values()) for record in csv.DictReader(file)]
    assert_same_rows(
        stdlib_rows,
        [(first or "", str(row_id), last or "") for first, row_id, last in rows],
    )


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,x\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    # Synthetic files: one with swapped columns, one with a deliberately malformed number.
    (tmp_path / "bad.csv").write_text(content)

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_type_inference_evaluates_each_pattern_once_per_field(spark):
    inferred_df = infer_kinds(spark.range(3).selectExpr("string(id) AS a"))

    _, pre_shuffle_plan = plan_of(inferred_df).split(" Exchange ")

    assert (
        pre_shuffle_plan.count("RLIKE") == 2 and pre_shuffle_plan.count("try_cast") == 1
    )


def test_type_inference_handles_malformed_and_boundary_values(spark):
    bigint = ("integer", "bigint")
    decimal = ("long_integer", "decimal(38,0)")
    digit_string = ("long_integer", "string")
    double = ("double", "double")
    string = ("string", "string")
    # Synthetic fields, including deliberately malformed numbers.
    types_by_values = {
        (None, None): string,
        (None, ""): string,
        ("", "-0"): bigint,
        (str(-(2**63)), f"+{2**63 - 1}"): bigint,
        ("0" * 50, f"-{'0' * 50}{2**63}"): bigint,
        (None, str(2**63)): decimal,
        ("1", str(-(2**63) - 1)): decimal,
        (f"-00{'9' * 38}", str(10**19)): decimal,
        (str(10**38), str(10**19)): digit_string,
        (str(10**38), ".5"): double,
        ("1.", "1e400"): double,
        **{
            ("1", invalid): string
            for invalid in (
                "+",
                "+-1",
                "0-1",
                " 1",
                "1\n",
                "NaN",
                "\N{ARABIC-INDIC DIGIT ONE}",
            )
        },
    }
    schema = ", ".join(f"c{i} string" for i in range(len(types_by_values)))

    inferred_df = infer_kinds(
        create_dataframe(spark, list(zip(*types_by_values, strict=True)) * 2, schema)
    )

    expected = [
        (2 * sum(map(bool, values)), *types)
        for values, types in types_by_values.items()
    ]
    assert (
        collect_rows(inferred_df.select("n_values", "inferred_kind", "data_type"))
        == expected
    )


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,text\n" + "".join(f'{n},"a, b"\n' for n in range(5000))
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        rows = collect_rows(
            read_csv(spark, str(tmp_path), "n int, text string").select(
                "n", F.spark_partition_id()
            )
        )

    assert (
        sorted(n for n, _ in rows) == list(range(5000))
        and len({partition_id for _, partition_id in rows}) > 4
    )


def test_json_keys_and_paths_extract_same_values(spark, odd_dir):
    fields = {"by_path": "$.City", "by_key": "City", "inner": "$.nested.City"}

    result = with_json_fields(
        read_table(spark, odd_dir, "zip_records"), "payload", fields
    ).toPandas()

    assert list(result.columns) == ["record_id", "payload", *fields]
    assert result.by_path.equals(result.by_key)
    assert set(result.inner) == {None, "inner"}


def test_invalid_json_lines_are_quarantined_unchanged(spark, tmp_path):
    lines = [payload.replace("\n", " ") for payload in PAYLOADS if payload is not None]
    (tmp_path / "messages.jsonl").write_text("\n".join(lines))
    valid = {3: datetime(2024, 3, 10, 2, 30), 4: None, 2**63 - 1: None, 14: None}

    messages_df = postal.load_message_files(
        spark, str(tmp_path / "messages.jsonl"), str(tmp_path / "out")
    )

    assert_same_rows(messages_df, valid.items())
    invalid = [
        line
        for line in lines
        if line.strip() and not line.startswith(tuple(f'{{"id": {n},' for n in valid))
    ]
    assert_same_rows(
        spark.read.text(str(tmp_path / "out" / "quarantine")),
        [(line,) for line in invalid],
    )


def test_advertising_features_skip_headers_and_malformed_lines(spark, tmp_path):
    # Synthetic budgets, including deliberately malformed lines.
    (tmp_path / "a.csv").write_text(
        "TV,Radio,Newspaper,Sales\r\n101,39,1,1\r\n1;2;3;4\r\n\r\n-1,,,11\r\n"
    )
    (tmp_path / "b.csv").write_text(
        "TV,Radio,Newspaper,Sales\n,1,1,10\n$5,1,1,1\n1,2,3,4,5\n"
    )

    assert_same_rows(
        advertising.advertising_features(spark, str(tmp_path)),
        [
            (101.0, 39.0, 1.0, 1.0, 1.01, 1, 4.61512051684126, 111.0),
            (-1.0, None, None, 11.0, -0.01, 2, None, 9.0),
            (None, 1.0, 1.0, 10.0, None, 3, None, None),
        ],
    )


def test_every_point_line_is_loaded_or_quarantined(spark, odd_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tallyforge"):
        clusters.point_lines_load(spark, odd_dir, str(tmp_path))

    points, quarantine = (
        pq.read_table(tmp_path / name).to_pylist() for name in ("points", "quarantine")
    )
    lines = POINT_LINES * 2
    assert sorted(row["line_id"] for row in points + quarantine) == list(
        range(len(lines))
    )
    assert all(
        row["line_text"] == lines[row["line_id"]] and row["status"] != "ok"
        for row in quarantine
    )
    assert f"'ok': {len(points)}" in caplog.text


def test_export_is_globally_sorted_in_file_name_order(spark, sample_dir, tmp_path):
    quote_storage.prices_sorted_export(spark, sample_dir, str(tmp_path))

    parts = [
        pq.read_table(path)
        for path in sorted((tmp_path / "sorted_quotes").glob("*.parquet"))
    ]
    sql = "SELECT * FROM prices ORDER BY trade_date DESC, ticker, trade_period NULLS FIRST, quote_id"
    columns, expected = run_sql(sql, sample_dir)
    assert len(parts) > 1 and parts[0].column_names == columns
    assert [
        quote_id for part in parts for quote_id in part["quote_id"].to_pylist()
    ] == [row[0] for row in expected]


def test_cleaned_recalls_are_sorted_by_report_date_descending(
    spark, sample_dir, tmp_path
):
    result = recalls.recall_cleaning(spark, sample_dir, str(tmp_path)).toPandas()

    written_pdf = pd.concat(
        map(pd.read_parquet, sorted((tmp_path / "clean_recalls").glob("*.parquet")))
    )
    assert len(result) > 10 and result.report_date.is_monotonic_decreasing
    assert list(written_pdf.id) == list(result.id)


def test_split_by_period_assigns_each_row_to_one_batch(spark, odd_dir):
    installs_df = read_table(spark, odd_dir, "installs")

    batches = [
        collect_rows(batch)
        for batch in split_by_period(installs_df, "installed_at", "month")
    ]

    assert [{row[2] and row[2].month for row in batch} for batch in batches] == [
        {1},
        {2},
        {3},
        {11},
        {None},
    ]
    assert_same_rows(itertools.chain(*batches), installs_df)
