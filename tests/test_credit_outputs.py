"""Tests for the output tables that the credit jobs write in addition to their returned DataFrame."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tallyforge.jobs import credit, get_reference_sql
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)


def test_exploration_writes_all_output_tables(spark, sample_dir, tmp_path):
    def read_output(table_name):
        return spark.read.parquet(str(tmp_path / table_name))

    summary_df = credit.credit_exploration(spark, sample_dir, str(tmp_path))

    reference_queries = {
        "age_histogram": get_reference_sql("age_histogram"),
        "age_box": f"SELECT * FROM ({get_reference_sql('credit_box_stats')}) WHERE column_name = 'age_years'",
        "age_violin": get_reference_sql("age_violin_density"),
        "age_class_frequencies": get_reference_sql("age_class_frequency_table"),
        "age_occupation": get_reference_sql("age_occupation_crosstab"),
    }
    for table_name, sql in reference_queries.items():
        assert_matches_sql(read_output(table_name), sql, sample_dir)

    exact, rounded = (
        df.toPandas().set_index("summary").sort_index()
        for df in (summary_df, read_output("summary"))
    )
    assert (
        rounded.equals(rounded.round(2))
        and (rounded - exact).abs().max().max() <= 0.005 + 1e-9
    )

    sql = """
        SELECT count(*), corr(account_balance, no_of_dependents) FILTER (isfinite(account_balance))
        FROM credit_accounts
    """
    ((n_accounts, correlation),) = run_sql(sql, sample_dir)[1]
    assert sorted(
        row[-1] for row in collect_rows(read_output("correlations"))
    ) == pytest.approx([correlation] * 2 + [1, 1])
    assert (
        sum(sum(row[1:]) for row in collect_rows(read_output("age_occupation_wide")))
        == n_accounts
    )


@pytest.mark.parametrize(
    ("n_occupations", "widths"), [(1001, [1001]), (10_001, [10_000, 1])]
)
def test_wide_crosstab_includes_all_occupations(spark, tmp_path, n_occupations, widths):
    accounts = [
        {"age_class": str(n % 3), "occupation": f"job {n % n_occupations}"}
        for n in range(n_occupations + 50)
    ]
    add_parquet_file(tmp_path, "credit_accounts", accounts)

    credit.age_occupation_crosstab(spark, str(tmp_path), str(tmp_path))

    chunks = [
        pd.read_parquet(path).set_index("age_class")
        for path in sorted(tmp_path.glob("age_occupation_wide*"))
    ]
    index_pdf = pd.read_parquet(tmp_path / "age_occupation_index")
    assert [chunk.shape for chunk in chunks] == [(3, width) for width in widths]
    assert sum(chunk.to_numpy().sum() for chunk in chunks) == len(accounts)
    assert_same_rows(
        index_pdf.to_numpy(),
        [(name, n, name) for n, chunk in enumerate(chunks, 1) for name in chunk],
    )


def test_column_profile_writes_numeric_columns(spark, odd_dir, tmp_path):
    credit.credit_column_profile(spark, odd_dir, str(tmp_path))

    sql = "SELECT * EXCLUDE (sex, age_class, occupation) FROM credit_accounts"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "numeric_columns")), sql, odd_dir
    )


def test_outlier_flags_match_iqr_bounds_and_output_tables(spark, any_dir, tmp_path):
    result = credit.credit_outliers(spark, any_dir, str(tmp_path))

    rows = collect_rows(result)
    flagged_pdf = pd.read_parquet(tmp_path / "flagged_accounts")
    for column in ("credit_amount", "account_balance", "age_years"):
        sql = f"SELECT account_id, CASE WHEN isfinite({column}) THEN {column}::DOUBLE END FROM credit_accounts"
        _, accounts = run_sql(sql, any_dir)
        column_rows = [row for row in rows if row[1] == column]
        assert len(column_rows) == len(flagged_pdf) == len(accounts)
        if not accounts:
            continue
        values, (q1, q3) = (
            sorted(x for _, x in accounts if x is not None),
            column_rows[0][3:5],
        )
        for quartile, probability in ((q1, 0.25), (q3, 0.75)):
            assert quartile in values
            assert (
                np.quantile(values, probability - 0.02)
                <= quartile
                <= np.quantile(values, probability + 0.02)
            )
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expected_flags = {
            key: None if x is None else not low <= x <= high for key, x in accounts
        }
        assert_same_rows(
            column_rows,
            [
                (key, column, x, q1, q3, low, high, expected_flags[key])
                for key, x in accounts
            ],
        )
        assert (
            dict(
                zip(
                    flagged_pdf.account_id,
                    flagged_pdf[f"{column}_is_outlier"],
                    strict=True,
                )
            )
            == expected_flags
        )
    outliers = [
        (column, key, x) for key, column, x, *_, is_outlier in rows if is_outlier
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "outliers")), outliers)
