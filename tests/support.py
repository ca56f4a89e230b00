"""Shared test helpers for comparing DataFrames, running reference SQL and writing input tables."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.sources.tables import SCHEMAS, table_path

Rows = DataFrame | Iterable[Iterable[Any]]

# Make AQE coalesce a small table's shuffle partitions to the same target size as a large table's.
SIZE_BASED_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def collect_rows(table: Rows) -> list[tuple]:
    """Collect a DataFrame or an iterable of rows into a list of tuples."""
    if isinstance(table, DataFrame):
        return list(
            zip(
                *(column.to_pylist() for column in table.toArrow().columns), strict=True
            )
        )
    return [tuple(row) for row in table]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, including duplicates, comparing doubles to nine significant digits."""
    got, want = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(got) == len(
        want
    ), f"{len(got)} rows instead of {len(want)}: {got[:5]} for {want[:5]}"
    for actual_row, expected_row in zip(got, want, strict=True):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match a DuckDB query over the same input tables."""
    columns, expected = run_sql(sql, tables_dir)
    assert actual.columns == columns
    assert_same_rows(actual, expected)


def run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def add_parquet_file(
    tables_dir: Path | str,
    table_name: str,
    rows: Iterable[Mapping[str, Any]] | pa.Table,
) -> None:
    """Write the rows to a new Parquet file in the table's directory. Columns missing from a row are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    output_dir = Path(table_path(str(tables_dir), table_name))
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, output_dir / f"{uuid.uuid4().hex}.parquet")


def max_partition_size(table: DataFrame) -> int:
    """Return the row count of the largest partition, materializing all columns to prevent column pruning."""
    partition_ids = table.withColumn("_task", F.spark_partition_id()).toArrow()["_task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def plan_of(table: DataFrame) -> str:
    """Return the physical plan as a string."""
    return table._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that rounding errors rarely affect row order."""
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(value: Any, other: Any) -> bool:
    if isinstance(value, list | tuple) and isinstance(other, list | tuple):
        return len(value) == len(other) and all(map(_is_close, value, other))
    if isinstance(value, float) and isinstance(other, int | float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
