"""Create small DataFrames from in-memory data on the driver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

LocalData = Sequence[Sequence[Any]] | Mapping[str, Sequence[Any]] | pd.DataFrame
LocalSchema = StructType | str | Sequence[str] | None


def create_dataframe(
    spark: SparkSession, data: LocalData, schema: LocalSchema = None
) -> DataFrame:
    """Create a DataFrame from a list of rows, a mapping of columns or a pandas DataFrame.

    ``schema`` is a full schema or just column names, and is required for a list of rows. Each column
    keeps its own type. The data is transferred as Arrow, so reading it needs no Python worker.
    """
    return from_arrow(spark, to_arrow(data, schema))


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame without applying the session time zone to naive timestamps."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def to_arrow(data: LocalData, schema: LocalSchema = None) -> pa.Table:
    """Convert :func:`create_dataframe` input to an Arrow table, whose size can be checked."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if isinstance(parsed_schema, StructType):
        names, types = parsed_schema.names, to_arrow_schema(parsed_schema).types
    else:
        names = list(parsed_schema or _infer_column_names(data))
        types = [None] * len(names)
    columns = _extract_columns(data, names)
    return pa.table(
        [pa.array(column, dtype) for column, dtype in zip(columns, types, strict=True)],
        names=names,
    )


def _infer_column_names(data: LocalData) -> list[str]:
    if not isinstance(data, Mapping | pd.DataFrame):
        raise ValueError("a list of rows needs column names or a schema")
    return list(data)


def _extract_columns(data: LocalData, names: Sequence[str]) -> list[Sequence[Any]]:
    if isinstance(data, Mapping | pd.DataFrame):
        return [data[name] for name in names]
    if any(len(row) != len(names) for row in data):
        raise ValueError(f"every row must have {len(names)} values")
    return [[row[index] for row in data] for index in range(len(names))]
