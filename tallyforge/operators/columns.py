"""Column selection by data type, global aggregates and shares of a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyforge.functions.names import ColumnOrName, as_column, as_columns


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns, using only the schema."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_numeric(df: DataFrame) -> DataFrame:
    """Select only the numeric columns."""
    return df.select(*as_columns(numeric_columns(df)))


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over the whole DataFrame for use in row-level expressions.

    The scalar subquery is computed in parallel and sent to tasks as a single value. An unpartitioned
    window would shuffle every row to one partition.
    """
    return df.agg(agg_expr).scalar()


def share_of_total(df: DataFrame, value: ColumnOrName) -> Column:
    """Return each row's value divided by the column total, or null if the total is 0."""
    return F.try_divide(as_column(value), global_aggregate(df, F.sum(as_column(value))))
