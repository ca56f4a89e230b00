"""Apply a user-defined Python function to a column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyforge.functions.names import ColumnOrName, as_column


def apply_udf(
    func: Callable[[Any], Any], value: ColumnOrName, return_type: DataType | str
) -> Column:
    """Apply ``func`` to each value as an Arrow UDF, for logic that no built-in expression covers.

    The function receives plain Python values: ``None`` for null, lists for arrays and dicts for
    structs. It may return Python or NumPy values; ``None`` and NaN both become null.
    """
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [func(item) for item in batch.to_pylist()],
            type=arrow_type,
            from_pandas=True,
        )

    return F.arrow_udf(process_batch, spark_type)(as_column(value))
