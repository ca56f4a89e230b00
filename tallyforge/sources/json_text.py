"""Parse JSON from string columns and JSON Lines files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tallyforge.functions.conditions import all_of, all_not_null
from tallyforge.functions.names import as_column, as_columns
from tallyforge.functions.text import parse_date_time
from tallyforge.sources.lines import LINE, ParsedLines, read_lines

_CORRUPT_RECORD = "_unparsed"


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add a string column per entry of ``fields``, which maps column names to top-level keys or ``$`` paths.

    All keys are extracted in a single parse; each path requires its own. Missing fields, JSON nulls
    and input that is not a JSON object all yield null.
    """
    paths = {
        name: path for name, path in fields.items() if path.startswith(("$.", "$["))
    }
    keys = {name: key for name, key in fields.items() if name not in paths}
    extracted_cols = [
        F.get_json_object(as_column(json_col), path).alias(name)
        for name, path in paths.items()
    ]
    if keys:
        extracted_cols.append(
            F.json_tuple(as_column(json_col), *keys.values()).alias(*keys)
        )
    return df.select("*", *extracted_cols).select(*as_columns([*df.columns, *fields]))


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    required: Sequence[str] = (),
) -> ParsedLines:
    """Read JSON Lines files with an explicit schema, separating valid records from invalid lines.

    A line is valid if it is a JSON object that matches the declared types and has all ``required``
    fields. A top-level ``timestamp_ntz`` must be formatted like ``2024-05-17T08:30:00``.
    Undeclared keys are ignored and blank lines are skipped.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ts_cols = [
        field.name
        for field in target_schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    # Spark's JSON parser accepts many timestamp formats, so read timestamps as strings and validate them here.
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in ts_cols else f
            for f in target_schema
        ]
    )
    parse_expr = F.from_json(
        LINE,
        read_schema.add(_CORRUPT_RECORD, "string"),
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD},
    )

    record = F.col("record")
    columns = {
        name: parse_date_time(record[name]) if name in ts_cols else record[name]
        for name in target_schema.names
    }
    is_valid = (
        record.isNotNull()
        & record[_CORRUPT_RECORD].isNull()
        & all_not_null(columns[name] for name in required)
        & all_of(record[name].isNull() | columns[name].isNotNull() for name in ts_cols)
    )
    # explode blocks predicate pushdown, so each line is parsed once instead of once per predicate.
    parsed_df = (
        read_lines(spark, path)
        .filter(F.col(LINE).rlike(r"\S"))
        .withColumn("record", F.explode(F.array(parse_expr)))
    )
    return ParsedLines(
        rows=parsed_df.filter(is_valid).select(
            *(column.alias(name) for name, column in columns.items())
        ),
        bad_lines=parsed_df.filter(~is_valid).select(LINE),
    )
