"""CSV readers and writers with lossless text round-tripping, configurable dialects and schema inference.

Quoting follows RFC 4180: quotes are doubled and a backslash is an ordinary character. Null is an
empty field, and the empty string is ``""``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.conditions import all_not_null
from tallyforge.functions.labels import first_match, recode
from tallyforge.functions.names import as_column
from tallyforge.functions.text import is_full_match
from tallyforge.sources.lines import LINE, ParsedLines

# Files with line breaks inside fields are not splittable, so file size determines task size.
ROWS_PER_FILE = 500_000

_FIXED_OPTIONS = {
    "escape": '"',
    # Defaults to the NUL character, which the reader would then silently drop.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_CORRUPT_RECORD = "_unparsed"

# Inferred kinds and their Spark types, narrowest first. Each accepts every value the narrower ones accept.
_BIGINT, _DECIMAL, _DIGITS, _DOUBLE, _TEXT = range(5)
_TYPES = {
    _BIGINT: ("integer", "bigint"),
    _DECIMAL: ("long_integer", "decimal(38,0)"),
    _DIGITS: ("long_integer", "string"),
    _DOUBLE: ("double", "double"),
    _TEXT: ("string", "string"),
}


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Lines that start with ``comment`` are skipped.

    By default, files are split across tasks by size. Line breaks inside quoted fields require
    ``multi_line``, in which case each file is read by a single task.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    comment: str | None = None
    header: bool = True
    multi_line: bool = False


DEFAULT_DIALECT = Dialect()
MULTILINE_DIALECT = Dialect(multi_line=True)


def write_csv(df: DataFrame, path: str, dialect: Dialect = DEFAULT_DIALECT) -> None:
    """Write CSV files to a new directory. If values contain line breaks, read them back with ``multi_line``."""
    df.write.options(
        **_csv_options(dialect),
        nullValue="",
        emptyValue='""',
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read CSV files with the given schema or, if there is none, as string columns named by the header.

    The read fails if the header does not match the schema or a field cannot be parsed as its type.
    """
    return _csv_reader(spark, dialect).csv(path, schema=schema, mode="FAILFAST")


def read_csv_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    dialect: Dialect = DEFAULT_DIALECT,
    *,
    required: Sequence[str] = (),
) -> ParsedLines:
    """Read CSV files with the given schema, separating valid rows from invalid lines instead of failing.

    A line is valid if it has one field of the right type per column and no ``required`` column is
    null. Comments and blank lines are skipped.
    """
    data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    read_schema = StructType([*data_schema]).add(_CORRUPT_RECORD, "string")
    raw_df = _csv_reader(spark, dialect).csv(
        path,
        schema=read_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD,
    )
    # The parser only validates columns that a query uses, so use inline to prevent column pruning.
    parsed_df = raw_df.select(F.inline(F.array(F.struct("*"))))
    is_valid = F.col(_CORRUPT_RECORD).isNull() & all_not_null(required)
    # A line that only lacks a required value has no corrupt record, so serialize it back to CSV.
    serialized_line = F.to_csv(
        F.struct(*map(as_column, data_schema.names)),
        _csv_options(dialect) | {"header": False},
    )
    return ParsedLines(
        rows=parsed_df.filter(is_valid).drop(_CORRUPT_RECORD),
        bad_lines=parsed_df.filter(~is_valid).select(
            F.coalesce(_CORRUPT_RECORD, serialized_line).alias(LINE)
        ),
    )


def infer_kinds(raw_df: DataFrame) -> DataFrame:
    """Return one row per string column with its position, non-empty count, and narrowest kind and ``data_type``.

    The kinds are 'integer', 'long_integer' (beyond 64 bits), 'double' and 'string'. Long integers keep
    full precision, as decimals or else as strings. All rows are scanned in a single pass. Unlike Spark's
    ``inferSchema``, this does not treat codes such as ``12d`` or ``NaN`` as numbers.
    """

    def profile_column(position: int, name: str) -> Column:
        field = F.nullif(as_column(name), F.lit(""))
        widest_type = F.max(_narrowest_type(field))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.count(field).alias("n_values"),
            recode(
                widest_type,
                {type_id: kind for type_id, (kind, _) in _TYPES.items()},
                "string",
            ).alias("inferred_kind"),
            recode(
                widest_type,
                {type_id: ddl for type_id, (_, ddl) in _TYPES.items()},
                "string",
            ).alias("data_type"),
        )

    profiles = F.array(
        *(
            profile_column(position, name)
            for position, name in enumerate(raw_df.columns, start=1)
        )
    )
    return raw_df.agg(profiles.alias("columns")).select(F.inline("columns"))


def read_csv_inferred(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> tuple[DataFrame, list[str]]:
    """Read CSV files, inferring column types with :func:`infer_kinds` in a first pass.

    Returns the typed DataFrame and each column's inferred kind. Empty fields become null.
    """
    raw_df = read_csv(spark, path, dialect=dialect)
    profiles = infer_kinds(raw_df).collect()
    casts = {
        row.column_name: F.nullif(as_column(row.column_name), F.lit("")).cast(
            row.data_type
        )
        for row in profiles
    }
    return raw_df.withColumns(casts), [row.inferred_kind for row in profiles]


def _narrowest_type(field: Column) -> Column:
    """Return the key of the narrowest type in ``_TYPES`` that accepts the field, or null if the field is null."""
    n_digits = F.length(F.ltrim(field, F.lit("+-0")))
    # Failed casts are slow, and only 19-digit integers need a cast to check whether they fit in 64 bits.
    fits_bigint = (n_digits < 19) | (
        (n_digits == 19) & field.try_cast("bigint").isNotNull()
    )
    integer_type = first_match(
        [(fits_bigint, _BIGINT), (n_digits <= 38, _DECIMAL)], _DIGITS
    )
    return first_match(
        [
            (is_full_match(field, _INTEGER_PATTERN), integer_type),
            (is_full_match(field, _NUMBER_PATTERN), _DOUBLE),
            (field.isNotNull(), _TEXT),
        ]
    )


def _csv_options(dialect: Dialect) -> dict[str, str | bool]:
    dialect_options = {
        "sep": dialect.separator,
        "encoding": dialect.encoding,
        "header": dialect.header,
    }
    return (
        _FIXED_OPTIONS
        | dialect_options
        | ({"comment": dialect.comment} if dialect.comment else {})
    )


def _csv_reader(spark: SparkSession, dialect: Dialect) -> DataFrameReader:
    # The parser fills unquoted empty fields with this sentinel. No file contains it, so "" stays an empty string.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(
        **_csv_options(dialect),
        multiLine=dialect.multi_line,
        nullValue=null_sentinel,
        enforceSchema=False,
    )
