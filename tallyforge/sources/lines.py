"""Read and write line-oriented text files, and strictly parse delimited numeric fields.

Parsing never fails a job: malformed lines are flagged with a status or dropped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.labels import first_match
from tallyforge.functions.names import ColumnOrName, as_column
from tallyforge.functions.text import (
    PADDED_INTEGER,
    PLAIN_DECIMAL,
    is_full_match,
    translate_characters,
)

LINE = "line_text"
STATUS_OK = "ok"


class ParsedLines(NamedTuple):
    """Typed rows parsed from valid lines, and the raw text of invalid lines."""

    rows: DataFrame
    bad_lines: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of text files, into a ``line_text`` column."""
    return spark.read.text(path).toDF(LINE)


def write_lines(
    df: DataFrame, text_col: ColumnOrName, path: str, *, line_break: str = " "
) -> None:
    """Write each non-null value as exactly one line, replacing embedded line breaks with ``line_break``."""
    single_line = translate_characters(text_col, {"\r": line_break, "\n": line_break})
    df.filter(as_column(text_col).isNotNull()).select(single_line).write.text(path)


def parse_integer_fields(
    lines_df: DataFrame, names: Sequence[str], *, separator: str = "\t"
) -> DataFrame:
    """Parse the leading fields of ``line_text`` into one int column per name, and add a ``status`` column.

    The status is 'ok', 'blank', 'too_few_fields' or 'not_integer'; values are null unless it is 'ok'.
    Integers may be signed and padded with spaces. Extra fields are ignored.
    """
    line = F.col(LINE)
    sep_pattern = re.escape(separator)
    is_valid = line.rlike(
        rf"\A{sep_pattern.join([PADDED_INTEGER] * len(names))}(?:{sep_pattern}|\z)"
    )
    fields = F.split(line, sep_pattern, len(names) + 1)
    status = first_match(
        [
            (is_valid, STATUS_OK),
            (line.isNull() | (F.trim(line) == ""), "blank"),
            (F.size(fields) < len(names), "too_few_fields"),
        ],
        default="not_integer",
    )
    parsed_cols = {
        name: F.when(is_valid, F.get(fields, index).try_cast("int"))
        for index, name in enumerate(names)
    }
    return lines_df.withColumns({"status": status, **parsed_cols})


def parse_decimal_fields(
    lines_df: DataFrame, names: Sequence[str], *, separator: str = ","
) -> DataFrame:
    """Replace ``line_text`` with one double column per name, dropping invalid lines.

    A valid line has exactly one unquoted field per name, each empty (null) or a plain decimal. This
    excludes headers anywhere in the file, and values such as ``1e3`` or ``NaN`` that a cast would accept.
    """
    sep_pattern = re.escape(separator)
    is_valid = is_full_match(
        LINE, sep_pattern.join([f"(?:{PLAIN_DECIMAL})?"] * len(names))
    )
    fields = F.split(LINE, sep_pattern)
    parsed_cols = {
        name: F.get(fields, index).try_cast("double")
        for index, name in enumerate(names)
    }
    return lines_df.filter(is_valid).withColumns(parsed_cols).drop(LINE)
