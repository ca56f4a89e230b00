"""String splitting, concatenation, cleaning and strict numeric parsing.

Patterns are anchored with ``\\A`` and ``\\z`` because Java's ``$`` also matches before a trailing
line break.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_column

# Nine digits always fit a 32-bit integer, and fifteen are exact in a double.
PADDED_INTEGER = r" *[+-]?[0-9]{1,9} *"
DIGITS = r"[0-9]{1,9}"
PLAIN_DECIMAL = r"-?[0-9]{1,15}(?:\.[0-9]+)?"
ISO_DATE_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the regular expression matches the entire string."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_digits(text: ColumnOrName) -> Column:
    """Parse one to nine ASCII digits as an integer, returning null for any other input."""
    return F.when(is_full_match(text, DIGITS), as_column(text).try_cast("int"))


def parse_date_time(text: ColumnOrName) -> Column:
    """Parse strings like ``2024-05-17T08:30:00`` as ``timestamp_ntz``. Other formats and invalid dates return null."""
    return F.when(
        is_full_match(text, ISO_DATE_TIME), as_column(text).try_cast("timestamp_ntz")
    )


def words(text: ColumnOrName) -> Column:
    """Split on single spaces, preserving case and empty tokens."""
    return F.split(as_column(text), " ")


def concat_with_separator(
    separator: str, first: ColumnOrName, *others: ColumnOrName
) -> Column:
    """Concatenate values as strings with a separator, returning null if any value is null."""
    parts = [as_column(first).cast("string")]
    for other in others:
        parts += [F.lit(separator), as_column(other).cast("string")]
    return F.concat(*parts)


def translate_characters(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply character-to-character replacements in a single pass."""
    if any(len(old) != 1 or len(new) != 1 for old, new in replacements.items()):
        raise ValueError("replacements must map one character to one character")
    return F.translate(
        as_column(text), "".join(replacements), "".join(replacements.values())
    )


def remove_characters(text: ColumnOrName, characters: str) -> Column:
    """Remove every occurrence of the given characters."""
    if not characters:
        return as_column(text)
    escaped = "".join(rf"\x{{{ord(character):x}}}" for character in characters)
    return F.regexp_replace(as_column(text), f"[{escaped}]", "")
