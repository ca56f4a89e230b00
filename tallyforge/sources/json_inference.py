"""Schema inference for JSON Lines files.

Inference scans every line, so even rare fields are detected. Unlike Spark's built-in inference,
this distinguishes keys that differ only by case, and ignores lines that are not JSON objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyforge.functions.literals import inline_rows
from tallyforge.functions.names import as_column, deduplicate_names
from tallyforge.sources.lines import LINE, read_lines

MAX_FIELDS = 10_000

_SCALAR_TYPES = {
    "integer": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


@dataclass
class InferredField:
    """The Spark variant types of a field's non-null values, and its nested fields by key."""

    types: set[str]
    inner: dict[str, InferredField] = field(default_factory=dict)

    @property
    def kind(self) -> str:
        """A scalar kind, 'object', or 'json' for arrays, empty objects and mixed types kept as JSON strings."""
        if self.types & {"OBJECT", "ARRAY"}:
            return "object" if self.types == {"OBJECT"} and self.inner else "json"
        if self.types and self.types <= {"BIGINT", "DECIMAL", "DOUBLE"}:
            return "integer" if self.types == {"BIGINT"} else "double"
        return "boolean" if self.types == {"BOOLEAN"} else "string"

    def data_type(self, *, as_stored: bool) -> DataType:
        """Return the Spark type for parsing. With ``as_stored``, deduplicate field names case-insensitively."""
        if self.kind != "object":
            return _SCALAR_TYPES.get(self.kind, StringType())
        names = deduplicate_names(self.inner) if as_stored else self.inner
        types = (child.data_type(as_stored=as_stored) for child in self.inner.values())
        return StructType(list(map(StructField, names, types)))


def infer_fields(lines_df: DataFrame) -> InferredField:
    """Infer the field tree from the lines that are JSON objects, using one pass per nesting level.

    Raises ``ValueError`` above ``MAX_FIELDS`` fields: that many keys are data, and need an explicit map schema.
    """
    fields = {(): InferredField({"OBJECT"})}
    values_df = lines_df.select(
        F.array().cast("array<string>").alias("path"),
        F.try_parse_json(LINE).alias("value"),
    )
    has_objects = True
    while has_objects:
        entries_df = values_df.select(
            "path", F.explode(_object_entries(F.col("value")))
        )
        values_df = entries_df.select(
            F.array_append("path", F.col("key")).alias("path"), "value"
        )
        type_name = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
        path_types = (
            values_df.groupBy("path").agg(F.collect_set(type_name)).take(MAX_FIELDS + 1)
        )
        if len(fields) - 1 + len(path_types) > MAX_FIELDS:
            raise ValueError(
                f"the lines have more than {MAX_FIELDS} fields; declare a schema instead"
            )
        for path, types in sorted(path_types):
            fields[tuple(path)] = fields[tuple(path[:-1])].inner[path[-1]] = (
                InferredField(set(types) - {"VOID"})
            )
        has_objects = any("OBJECT" in types for _, types in path_types)
    return fields[()]


def read_json_inferred(
    spark: SparkSession, path: str
) -> tuple[DataFrame, InferredField]:
    """Read JSON Lines files with an inferred schema, returning the DataFrame and its field tree.

    Each line that is a JSON object becomes a row, and each top-level key a typed column. Strings are
    never coerced to numbers or dates. Keys that differ only by case get a numeric suffix: ``city (2)``.
    """
    lines_df = read_lines(spark, path)
    root = infer_fields(lines_df)
    objects_df = lines_df.filter(_object_entries(F.try_parse_json(LINE)).isNotNull())
    if not root.inner:
        return objects_df.select(), root
    record = F.from_json(LINE, root.data_type(as_stored=False)).cast(
        root.data_type(as_stored=True)
    )
    return objects_df.select(F.inline(F.array(record))), root


def flatten_scalars(df: DataFrame, root: InferredField, id_key: str) -> DataFrame:
    """Unpivot to one row per non-null scalar, with its ``path``, string ``value`` and ``kind``.

    ``id`` is the source row's top-level ``id_key`` field, cast to string.
    """
    scalars = {
        path: (value.cast("string"), kind)
        for path, value, kind in _iter_scalar_fields(root, (), None)
    }
    id_col, _ = scalars.setdefault((id_key,), (F.lit(None).cast("string"), "string"))
    cells = inline_rows(
        {"path": ".".join(path), "value": text, "kind": kind}
        for path, (text, kind) in scalars.items()
    )
    return df.select(id_col.alias("id"), cells).filter("value IS NOT NULL")


def _object_entries(value: Column) -> Column:
    """Cast a variant object to a map, returning null for non-objects."""
    return value.try_cast("map<string, variant>")


def _iter_scalar_fields(
    parent: InferredField, path: tuple[str, ...], parent_col: Column | None
) -> Iterator[tuple[tuple, Column, str]]:
    for (key, child), name in zip(
        parent.inner.items(), deduplicate_names(parent.inner), strict=True
    ):
        column = as_column(name) if parent_col is None else parent_col[name]
        if child.kind == "object":
            yield from _iter_scalar_fields(child, (*path, key), column)
        elif child.kind in _SCALAR_TYPES:
            yield (*path, key), column, child.kind
