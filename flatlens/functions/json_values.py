"""Strictly typed access to schemaless JSON.

Bodies are parsed once into Spark's ``variant`` type. Unlike ``from_json`` with a fixed schema, it distinguishes
``1`` from ``"1"``, and a type mismatch in one field doesn't affect the other fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from flatlens.functions.literals import look_up

# JSON types, keyed by the first four letters of the type that Spark infers for a value.
_JSON_TYPES = {
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "ARRA": "list",
    "OBJE": "object",
}

# Matches a JSON number.
_NUMBER_PATTERN = r"-?[0-9][-+.0-9eE]*"


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON path into a variant column. Accessors return null for a missing value or a type mismatch."""

    root: Column
    path: str = "$"

    def at(self, *segments: str | int) -> Json:
        """Extend the path with field names and array indexes."""
        suffix = "".join(
            f"[{segment}]" if isinstance(segment, int) else f".{segment}"
            for segment in segments
        )
        return Json(self.root, self.path + suffix)

    def cast(self, data_type: str) -> Column:
        """Cast the value leniently to ``data_type``. Arrays and objects become JSON text when cast to string."""
        return try_variant_get(self.root, self.path, data_type)

    def variant(self) -> Column:
        """Return the raw variant. It is SQL null only if the path is missing; a JSON null is preserved."""
        return self.root if self.path == "$" else self.cast("variant")

    def kind(self) -> Column:
        """Return ``string``, ``number``, ``boolean``, ``list`` or ``object``; null for a null or missing value."""
        return look_up(
            _JSON_TYPES, substring(self._spark_type(), 1, 4), "string", "string"
        )

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def is_list(self) -> Column:
        return self.length().isNotNull()

    def length(self) -> Column:
        return array_size(self.cast("array<struct<>>"))

    def elements(self) -> Column:
        return self.cast("array<variant>")

    def string(self) -> Column:
        # Only a JSON string converts to binary, so this checks the type and reads the value in one step.
        return self.cast("binary").cast("string")

    def boolean(self) -> Column:
        return when(self._spark_type() == "BOOLEAN", self.cast("boolean"))

    def integer(self, data_type: str = "bigint") -> Column:
        """Return the value if it is an integer literal (no fraction or exponent) that fits ``data_type``."""
        return when(self._spark_type() == "BIGINT", self.cast(data_type))

    def number(self) -> Column:
        return when(self.kind() == "number", self.cast("double"))

    def as_written(self, body: Column, field_name: str, *paths: Column) -> Column:
        """Return the field as text, preserving a number's original format in ``body`` at the first path that exists.

        Parsing normalizes ``1.0`` to ``1`` and ``-0`` to ``0``, so these rare numbers are re-read from a copy of the
        body in which they are quoted. Quotes inside JSON strings are escaped, so string contents are unaffected.
        """
        quoted_body = regexp_replace(
            body, rf'("{field_name}"\s*:\s*)({_NUMBER_PATTERN})', '$1"$2"'
        )
        raw_text = coalesce(
            *(call_function("get_json_object", quoted_body, path) for path in paths)
        )
        may_differ = self._spark_type().startswith("D") | (
            (self.cast("string") == "0") & body.contains("-0")
        )
        return when(may_differ, raw_text).otherwise(self.cast("string"))

    def _spark_type(self) -> Column:
        return schema_of_variant(self.variant())


def parse_body(body: Column) -> Column:
    """Parse JSON text for :func:`get_body` and :func:`is_complete_object`.

    Spark's parser ignores trailing content after the first value. The body is therefore wrapped in an array with
    a sentinel, which is the second element only if the body was exactly one value. The sentinel is the body's own
    hash, so no body can contain it.
    """
    return try_parse_json(
        concat(lit("["), body, lit(","), xxhash64(body).cast("string"), lit("]"))
    )


def get_body(parsed: Column) -> Json:
    return Json(parsed).at(0)


def is_complete_object(parsed: Column, body: Column) -> Column:
    return get_body(parsed).is_object() & (
        Json(parsed).at(1).cast("bigint") == xxhash64(body)
    )


def scalar(value: Json, text: Column | None = None) -> Column:
    """Encode a dynamically typed value as ``struct<kind, text>``. Both fields are null for a null or missing value."""
    return struct(
        value.kind().alias("kind"),
        (value.cast("string") if text is None else text).alias("text"),
    )


def scalar_text(value: Column) -> Column:
    """Return the text of a :func:`scalar` if it is a string, number or boolean."""
    return when(~value["kind"].isin("list", "object"), value["text"])


def is_filled(value: Column) -> Column:
    """Check whether a :func:`scalar` is truthy. Null, ``''``, the number 0 and ``false`` are not."""
    kind, text = value["kind"], value["text"]
    return (
        when(kind == "number", text.try_cast("double") != 0)
        .when(kind == "boolean", text == "true")
        .otherwise(text != "")
    )


def first_non_empty(values: Column) -> Column:
    """Return the first :func:`scalar` in an array that satisfies :func:`is_filled`, or null."""
    return get(F.filter(values, is_filled), 0)
