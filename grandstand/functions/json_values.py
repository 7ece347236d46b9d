"""Strict JSON parsing. Malformed input never raises, and an invalid value does not affect other values.

Nested documents are parsed to VARIANT, which preserves the JSON type of every value. Arrays of flat records
are parsed to structs, which is several times faster for that shape.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    isnotnull,
    lit,
    map_keys,
    regexp_extract,
    schema_of_variant,
    to_json,
    to_variant_object,
    try_variant_get,
    when,
)

from grandstand.functions.arrays import bind_once

# Accept only standard JSON, but lift the length limits on strings and numbers.
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# Random field name, so that input data cannot collide with it.
_END_SENTINEL = uuid.uuid4().hex
_STRING_ENCODED_TYPES = ("string", "date", "timestamp_ntz")


class Field(NamedTuple):
    """A JSON field's dotted path and target Spark type."""

    path: str
    data_type: str = "string"


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Allow duplicate keys in JSON objects, keeping the last value, and return ``df`` unchanged.

    Spark only exposes this as a session config, which is left enabled because parsing is evaluated lazily.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def _parse_json_strict(text: Column | str, data_type: str) -> Column:
    # Spark's parser ignores trailing content after the first value. Wrap the text in a two-field object, so the
    # sentinel is parsed as the second key only if the text is exactly one JSON value.
    wrapped = concat(lit('{"value":'), text, lit(f',"{_END_SENTINEL}":null}}'))
    expected_keys = array(lit("value"), lit(_END_SENTINEL))
    wrapper_map = from_json(wrapped, f"map<string, {data_type}>", PARSER_OPTIONS)
    return bind_once(
        wrapper_map,
        lambda parsed: when(map_keys(parsed) == expected_keys, parsed["value"]),
    )


def parse_object(text: Column, only: Iterable[str] | None = None) -> Column:
    """Parse a single JSON object to VARIANT, returning null for any other input.

    If ``only`` is given, parse just those top-level fields and skip the rest. Missing fields are set to null.
    """
    if only is None:
        value = _parse_json_strict(text, "variant")
    else:
        value = to_variant_object(
            _parse_json_strict(
                text, f"struct<{', '.join(f'`{name}`: variant' for name in only)}>"
            )
        )
    return when(text.rlike(r"\A\s*\{"), value)


def get_variant_field(value: Column, path: str, data_type: str = "variant") -> Column:
    """Extract ``path`` from a VARIANT as ``data_type``, or null if it is missing or cannot be cast."""
    return try_variant_get(value, f"$.{path}", data_type)


def get_variant_array(value: Column, path: str) -> Column:
    """Extract the array of VARIANT elements at ``path``, or an empty array if the value is not an array."""
    return coalesce(
        get_variant_field(value, path, "array<variant>"), array().cast("array<variant>")
    )


def variant_to_map(value: Column) -> Column:
    """Convert a VARIANT object to a map of field names to VARIANT values."""
    return value.try_cast("map<string, variant>")


def as_integer(value: Column) -> Column:
    """Cast a VARIANT to BIGINT if it is a JSON integer. Numeric strings and fractions return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a VARIANT to DOUBLE if it is a JSON number; any other value's serialized JSON casts to null."""
    return to_json(value).try_cast("double")


def as_text(value: Column) -> Column:
    """Cast a VARIANT to STRING if it is a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer_or_digits(value: Column) -> Column:
    """Cast a VARIANT to BIGINT if it is a JSON integer or a digit-only string."""
    return coalesce(
        as_integer(value),
        regexp_extract(as_text(value), r"\A[0-9]+\z", 0).try_cast("bigint"),
    )


def extract_fields(value: Column, fields: Mapping[str, Field]) -> list[Column]:
    """Extract named columns from a VARIANT. Numeric fields accept only numbers; string fields accept any value."""
    converters = {
        "bigint": as_integer,
        "double": as_number,
        "string": lambda variant: variant.try_cast("string"),
    }
    return [
        converters[field.data_type](get_variant_field(value, field.path)).alias(name)
        for name, field in fields.items()
    ]


def parse_objects(text: Column | str, element_type: str) -> Column:
    """Parse a single JSON array of objects to an array of structs or maps, returning null for any other input."""
    value = _parse_json_strict(text, f"array<{element_type}>")
    return bind_once(value, lambda objects: when(forall(objects, isnotnull), objects))


def parse_records(text: Column | str, fields: Mapping[str, Field]) -> Column:
    """Parse a JSON array of flat records to structs for ``record_columns``, returning null for any other input."""
    # from_json would coerce numbers to strings, so string-encoded fields stay VARIANT until their type is checked.
    field_ddls = (
        f"`{path}`: {'variant' if dtype in _STRING_ENCODED_TYPES else dtype}"
        for path, dtype in fields.values()
    )
    return parse_objects(text, f"struct<{', '.join(field_ddls)}>")


def record_columns(record: Column, fields: Mapping[str, Field]) -> list[Column]:
    """Extract named columns from a ``parse_records`` element. Missing fields and type mismatches become null."""
    return [
        (
            as_text(record[path]).try_cast(dtype)
            if dtype in _STRING_ENCODED_TYPES
            else record[path]
        ).alias(name)
        for name, (path, dtype) in fields.items()
    ]
