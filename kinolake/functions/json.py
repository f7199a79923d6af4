"""Strict JSON parsing that handles truncated input, type mismatches and trailing content."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from kinolake.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# Generated at import time so it cannot collide with a key in existing input.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse exactly one complete JSON object, returning null for any other input."""
    return let(
        parse_objects(text, schema),
        lambda parsed: F.when(F.size(parsed) == 1, parsed[0]),
    )


def parse_objects(text: Column, schema: StructType) -> Column:
    """Parse complete, comma-separated JSON objects, returning null for any other input.

    A type mismatch nulls only the affected field. Strings are never coerced to numbers, integer
    fields accept values such as ``12.0``, and string fields take the JSON text of any value.
    """
    field_types = {field.name: field.dataType for field in schema}
    string_types = dict.fromkeys(field_types, StringType())
    lenient_types = {
        name: DoubleType() if dtype == LongType() else dtype
        for name, dtype in field_types.items()
    }

    def coerce(value: Column, raw: Column | None = None) -> Column:
        return F.struct(
            *(
                _coerce_field(name, dtype, value, raw)
                for name, dtype in field_types.items()
            )
        )

    # Spark marks both syntax errors and type mismatches as corrupt records. Reparse those with an
    # all-string schema to validate the syntax, and with a lenient schema to recover valid fields.
    recovered = F.coalesce(
        _parse_with_sentinel(text, lenient_types)[_SENTINEL], F.array()
    )
    return F.coalesce(
        F.transform(
            _unwrap_if_valid(_parse_with_sentinel(text, field_types)),
            lambda value: coerce(value),
        ),
        let(
            _unwrap_if_valid(_parse_with_sentinel(text, string_types)),
            lambda raw: F.zip_with(
                F.slice(recovered, 1, F.array_size(raw)), raw, coerce
            ),
        ),
    )


def parse_string_array(col_name: str) -> Column:
    """Parse a JSON array of strings, returning null for any other input."""
    space = r"[ \t\r\n]*+"
    item = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"' + space
    array_pattern = rf"\A{space}\[{space}(?:{item}(?:,{space}{item})*+)?\]{space}\z"
    return F.when(
        F.col(col_name).rlike(array_pattern), F.from_json(col_name, "array<string>")
    )


def _parse_with_sentinel(text: Column, field_types: dict[str, DataType]) -> Column:
    """Wrap the text in an array that ends with a sentinel object, and parse it.

    ``from_json`` stops after the first value and returns partial results for malformed input. It
    reaches the sentinel only if the brackets, braces and quotes in the text are balanced.
    """
    fields = ", ".join(
        f"`{name}`: {dtype.simpleString()}" for name, dtype in field_types.items()
    )
    return F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
        ),
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL}: boolean>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_if_valid(envelope: Column) -> Column:
    def strip_sentinel(parsed: Column) -> Column:
        objects = parsed[_SENTINEL]
        has_sentinel = F.try_element_at(objects, F.lit(-1))[_SENTINEL]
        is_valid = (
            parsed["malformed"].isNull() & has_sentinel & F.forall(objects, F.isnotnull)
        )
        return F.when(is_valid, F.slice(objects, 1, F.size(objects) - 1))

    return let(envelope, strip_sentinel)


def _coerce_field(
    name: str, dtype: DataType, parsed: Column, raw: Column | None
) -> Column:
    value = parsed[name]
    if dtype == StringType() and raw is not None:
        value = raw[name]
    elif dtype == DoubleType():
        value = F.when(F.abs(value) < float("inf"), value)
    elif dtype == LongType() and raw is not None:
        as_decimal = raw[name].try_cast("decimal(38, 18)")
        value = F.when(
            (value == as_decimal) & (as_decimal % 1 == 0), as_decimal.try_cast(dtype)
        )
    return value.alias(name)
