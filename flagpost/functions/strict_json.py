"""Strict JSON parsing according to RFC 8259.

By default, ``from_json`` accepts single quotes and trailing text, returns partial results for corrupt records, and
reads ``5`` and ``"5"`` as the same string. These expressions avoid those problems while parsing each value only once.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from flagpost.schemas import DOUBLE, STRING, build_schema

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_STRING_MARKER = " "
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_with_sentinel(
    text: Column, dtype: DataType, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` as ``dtype``. Return null unless it is exactly one JSON value of that type.

    The text is wrapped in a two-element array, followed by a sentinel object with a random key. Any leading or
    trailing content invalidates the array, and the input cannot forge the sentinel without knowing the key.
    """

    def unwrap(parsed: Column) -> Column:
        values = parsed[_SENTINEL_KEY]
        is_valid = (
            parsed["damage"].isNull()
            & (F.array_size(values) == 2)
            & is_sentinel(F.get(values, 1))
        )
        return F.when(is_valid, F.get(values, 0))

    doc = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    return _let(
        F.from_json(
            doc,
            build_schema(damage=STRING, **{_SENTINEL_KEY: ArrayType(dtype)}),
            _OPTIONS,
        ),
        unwrap,
    )


def _has_sentinel_key(value: Column) -> Column:
    return value[_SENTINEL_KEY].isNotNull()


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type, allowing surrounding whitespace."""
    value = _parse_with_sentinel(
        text, STRING, lambda element: element.contains(_SENTINEL_KEY)
    )
    return value.isNotNull() | (F.btrim(text, F.lit(" \t\r\n")) == "null")


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct. Return null unless it is exactly one JSON object matching ``schema``."""
    return _parse_with_sentinel(
        text, build_schema(schema, **{_SENTINEL_KEY: STRING}), _has_sentinel_key
    )


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with a space to distinguish it from other types after parsing.

    Once escaped backslashes and quotes are rewritten as Unicode escapes, every quote is a string delimiter. A space
    after an opening quote marks the string, and the parser ignores a space after a closing quote.
    """
    for old, new in (
        ("\\\\", "\\u005c"),
        ('\\"', "\\u0022"),
        ('"', '"' + _STRING_MARKER),
    ):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def parse_members(text: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a JSON object with untrusted value types. Return null if ``text`` is not a JSON object.

    Duplicate keys resolve to the last value. Access the result with :func:`member`.
    """
    return parse_object(
        _mark_strings(text),
        build_schema(**{_STRING_MARKER + key: STRING for key in keys}),
    )


def member(parsed: Column, key: str) -> Column:
    """Get a :func:`parse_members` value to pass to :func:`json_type`, :func:`string_value` or :func:`number_value`."""
    return parsed[_STRING_MARKER + key]


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``array``, ``object``, or ``null`` for a null or missing member."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def string_value(value: Column) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def number_value(value: Column, dtype: DataType = DOUBLE) -> Column:
    """Cast a JSON number to ``dtype``, or return null for other types. Values that overflow a double are infinite."""
    return F.when(
        json_type(value) == "number", F.btrim(value, F.lit('"')).try_cast(dtype)
    )


def member_types(text: Column) -> Column:
    """Return ``(field, json_type)`` for each distinct top-level key, or null if ``text`` is not a JSON object."""

    def get_types(members: Column) -> Column:
        keys = F.reverse(F.map_keys(members))
        values = F.reverse(F.map_values(members))
        return F.transform(
            F.array_distinct(keys),
            lambda key: F.struct(
                string_value(key).alias("field"),
                json_type(
                    F.element_at(values, F.array_position(keys, key).cast("int"))
                ).alias("json_type"),
            ),
        )

    return _let(
        _parse_with_sentinel(
            _mark_strings(text), MapType(STRING, STRING), _has_sentinel_key
        ),
        get_types,
    )


def to_json_bytes(*columns: Column | str) -> Column:
    """Serialize columns as a UTF-8 JSON object, preserving column order and null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")
