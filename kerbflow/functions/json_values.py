"""Strict, typed field extraction from JSON objects, parsing the text once per row.

``from_json`` treats missing keys as nulls, coerces numbers to strings and ignores trailing content.
Validation must detect all three cases, so the text is parsed to a variant instead::

    extract_fields(rows, "body", "segment", speed=number("speed"), is_valid_json=is_valid())

Initialising that parser for each row costs more than the rest of a load. Most machine-generated
JSON is *plain*: one compact object of short numbers and unescaped strings. A fast path validates
plain JSON with a regex and extracts its values as substrings. Both paths give the same results.

The accessors below are only valid as arguments to :func:`extract_fields`.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    crc32,
    create_map,
    get,
    inline,
    lit,
    map_entries,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

# Temporary columns: the object's text if plain, otherwise the document and the object as variants.
_PLAIN = "_plain"
_DOCUMENT = "_document"
_OBJECT = "_object"

_PLAIN_KEY = r"[A-Za-z0-9_]{1,64}+"
# Matches only numbers that a variant represents exactly, and excludes negative zero.
_PLAIN_NUMBER = r"(?:0|-?[1-9][0-9]{0,17}+)(?:\.[0-9]{1,20}+)?+"
_PLAIN_STRING = r'"[^"\\\x00-\x1F]*+"'
_PLAIN_MEMBER = f'"{_PLAIN_KEY}":(?:{_PLAIN_NUMBER}|{_PLAIN_STRING})'
_PLAIN_OBJECT = rf"\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+\}}"


def extract_fields(
    rows: DataFrame, json_col: str, /, *parent_keys: str, **fields: Column
) -> DataFrame:
    """Extract ``fields`` from the JSON text in ``json_col`` and add them as columns.

    Fields are read from the root object, or from the object nested under ``parent_keys``.
    """
    text = col(json_col)
    prefix_pattern = "".join(rf'\{{"{re.escape(key)}":' for key in parent_keys)
    plain_object = _extract_prefix(
        text, f"{prefix_pattern}({_PLAIN_OBJECT})" + r"\}" * len(parent_keys) + r"\z"
    )
    # The parser stops after the first complete value. To detect trailing content, parse
    # "[text,sentinel]" and check that the sentinel is the second element.
    sentinel = crc32(text.cast("binary"))
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    is_single_value = try_variant_get(_DOCUMENT, "$[1]", "bigint") == sentinel
    json_path = "$[0]" + "".join(f'["{key}"]' for key in parent_keys)
    # Use a generator to block predicate pushdown. With a regular projection, every filter on an
    # extracted field would parse the text again.
    field_columns = inline(
        array(struct(*[value.alias(name) for name, value in fields.items()]))
    )
    return (
        rows.withColumn(_PLAIN, plain_object)
        .withColumn(_DOCUMENT, try_parse_json(when(col(_PLAIN).isNull(), wrapped_json)))
        .withColumn(_DOCUMENT, when(is_single_value, col(_DOCUMENT)))
        .withColumn(_OBJECT, try_variant_get(_DOCUMENT, json_path, "variant"))
        .select(*rows.columns, field_columns)
    )


def is_valid() -> Column:
    """Check whether the entire text is a single valid JSON value."""
    return col(_PLAIN).isNotNull() | col(_DOCUMENT).isNotNull()


def has(key: str) -> Column:
    """Check whether the key exists, even if its value is null."""
    return coalesce(
        col(_PLAIN).contains(_key_prefix(key)), _get_member(key).isNotNull()
    )


def number(key: str) -> Column:
    """Return the value as a double if it is a JSON number in range. Numeric strings give null."""
    raw_value = coalesce(_substring_after_key(key), to_json(_get_member(key)))
    # Match before casting: a failed cast creates an exception, as costly as parsing many rows.
    return _extract_prefix(raw_value, "([-0-9][-+.0-9E]*+)").try_cast("double")


def integer(key: str) -> Column:
    """Return the value if it is a 64-bit integer literal with no fraction or exponent."""
    digits = _extract_prefix(_substring_after_key(key), "(-?[0-9]++)[,}]")
    return coalesce(digits.cast("bigint"), _get_member_if_type(key, "BIGINT"))


def string(key: str) -> Column:
    """Return the unescaped value if it is a JSON string."""
    plain_value = _extract_prefix(_substring_after_key(key), '"([^"]*+)"')
    return coalesce(plain_value, _get_member_if_type(key, "STRING"))


def member_types() -> Column:
    """Return the object's keys and their values' JSON types as an array of ``key, value`` structs.

    The result is null if the object does not exist.
    """
    json_object = coalesce(_OBJECT, try_parse_json(_PLAIN))
    members = try_variant_get(json_object, "$", "map<string, variant>")
    return map_entries(transform_values(members, lambda _, value: _json_type(value)))


def _key_prefix(key: str) -> Column:
    """Return the ``"key":`` delimiter, which only occurs before that key's value in plain JSON."""
    # Plain objects contain neither non-plain keys nor backslashes, so a backslash never matches.
    return lit(f'"{key}":' if re.fullmatch(_PLAIN_KEY, key) else "\\")


def _substring_after_key(key: str) -> Column:
    """Return the plain object's text after the key's last occurrence, or all of it if absent."""
    return call_function("substring_index", col(_PLAIN), _key_prefix(key), lit(-1))


def _extract_prefix(text: Column, pattern: str) -> Column:
    """Return the first capture group if ``pattern`` matches at the start of ``text``, else null."""
    return get(regexp_extract_all(text, lit(rf"\A{pattern}"), 1), 0)


def _get_member(key: str, data_type: str = "variant") -> Column:
    return try_variant_get(_OBJECT, f'$["{key}"]', data_type)


def _get_member_if_type(key: str, data_type: str) -> Column:
    return when(
        schema_of_variant(_get_member(key)) == data_type, _get_member(key, data_type)
    )


def _json_type(value: Column) -> Column:
    type_names = {"VOID": "null", "BOOLEAN": "boolean", "STRING": "string"}
    type_names |= {"ARRAY": "array", "OBJECT": "object"}
    lookup = create_map(*[lit(name) for pair in type_names.items() for name in pair])
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(lookup, spark_type), lit("number"))
