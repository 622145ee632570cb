"""Strict line parsing for legacy CSV history files.

Spark's CSV reader repairs stray quotes and accepts numbers such as ``1e3`` or ``NaN``. In
manually appended or truncated files these indicate corruption, so each line is validated
against the exact record format instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

from kerbflow.functions.clock import TIMESTAMP_PATTERN
from kerbflow.functions.geo import DECIMAL_PATTERN
from kerbflow.schemas import READING_COLUMNS

HEADER = ",".join(READING_COLUMNS)

# Schema of a parsed line. location_name is last because it is the only field that can contain commas.
FIELD_TYPES = {
    "timestamp": "timestamp",
    "lat": "double",
    "lon": "double",
    "speed": "double",
    "vehicle_count": "bigint",
    "location_name": "string",
}

# RFC 4180 patterns for the five columns. Quoting is required for coordinates, otherwise optional.
_COLUMN_PATTERNS = {
    "timestamp": rf'(?<q1>"?)(?<time>{TIMESTAMP_PATTERN})\k<q1>',
    "location_name": r'(?:"(?<quoted>(?:[^"]++|"")++)"|(?<bare>[^",\r\n]++))',
    "coordinates": rf'"(?<lat>{DECIMAL_PATTERN}), (?<lon>{DECIMAL_PATTERN})"',
    "speed": rf'(?<q2>"?)(?<speed>{DECIMAL_PATTERN})\k<q2>',
    "vehicle_count": r'(?<q3>"?)(?<count>\d{1,18})\k<q3>',
}
_LINE_PATTERN = (
    r"\A" + ",".join(_COLUMN_PATTERNS[column] for column in READING_COLUMNS) + r"\z"
)
_FIELDS_REPLACEMENT = "${time},${lat},${lon},${speed},${count},${quoted}${bare}"


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (the line without its trailing carriage return), typed fields and ``kind``.

    ``kind`` is ``skipped`` for blanks and headers, ``reading`` for valid lines, otherwise ``bad``.
    """
    text, fields = col("text"), col("fields")
    unquoted = replace(
        regexp_replace(text, _LINE_PATTERN, _FIELDS_REPLACEMENT), lit('""'), lit('"')
    )
    raw_fields = when(text.rlike(_LINE_PATTERN), split(unquoted, ",", len(FIELD_TYPES)))
    typed_columns = {
        name: get(fields, index).try_cast(data_type)
        for index, (name, data_type) in enumerate(FIELD_TYPES.items())
    }
    kind = (
        when(is_blank_or_header(), "skipped")
        .when(col("timestamp").isNotNull(), "reading")
        .otherwise("bad")
    )
    return (
        lines.withColumn("text", regexp_replace("line_text", r"\r\z", ""))
        .withColumn("fields", raw_fields)
        .withColumns(typed_columns)
        .withColumn("kind", kind)
        .drop("fields")
    )


def is_blank_or_header() -> Column:
    """Return whether ``line_text`` is null, empty or a header."""
    return coalesce("line_text", lit("")).isin("", "\r", HEADER, HEADER + "\r")


def deduplicate_valid_lines(
    parsed_lines: DataFrame, order_column: str = "line_id"
) -> DataFrame:
    """Deduplicate valid lines within each file, keeping the first occurrence."""
    return (
        parsed_lines.filter(col("kind") == "reading")
        .groupBy("file_name", "text", *FIELD_TYPES)
        .agg(F.min(order_column).alias(order_column))
        .drop("text")
    )
