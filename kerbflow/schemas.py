"""Schemas for the input tables and the reading record that every load produces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import StructType

LOCATIONS = "location_id bigint, location_name string, lat double, lon double"

LOCATION_EDITS = """
    edit_id bigint, location_id bigint, edited_at timestamp, retired boolean,
    location_name string, lat double, lon double
"""

RESPONSES = """
    response_id bigint, location_id bigint, polled_at timestamp, status_code int, body string,
    landed_at timestamp
"""

READING_HISTORY = """
    response_id bigint, location_id bigint, polled_at timestamp, speed bigint,
    free_flow_speed bigint, vehicle_count bigint, travel_time bigint, confidence double,
    landed_at timestamp
"""

# Loads and all tables derived from a history preserve fractional speeds.
FRACTIONAL_HISTORY = READING_HISTORY.replace("speed bigint", "speed double")

POLL_LOOPS = "loop_id bigint, collector_id bigint, cadence_seconds int"

REQUEST_LOG = "response_id bigint, loop_id bigint"

MESSAGES = (
    "message_id bigint, enqueued_at timestamp, message_key string, payload string"
)

CSV_LINES = "line_id bigint, file_name string, line_text string"

INCIDENTS = """
    incident_id bigint, location_id bigint, started_at timestamp, cleared_at timestamp,
    reported_at timestamp, incident_kind string, note string
"""

# Consumer-facing reading schema, shared by the CSV history and message payloads.
READING = """
    timestamp timestamp, location_name string, coordinates string, speed double,
    vehicle_count bigint
"""
READING_COLUMNS = (
    "timestamp",
    "location_name",
    "coordinates",
    "speed",
    "vehicle_count",
)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast them to its types."""
    fields = StructType.fromDDL(schema).fields
    return df.select(*[col(field.name).cast(field.dataType) for field in fields])


def cast_to_integers(df: DataFrame, *columns: str) -> DataFrame:
    """Cast ``columns`` to bigint. Use for stored speeds whose source values were all integers."""
    return df.withColumns({column: col(column).cast("bigint") for column in columns})


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
