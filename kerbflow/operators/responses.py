"""Transform raw traffic service responses into validated readings.

The steps compose with ``DataFrame.transform``; :func:`deduplicate_and_parse` and :func:`enrich`
chain the common ones. Bodies are parsed before any shuffle to minimise shuffle size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    date_format,
    lit,
    raise_error,
    try_to_timestamp,
    when,
)

from kerbflow.functions import json_values, traffic
from kerbflow.functions.geo import format_coordinates
from kerbflow.operators.readings import join_locations
from kerbflow.schemas import READING_COLUMNS

# Response format: the success status code, the JSON key of the measurements object and its fields.
OK_STATUS = 200
SEGMENT_KEY = "flowSegmentData"
SPEED_KEY = "currentSpeed"
FREE_FLOW_KEY = "freeFlowSpeed"
TRAVEL_TIME_KEY = "travelTime"
CONFIDENCE_KEY = "confidence"

# Corrupt-record column for responses read from text. Null unless the line failed to parse.
DAMAGED_LINE = "damaged_line"

_SPEED_PARSERS = {"double": json_values.number, "bigint": json_values.integer}


def is_successful() -> Column:
    """Return whether the request succeeded. A null status counts as a failure."""
    return col("status_code").eqNullSafe(OK_STATUS)


def filter_status(responses: DataFrame) -> DataFrame:
    """Keep the successful responses. Failed ones are dropped silently, not quarantined."""
    return responses.filter(is_successful())


def fill_missing_poll_time(
    rows: DataFrame, default_time: Column | datetime | None = None
) -> DataFrame:
    """Fill a missing ``polled_at`` with ``default_time``, or else the batch's current timestamp."""
    poll_time = current_timestamp() if default_time is None else lit(default_time)
    if "polled_at" in rows.columns:
        poll_time = coalesce("polled_at", poll_time)
    return rows.withColumn("polled_at", poll_time)


def cast_timestamp(rows: DataFrame, column: str, strict: bool = True) -> DataFrame:
    """Cast a string column to timestamp. Invalid values raise if ``strict``, else become null."""
    value = try_to_timestamp(column)
    if strict:
        error_message = concat(
            lit(f"{column} is not a timestamp: "), col(column).cast("string")
        )
        is_invalid = value.isNull() & col(column).isNotNull()
        value = when(is_invalid, raise_error(error_message)).otherwise(value)
    return rows.withColumn(column, value)


def travel_fields(
    travel_time_key: str = TRAVEL_TIME_KEY, confidence_key: str = CONFIDENCE_KEY
) -> dict[str, Column]:
    """Return ``travel_time`` and ``confidence`` as extra fields to parse, each null if invalid."""
    return {
        "travel_time": json_values.integer(travel_time_key),
        "confidence": json_values.number(confidence_key),
    }


def parse_flow(
    responses: DataFrame, speed_type: str = "double", **extra_fields: Column
) -> DataFrame:
    """Replace ``body`` with ``raw_speed``, ``free_flow_speed``, ``extra_fields`` and ``reason``.

    ``reason`` is null for a valid body, and otherwise the first that applies of:

    * ``malformed_json``: the body is null, empty or not JSON;
    * ``missing_field``: one of the two speed keys is absent;
    * ``bad_value``: the speed is non-numeric, or is positive with a non-numeric free-flow speed.

    With ``speed_type="bigint"`` only integers count as numeric.
    """
    if speed_type not in _SPEED_PARSERS:
        raise ValueError(
            f"speed_type must be one of {list(_SPEED_PARSERS)}, not {speed_type!r}"
        )
    parse_speed = _SPEED_PARSERS[speed_type]
    parsed = json_values.extract_fields(
        responses,
        "body",
        SEGMENT_KEY,
        raw_speed=parse_speed(SPEED_KEY),
        free_flow_speed=parse_speed(FREE_FLOW_KEY),
        **extra_fields,
        is_json=json_values.is_valid(),
        has_speed=json_values.has(SPEED_KEY),
        has_free_flow=json_values.has(FREE_FLOW_KEY),
    )
    speed = col("raw_speed")
    reason = (
        when(~col("is_json"), "malformed_json")
        .when(~(col("has_speed") & col("has_free_flow")), "missing_field")
        .when(
            speed.isNull() | ((speed > 0) & col("free_flow_speed").isNull()),
            "bad_value",
        )
    )
    return parsed.withColumn("reason", reason).drop(
        "body", "is_json", "has_speed", "has_free_flow"
    )


def extract_flow_metrics(
    responses: DataFrame,
    travel_time_key: str = TRAVEL_TIME_KEY,
    confidence_key: str = CONFIDENCE_KEY,
) -> DataFrame:
    """Extract all four metrics from each successful response. Invalid values become null."""
    metrics = {
        "current_speed": json_values.number(SPEED_KEY),
        "free_flow_speed": json_values.number(FREE_FLOW_KEY),
        **travel_fields(travel_time_key, confidence_key),
    }
    parsed = json_values.extract_fields(
        filter_status(responses), "body", SEGMENT_KEY, **metrics
    )
    return parsed.select("response_id", "location_id", *metrics).distinct()


def deduplicate_and_parse(responses: DataFrame, **extra_fields: Column) -> DataFrame:
    """Parse and deduplicate successful responses, defaulting ``polled_at`` to ``landed_at``.

    Corrupt records are kept as ``malformed_json``, without an id.
    """
    keep_condition = is_successful()
    if DAMAGED_LINE in responses.columns:
        keep_condition |= col(DAMAGED_LINE).isNotNull()
    timestamped = fill_missing_poll_time(
        responses.filter(keep_condition), col("landed_at")
    )
    return parse_flow(timestamped, **extra_fields).drop("status_code").distinct()


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed responses into valid rows and rejected rows with their ``reason``."""
    is_valid = col("reason").isNull()
    return parsed.filter(is_valid).drop("reason"), parsed.filter(~is_valid)


def build_quarantine_records(rejects: DataFrame, locations: DataFrame) -> DataFrame:
    """Build a quarantine record for each rejected response. Unlisted locations get a null name."""
    return join_locations(rejects, locations, "left").select(
        "response_id", "polled_at", "location_id", "location_name", "reason"
    )


def jitter_speed(
    valid: DataFrame,
    seed: int = traffic.NOISE_SEED,
    amplitude: int = traffic.SPEED_NOISE,
    above: int = traffic.NOISE_SPEED_THRESHOLD,
) -> DataFrame:
    """Add ``speed``: ``raw_speed`` with deterministic noise."""
    noise = traffic.deterministic_noise(col("response_id"), seed, "speed", amplitude)
    return valid.withColumn(
        "speed", traffic.add_speed_noise(col("raw_speed"), noise, above)
    )


def estimate_vehicles(
    rows: DataFrame,
    scale: int = traffic.FREE_FLOW_VEHICLES,
    standstill: int = traffic.STANDSTILL_VEHICLES,
) -> DataFrame:
    """Add ``vehicle_count``, from ``speed`` and ``free_flow_speed``. It keeps the latter's sign."""
    estimate = traffic.estimate_vehicle_count(
        col("speed"), col("free_flow_speed"), scale, standstill
    )
    return rows.withColumn("vehicle_count", estimate)


def jitter_count(
    rows: DataFrame,
    seed: int = traffic.NOISE_SEED,
    amplitude: int = traffic.COUNT_NOISE,
) -> DataFrame:
    """Add deterministic noise to ``vehicle_count`` and make it non-negative."""
    noise = traffic.deterministic_noise(col("response_id"), seed, "count", amplitude)
    count = traffic.add_count_noise(col("vehicle_count"), col("speed"), noise)
    return rows.withColumn("vehicle_count", count)


def with_speed_and_vehicle_count(
    valid: DataFrame, noise_seed: int | None = None
) -> DataFrame:
    """Add the final ``speed`` and ``vehicle_count``, with noise only if a seed is given."""
    if noise_seed is None:
        estimated = estimate_vehicles(valid.withColumn("speed", col("raw_speed")))
        return estimated.withColumn("vehicle_count", F.abs("vehicle_count"))
    return jitter_count(estimate_vehicles(jitter_speed(valid, noise_seed)), noise_seed)


def with_coordinates(rows: DataFrame) -> DataFrame:
    """Add ``coordinates``: ``lat`` and ``lon`` formatted as a single string."""
    return rows.withColumn("coordinates", format_coordinates(col("lat"), col("lon")))


def enrich(
    valid: DataFrame, locations: DataFrame, noise_seed: int | None = None
) -> DataFrame:
    """Convert valid responses for listed locations into readings, keeping all their columns."""
    return with_speed_and_vehicle_count(
        join_locations(valid, with_coordinates(locations)), noise_seed
    )


def project_readings(enriched: DataFrame) -> DataFrame:
    """Select the five columns exposed to downstream consumers."""
    return enriched.withColumnRenamed("polled_at", "timestamp").select(*READING_COLUMNS)


def build_load_audit(enriched: DataFrame) -> DataFrame:
    """Count the readings per poll, labelled with the poll's time of day."""
    poll_counts = enriched.groupBy("polled_at").agg(F.count("*").alias("n_records"))
    time_of_day = date_format("polled_at", "HH:mm:ss").alias("clock")
    return poll_counts.select("polled_at", time_of_day, "n_records")
