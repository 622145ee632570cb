"""Ingestion steps from raw responses to readings, exposed individually for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.functions import json_values
from kerbflow.functions.traffic import NOISE_SEED
from kerbflow.operators import messages, readings
from kerbflow.operators import responses as steps
from kerbflow.plans import shared_sql as sql
from kerbflow.plans.shared_sql import WITH_MESSAGES, WITH_RESPONSES
from kerbflow.schemas import READING_COLUMNS
from kerbflow.sources import landing
from kerbflow.sources.tables import Tables

LOCATION_TABLE_SQL = "SELECT location_id, location_name, lat, lon FROM locations"


def location_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monitored locations."""
    return landing.load_locations(spark, Tables(spark, data_dir).path("locations"))


SCAN_RESPONSES_SQL = f"""
SELECT response_id, location_id, {sql.utc("polled_at")} AS polled_at, status_code, body,
    {sql.utc("landed_at")} AS landed_at
FROM responses"""


def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw landed responses, including duplicates."""
    return landing.scan_responses(
        spark, Tables(spark, data_dir).path("responses"), "parquet"
    )


FILTER_STATUS_SQL = f"{SCAN_RESPONSES_SQL} WHERE status_code = 200"


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed responses with HTTP status 200."""
    return steps.filter_status(scan_responses(spark, data_dir))


STAMP_BATCH_SQL = (
    f"{WITH_RESPONSES} SELECT response_id, location_id, polled_at FROM requests"
)


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's poll time, falling back to ``landed_at`` when it is missing."""
    filled_df = steps.fill_missing_poll_time(
        Tables(spark, data_dir).responses, col("landed_at")
    )
    return filled_df.select(*readings.DEDUP_KEYS).distinct()


CAST_TIMESTAMP_SQL = f"""{WITH_MESSAGES}
SELECT message_id, try_cast(time_text AS TIMESTAMP) AS "timestamp" FROM fields"""


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp in each message payload, returning null if it is missing or invalid."""
    extracted_df = json_values.extract_fields(
        Tables(spark, data_dir).messages,
        "payload",
        timestamp=json_values.string("timestamp"),
    )
    return steps.cast_timestamp(extracted_df, "timestamp", strict=False).select(
        "message_id", "timestamp"
    )


PARSE_FLOW_SQL = f"""{WITH_RESPONSES}
SELECT response_id, raw_speed, free_flow_speed, reason FROM parsed"""


def parse_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse current and free-flow speeds from successful responses, with any rejection reason."""
    parsed_df = steps.deduplicate_and_parse(Tables(spark, data_dir).responses)
    return parsed_df.select("response_id", "raw_speed", "free_flow_speed", "reason")


FLOW_METRICS_SQL = f"""{WITH_RESPONSES}
SELECT response_id, location_id, raw_speed AS current_speed, free_flow_speed,
    {sql.json_integer("doc", "$.flowSegmentData.travelTime")} AS travel_time,
    {sql.json_number("doc", "$.flowSegmentData.confidence")} AS confidence
FROM parsed"""


def flow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract speed, free-flow speed, travel time and confidence from each successful response."""
    return steps.extract_flow_metrics(Tables(spark, data_dir).responses)


SPLIT_REJECTS_SQL = f"""{WITH_RESPONSES}
SELECT response_id, polled_at, location_id, location_name, reason
FROM parsed LEFT JOIN locations USING (location_id) WHERE reason IS NOT NULL"""


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful responses that fail validation, with location and rejection reason."""
    tables = Tables(spark, data_dir)
    _, rejected_df = steps.split_rejects(steps.deduplicate_and_parse(tables.responses))
    return steps.build_quarantine_records(rejected_df, tables.locations)


JOIN_LOCATIONS_SQL = f"""{WITH_RESPONSES}
SELECT location_id, response_id, location_name, lat, lon
FROM requests JOIN locations USING (location_id)"""


def join_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response to its location name and coordinates, dropping unlisted locations."""
    tables = Tables(spark, data_dir)
    requests_df = tables.responses.select("location_id", "response_id").distinct()
    return readings.join_locations(requests_df, tables.locations)


LABEL_COORDINATES_SQL = f"{WITH_RESPONSES} SELECT * FROM labelled"


def label_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with the ``coordinates`` string used in readings."""
    return steps.with_coordinates(Tables(spark, data_dir).locations)


JITTER_SPEED_SQL = f"{WITH_RESPONSES} SELECT response_id, raw_speed, speed FROM noisy"


def jitter_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid response's speed before and after jitter."""
    return steps.jitter_speed(_load_valid_responses(spark, data_dir)).select(
        "response_id", "raw_speed", "speed"
    )


ESTIMATE_VEHICLES_SQL = f"""{WITH_RESPONSES}
SELECT response_id, speed, free_flow_speed, {sql.VEHICLE_COUNT_ESTIMATE} AS vehicle_count FROM noisy"""


def estimate_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicle counts from jittered speeds, before count jitter is applied."""
    estimated_df = steps.estimate_vehicles(
        steps.jitter_speed(_load_valid_responses(spark, data_dir))
    )
    return estimated_df.select(
        "response_id", "speed", "free_flow_speed", "vehicle_count"
    )


JITTER_COUNT_SQL = f"""{WITH_RESPONSES}
SELECT response_id, speed, {sql.VEHICLE_COUNT_ESTIMATE} AS raw_count, vehicle_count FROM noisy"""


def jitter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle count before and after jitter."""
    estimated_df = estimate_vehicles(spark, data_dir).withColumn(
        "raw_count", col("vehicle_count")
    )
    jittered_df = steps.jitter_count(estimated_df)
    return jittered_df.select("response_id", "speed", "raw_count", "vehicle_count")


JITTER_READINGS_SQL = f"""{WITH_RESPONSES}
SELECT response_id, raw_speed, free_flow_speed, speed, vehicle_count FROM noisy"""


def jitter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speeds and vehicle counts with deterministic jitter, alongside the raw speeds."""
    jittered_df = steps.with_speed_and_vehicle_count(
        _load_valid_responses(spark, data_dir), NOISE_SEED
    )
    return jittered_df.select(
        "response_id", "raw_speed", "free_flow_speed", "speed", "vehicle_count"
    )


PROJECT_READINGS_SQL = f"""{WITH_RESPONSES}
SELECT polled_at AS "timestamp", location_name, coordinates, speed, vehicle_count
FROM noisy JOIN labelled USING (location_id)"""


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project readings to the five-column output schema written by the load jobs."""
    return steps.project_readings(_load_enriched_readings(spark, data_dir))


LOAD_AUDIT_SQL = f"""{WITH_RESPONSES}
SELECT polled_at, strftime(polled_at, '%H:%M:%S') AS clock, count(*) AS n_records
FROM usable JOIN locations USING (location_id) GROUP BY polled_at"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings produced by each poll."""
    return steps.build_load_audit(_load_enriched_readings(spark, data_dir))


JSON_MESSAGES_SQL = f"""{WITH_RESPONSES}
SELECT response_id AS message_id, location_name AS message_key, polled_at AS "timestamp",
    location_name, coordinates, speed, vehicle_count
FROM noisy JOIN labelled USING (location_id)"""


def json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip readings through keyed JSON messages to show what a consumer receives."""
    decoded_df = messages.decode_messages(
        messages.encode_messages(_load_enriched_readings(spark, data_dir))
    )
    return decoded_df.select("message_id", "message_key", *READING_COLUMNS)


def _load_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df, _ = steps.split_rejects(
        steps.deduplicate_and_parse(Tables(spark, data_dir).responses)
    )
    return valid_df


def _load_enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.enrich(
        _load_valid_responses(spark, data_dir),
        Tables(spark, data_dir).locations,
        NOISE_SEED,
    )
