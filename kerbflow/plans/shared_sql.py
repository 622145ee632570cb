"""Common table expressions (CTEs) and helpers shared by the plans' SQL statements.

Each ``WITH_*`` constant opens a ``WITH`` clause. Timestamps are normalised to timezone-naive UTC so
that results do not depend on the connection's time zone.
"""


def utc(column: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def cell(degrees: str, cell_size: int | str) -> str:
    """Return SQL for the grid index of a latitude or longitude; cell size is in microdegrees."""
    return f"floor(round({degrees} * 1e6) / {cell_size})::BIGINT"


def distance_metres(left: str, right: str) -> str:
    """Return SQL for the haversine distance between two table aliases with ``lat`` and ``lon``."""
    return f"""(2 * 6371000 * asin(least(1, sqrt(sin(radians({right}.lat - {left}.lat) / 2) ** 2
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
        * sin(radians({right}.lon - {left}.lon) / 2) ** 2))))"""


def json_number(document: str, path: str) -> str:
    """Return SQL that extracts a JSON number as a double, or null for any other type."""
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract({document}, '{path}')::DOUBLE END"""


def json_integer(document: str, path: str) -> str:
    """Return SQL that extracts a 64-bit JSON integer literal, or null for any other value."""
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract({document}, '{path}') AS BIGINT) END"""


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts a JSON string, or null for any other type."""
    return f"""CASE WHEN json_type({document}, '{path}') = 'VARCHAR'
        THEN json_extract_string({document}, '{path}') END"""


def seeded_noise(salt: str, amplitude: int) -> str:
    """Return SQL for deterministic per-response noise, using seed 42."""
    hash_expr = f"('0x' || md5('42|{salt}|' || response_id)[:8])::BIGINT"
    return f"(mod({hash_expr}, {2 * amplitude + 1}) - {amplitude})"


def position(column: str) -> str:
    """Return SQL that parses a coordinates string into ``lat`` and ``lon``, null if malformed."""
    is_parseable = f"regexp_full_match({column}, '{DECIMAL_REGEX}, {DECIMAL_REGEX}')"
    return f"""CASE WHEN {is_parseable} THEN split_part({column}, ', ', 1)::DOUBLE END AS lat,
        CASE WHEN {is_parseable} THEN split_part({column}, ', ', 2)::DOUBLE END AS lon"""


DECIMAL_REGEX = r"-?\d+(?:\.\d+)?"
TIMESTAMP_REGEX = r"\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
HAS_VALID_COORDINATES = "abs(lat) <= 90 AND abs(lon) <= 180"
IS_TRUSTED = "travel_time > 0 AND confidence BETWEEN 0.5 AND 1"
POLL_ORDER_WINDOW = "(PARTITION BY location_id ORDER BY polled_at, response_id)"
PRIOR_ARRIVALS_WINDOW = """(PARTITION BY location_id ORDER BY landed_at, polled_at, response_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
VEHICLE_COUNT_ESTIMATE = (
    "CASE WHEN speed > 0 THEN trunc(free_flow_speed / speed * 20)::BIGINT ELSE 100 END"
)

_READINGS_CTES = f"""
history AS (
    SELECT * REPLACE ({utc("polled_at")} AS polled_at, {utc("landed_at")} AS landed_at)
    FROM reading_history),
readings AS (
    SELECT DISTINCT *, polled_at::DATE AS poll_date, date_trunc('hour', polled_at) AS hour_start,
        hour(polled_at)::INT AS hour_of_day, isodow(polled_at) <= 5 AS working_day,
        time_bucket(INTERVAL 5 MINUTE, polled_at) AS window_start
    FROM history),
located AS (SELECT * FROM readings JOIN locations USING (location_id)),
steps AS (
    SELECT *, lag(polled_at) OVER polls AS prev_polled_at, lag(speed) OVER polls AS prev_speed
    FROM readings WINDOW polls AS {POLL_ORDER_WINDOW})"""

_RESPONSES_CTES = f"""
requests AS (
    SELECT DISTINCT * REPLACE (
        {utc("coalesce(polled_at, landed_at)")} AS polled_at, {utc("landed_at")} AS landed_at),
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM responses),
parsed AS (
    SELECT *, {json_number("doc", "$.flowSegmentData.currentSpeed")} AS raw_speed,
        {json_number("doc", "$.flowSegmentData.freeFlowSpeed")} AS free_flow_speed,
        {json_integer("doc", "$.flowSegmentData.travelTime")} AS travel_time,
        {json_number("doc", "$.flowSegmentData.confidence")} AS confidence,
        CASE WHEN doc IS NULL THEN 'malformed_json'
            WHEN json_type(doc, '$.flowSegmentData.currentSpeed') IS NULL
                OR json_type(doc, '$.flowSegmentData.freeFlowSpeed') IS NULL THEN 'missing_field'
            WHEN raw_speed IS NULL OR (raw_speed > 0 AND free_flow_speed IS NULL) THEN 'bad_value'
        END AS reason
    FROM requests WHERE status_code = 200),
usable AS (SELECT * FROM parsed WHERE reason IS NULL),
exact AS (SELECT *, raw_speed AS speed, abs({VEHICLE_COUNT_ESTIMATE}) AS vehicle_count FROM usable),
noisy AS (
    SELECT *, raw_speed + if(raw_speed > 5, {seeded_noise("speed", 2)}, 0) AS speed,
        abs({VEHICLE_COUNT_ESTIMATE} + if(speed > 0, {seeded_noise("count", 3)}, 0)) AS vehicle_count
    FROM usable),
labelled AS (SELECT *, lat || ', ' || lon AS coordinates FROM locations)"""

WITH_READINGS = f"WITH RECURSIVE {_READINGS_CTES}"
WITH_RESPONSES = f"WITH {_RESPONSES_CTES}"
WITH_READINGS_AND_RESPONSES = f"WITH {_READINGS_CTES}, {_RESPONSES_CTES}"

_MERGED_COLUMNS = """response_id, location_id, polled_at, speed::DOUBLE AS speed,
    free_flow_speed::DOUBLE AS free_flow_speed, vehicle_count, travel_time, confidence, landed_at"""
WITH_MERGED = f"""{WITH_READINGS_AND_RESPONSES},
versions AS (
    SELECT {_MERGED_COLUMNS}, false AS incoming FROM readings
    UNION ALL SELECT {_MERGED_COLUMNS}, true FROM exact),
merged AS (
    SELECT * EXCLUDE (incoming), CASE WHEN NOT incoming THEN 'kept'
        WHEN count(*) OVER (PARTITION BY response_id) = 1 THEN 'inserted' ELSE 'updated'
        END AS merge_action
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC, incoming) = 1)"""

DECODED_MESSAGES_CTES = f"""
fields AS (
    SELECT message_id, {utc("enqueued_at")} AS enqueued_at, payload,
        CASE WHEN json_valid(payload) THEN payload END AS doc,
        {json_string("doc", "$.timestamp")} AS time_text,
        CASE WHEN regexp_full_match(time_text, '{TIMESTAMP_REGEX}')
            THEN try_cast(time_text AS TIMESTAMP) END AS "timestamp",
        {json_string("doc", "$.location_name")} AS location_name,
        {json_string("doc", "$.coordinates")} AS coordinates,
        {json_number("doc", "$.speed")} AS speed,
        {json_integer("doc", "$.vehicle_count")} AS vehicle_count
    FROM messages),
good AS (
    SELECT * FROM fields
    WHERE "timestamp" IS NOT NULL AND location_name IS NOT NULL AND coordinates IS NOT NULL
        AND speed IS NOT NULL AND vehicle_count IS NOT NULL),
firsts AS (
    SELECT * FROM good
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY enqueued_at, message_id) = 1),
counted AS (
    SELECT DISTINCT payload, "timestamp", location_name, coordinates, speed, vehicle_count
    FROM good WHERE {seconds_between('"timestamp"', "enqueued_at")} BETWEEN 0 AND 120)"""
WITH_MESSAGES = f"WITH {DECODED_MESSAGES_CTES}"

# Parses ``lines(line_id, file_name, line_text)`` into ``imports``, with an outcome for each row.
_CSV_FIELDS_REGEX = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * 5)
CSV_IMPORT_CTES = rf"""
matched AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r$', '') AS line,
        regexp_extract(line, '^{_CSV_FIELDS_REGEX}$', ['t', 'n', 'c', 's', 'v']) AS raw
    FROM lines),
split AS (
    SELECT *, [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN [raw.t, raw.n, raw.c, raw.s, raw.v]] AS f
    FROM matched),
judged AS (
    SELECT line_id, file_name, CASE
        WHEN coalesce(line, '') IN ('', 'timestamp,location_name,coordinates,speed,vehicle_count')
            THEN 'skipped'
        WHEN NOT coalesce(regexp_full_match(f[1], '{TIMESTAMP_REGEX}')
            AND try_cast(f[1] AS TIMESTAMP) IS NOT NULL AND f[2] <> ''
            AND regexp_full_match(f[3], '{DECIMAL_REGEX}, {DECIMAL_REGEX}')
            AND regexp_full_match(f[4], '{DECIMAL_REGEX}')
            AND regexp_full_match(f[5], '\d{{1,18}}'), false) THEN 'bad'
        WHEN line_id > min(line_id) OVER (PARTITION BY file_name, line) THEN 'repeat'
        ELSE 'imported' END AS outcome, f
    FROM split),
imports AS (
    SELECT line_id, file_name, outcome, f[1]::TIMESTAMP AS "timestamp", f[2] AS location_name,
        {position("f[3]")}, f[4]::DOUBLE AS speed, f[5]::BIGINT AS vehicle_count
    FROM (SELECT * REPLACE (CASE WHEN outcome = 'imported' THEN f END AS f) FROM judged))"""

# Finds connected components of ``nodes(node)``. ``links(a, b)`` must hold edges in both directions.
CONNECTED_COMPONENTS_CTES = """
reached(node, origin) AS (
    SELECT node, node FROM nodes
    UNION SELECT b, origin FROM reached JOIN links ON a = node WHERE origin < b),
components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node)"""
