"""Queries on the locations table."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.jobs.location_list import LocationList
from kerbflow.operators import locations
from kerbflow.plans import shared_sql as sql
from kerbflow.plans.shared_sql import WITH_MESSAGES, WITH_READINGS
from kerbflow.session import new_workspace_path
from kerbflow.sources.tables import Tables

LOCATION_MERGE_SQL = """WITH
deciding AS (
    SELECT * FROM location_edits
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT location_id, location_name, lat, lon, edit_id FROM deciding WHERE NOT retired
UNION ALL SELECT *, NULL FROM locations ANTI JOIN deciding USING (location_id)"""


def location_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations after applying all additions, renames, moves and retirements."""
    tables = Tables(spark, data_dir)
    location_list = LocationList(spark, new_workspace_path(spark, "location-list"))
    location_list.initialise(tables.locations)
    location_list.apply(tables.location_edits)
    return location_list.read()


READINGS_LOCATION_ASOF_SQL = f"""{WITH_READINGS}
SELECT response_id, r.location_id, polled_at,
    CASE WHEN retired THEN 'retired' WHEN NOT retired THEN 'edited'
        WHEN l.location_id IS NULL THEN 'unlisted' ELSE 'original' END AS entry_state,
    CASE WHEN retired IS NULL THEN l.location_name WHEN NOT retired THEN e.location_name END
        AS location_name,
    CASE WHEN retired IS NULL THEN l.lat WHEN NOT retired THEN e.lat END AS lat,
    CASE WHEN retired IS NULL THEN l.lon WHEN NOT retired THEN e.lon END AS lon
FROM readings r
LEFT JOIN locations l ON l.location_id = r.location_id
LEFT JOIN location_edits e ON e.location_id = r.location_id AND {sql.utc("edited_at")} <= polled_at
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY edited_at DESC, edit_id DESC) = 1"""


def readings_location_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored reading to its location's name and coordinates as of the poll time."""
    tables = Tables(spark, data_dir)
    return locations.join_locations_as_of(
        tables.history, tables.locations, tables.location_edits
    )


MESSAGE_LOCATION_MATCHING_SQL = f"""{WITH_MESSAGES},
texts AS (
    SELECT coordinates, count(*) AS n_messages, {sql.position("coordinates")}
    FROM fields WHERE coordinates IS NOT NULL GROUP BY coordinates),
nearest AS (
    SELECT coordinates, location_id, round({sql.distance_metres("t", "l")})::BIGINT AS distance_m
    FROM (FROM texts WHERE {sql.HAS_VALID_COORDINATES}) t JOIN locations l ON {sql.distance_metres("t", "l")} <= 100
    QUALIFY row_number() OVER (PARTITION BY coordinates ORDER BY distance_m, location_id) = 1)
SELECT coordinates, n_messages, location_id, distance_m
FROM texts LEFT JOIN nearest USING (coordinates)"""


def message_location_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match distinct message coordinates to the nearest location within 100 m."""
    tables = Tables(spark, data_dir)
    return locations.match_message_locations(tables.messages, tables.locations)


DUPLICATE_LOCATIONS_SQL = f"""WITH RECURSIVE
nodes AS (SELECT location_id AS node, lat, lon FROM locations),
links AS (
    SELECT p.node AS a, q.node AS b FROM nodes p JOIN nodes q ON {sql.distance_metres("p", "q")} <= 50),
{sql.CONNECTED_COMPONENTS_CTES}
SELECT node AS location_id, component AS group_id,
    count(*) OVER (PARTITION BY component) AS group_size
FROM components"""


def duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate locations that are close enough to share a single poll."""
    return locations.find_duplicate_locations(Tables(spark, data_dir).locations)
