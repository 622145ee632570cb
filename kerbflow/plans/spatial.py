"""Spatial queries over neighbouring road points."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import spatial
from kerbflow.plans.shared_sql import (
    CONNECTED_COMPONENTS_CTES,
    POLL_ORDER_WINDOW,
    WITH_READINGS,
    cell,
    distance_metres,
    seconds_between,
)
from kerbflow.sources.tables import Tables

_NEARBY_PAIRS_CTE = f"""
near AS (
    SELECT p.location_id AS p, q.location_id AS q, {distance_metres("p", "q")} AS distance_m
    FROM locations p JOIN locations q ON {distance_metres("p", "q")} <= 1000)"""

NEIGHBOUR_CORRELATION_SQL = f"""{WITH_READINGS}, {_NEARBY_PAIRS_CTE},
hourly AS (SELECT location_id, hour_start, avg(speed) AS speed FROM readings GROUP BY ALL)
SELECT p AS location_a, q AS location_b, distance_m, count(*) AS n_hours,
    CASE WHEN min(a.speed) < max(a.speed) AND min(b.speed) < max(b.speed)
        THEN corr(a.speed, b.speed) END AS correlation
FROM near
JOIN hourly a ON a.location_id = p
JOIN hourly b ON b.location_id = q AND b.hour_start = a.hour_start
WHERE p < q GROUP BY ALL HAVING n_hours >= 24"""


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly speeds between road points within 1 km of each other."""
    tables = Tables(spark, data_dir)
    return spatial.neighbour_correlation(tables.readings, tables.locations)


CONGESTION_SPILLOVER_SQL = f"""{WITH_READINGS}, {_NEARBY_PAIRS_CTE},
onsets AS (
    SELECT location_id, response_id, polled_at FROM readings WHERE free_flow_speed > 0
    WINDOW polls AS {POLL_ORDER_WINDOW}
    QUALIFY speed * 2 < free_flow_speed AND lag(speed * 2 >= free_flow_speed) OVER polls
        AND polled_at <= lag(polled_at) OVER polls + INTERVAL 300 SECOND),
followed AS (
    SELECT p, q, s.response_id, min({seconds_between("s.polled_at", "t.polled_at")}) AS lag_seconds
    FROM near JOIN onsets s ON s.location_id = p JOIN onsets t ON t.location_id = q
    WHERE p <> q AND t.polled_at > s.polled_at AND t.polled_at <= s.polled_at + INTERVAL 600 SECOND
    GROUP BY ALL)
SELECT p AS source_id, q AS target_id,
    (SELECT count(*) FROM onsets WHERE location_id = p) AS n_onsets, count(*) AS n_followed,
    avg(lag_seconds) AS avg_lag_seconds
FROM followed GROUP BY p, q"""


def congestion_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a congestion onset is followed by one nearby within 10 minutes."""
    tables = Tables(spark, data_dir)
    return spatial.congestion_spillover(tables.history, tables.locations)


CONGESTION_ZONES_SQL = f"""{WITH_READINGS},
cells AS (
    SELECT hour_start, {cell("lat", 10_000)} AS y, {cell("lon", 10_000)} AS x, count(*) AS n,
        sum(speed) AS speed_sum, sum(free_flow_speed) AS free_flow_sum
    FROM located WHERE free_flow_speed > 0 GROUP BY ALL HAVING speed_sum * 2 < free_flow_sum),
nodes AS (SELECT *, row_number() OVER (ORDER BY hour_start, y, x) AS node FROM cells),
links AS (
    SELECT p.node AS a, q.node AS b FROM nodes p JOIN nodes q USING (hour_start)
    WHERE abs(p.y - q.y) <= 1 AND abs(p.x - q.x) <= 1),
{CONNECTED_COMPONENTS_CTES}
SELECT hour_start, first(y ORDER BY y, x) AS cell_y, first(x ORDER BY y, x) AS cell_x,
    count(*) AS n_cells, sum(n)::BIGINT AS n_readings,
    sum(speed_sum) / sum(free_flow_sum) AS speed_ratio
FROM nodes JOIN components USING (node) GROUP BY hour_start, component"""


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent congested heatmap cells into zones for each hour."""
    tables = Tables(spark, data_dir)
    return spatial.find_congestion_zones(tables.readings, tables.locations)


JAM_TRACKING_SQL = f"""{WITH_READINGS}, {_NEARBY_PAIRS_CTE},
nodes AS (
    SELECT location_id, hour_start, row_number() OVER (ORDER BY hour_start, location_id) AS node
    FROM located WHERE free_flow_speed > 0
    GROUP BY location_id, hour_start HAVING sum(speed) * 2 < sum(free_flow_speed)),
links AS (
    SELECT m.node AS a, n.node AS b
    FROM near JOIN nodes m ON m.location_id = p JOIN nodes n ON n.location_id = q
    WHERE distance_m <= 600 AND abs({seconds_between("m.hour_start", "n.hour_start")}) <= 3600),
{CONNECTED_COMPONENTS_CTES}
SELECT min(hour_start) AS first_hour, arg_min(location_id, node) AS origin_id,
    max(hour_start) AS last_hour, count(DISTINCT location_id) AS n_points,
    count(*) AS n_point_hours
FROM nodes JOIN components USING (node) GROUP BY component"""


def jam_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track jams across road points and hours, returning each jam's origin and time span."""
    tables = Tables(spark, data_dir)
    return spatial.track_jams(tables.readings, tables.locations)


INCIDENT_HOTSPOTS_SQL = f"""WITH RECURSIVE {_NEARBY_PAIRS_CTE},
points AS (
    SELECT location_id, count(*) AS n_reports FROM incidents JOIN locations USING (location_id)
    GROUP BY ALL),
around AS (
    SELECT p, q, n_reports FROM near JOIN points ON location_id = q
    WHERE distance_m <= 500 AND p IN (SELECT location_id FROM points)),
nodes AS (SELECT p AS node FROM around GROUP BY p HAVING sum(n_reports) >= 10),
links AS (SELECT p AS a, q AS b FROM around WHERE p IN (FROM nodes) AND q IN (FROM nodes)),
{CONNECTED_COMPONENTS_CTES}
SELECT location_id, points.n_reports,
    CASE WHEN bool_or(node = p) THEN 'core' WHEN count(node) > 0 THEN 'border' ELSE 'isolated' END
        AS role,
    min(component) AS hotspot_id
FROM points JOIN around ON p = location_id LEFT JOIN components ON node = q GROUP BY ALL"""


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incident hotspots by density-based clustering of incident reports."""
    tables = Tables(spark, data_dir)
    return spatial.find_incident_hotspots(tables.incidents, tables.locations)
