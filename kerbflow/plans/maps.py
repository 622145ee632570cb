"""Queries for the dashboard and its maps."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.jobs.dashboard import Dashboard, run_dashboard_load, write_zoom_tiles
from kerbflow.operators import maps
from kerbflow.operators.readings import ORDER_BY_TIME, deduplicate_history
from kerbflow.plans.shared_sql import (
    IS_TRUSTED,
    POLL_ORDER_WINDOW,
    WITH_READINGS,
    WITH_RESPONSES,
    cell,
    seconds_between,
)
from kerbflow.session import new_workspace_path
from kerbflow.sources.tables import Tables
from kerbflow.streaming.replay import Feed, split_into_batches, land

HEATMAP_SQL = f"""{WITH_READINGS}
SELECT hour_start AS window_start, {cell("lat", 100_000)} AS cell_y,
    {cell("lon", 100_000)} AS cell_x, avg(speed) AS avg_speed,
    avg(vehicle_count) AS avg_vehicle_count, count(*) AS n_readings
FROM located GROUP BY ALL"""


def heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly average speed and vehicle count per 0.1-degree grid cell."""
    tables = Tables(spark, data_dir)
    return maps.heatmap(
        deduplicate_history(tables.history, ORDER_BY_TIME), tables.locations
    )


HEATMAP_ZOOM_LEVELS_SQL = f"""{WITH_READINGS},
zoomed AS (SELECT *, unnest([10000, 50000, 100000, 500000]) AS cell_size FROM located)
SELECT cell_size, {cell("lat", "cell_size")} AS cell_y, {cell("lon", "cell_size")} AS cell_x,
    hour_of_day, count(DISTINCT location_id) AS n_points, count(*) AS n_readings,
    avg(speed) AS avg_speed, avg(vehicle_count) AS avg_vehicle_count
FROM zoomed GROUP BY ALL"""


def heatmap_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write heatmap tiles by hour of day at four zoom levels and read them back."""
    tables = Tables(spark, data_dir)
    return write_zoom_tiles(
        tables.readings, tables.locations, new_workspace_path(spark, "tiles")
    ).read()


HEATMAP_SMOOTHED_SQL = f"""{WITH_READINGS},
cells AS (
    SELECT poll_date, {cell("lat", 10_000)} AS y, {cell("lon", 10_000)} AS x, avg(speed) AS speed
    FROM located GROUP BY ALL),
spread AS (
    SELECT *, unnest([x - 1, x, x + 1]) AS cell_x
    FROM (SELECT *, unnest([y - 1, y, y + 1]) AS cell_y FROM cells)),
weighted AS (SELECT *, if(cell_y = y, 2, 1) * if(cell_x = x, 2, 1) AS w FROM spread)
SELECT poll_date, cell_y, cell_x, max(w) = 4 AS measured, count(*) AS n_cells,
    sum(w * speed) / sum(w) AS smoothed_speed
FROM weighted GROUP BY ALL"""


def heatmap_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed daily speed heatmap that extends to adjacent cells with no location."""
    tables = Tables(spark, data_dir)
    return maps.heatmap_smoothed(tables.readings, tables.locations)


MAP_PLAYBACK_SQL = f"""{WITH_READINGS},
frames AS (SELECT *, hour_start + to_hours(unnest([0, 1, 2])) AS frame_at FROM readings)
SELECT frame_at, location_id, response_id, polled_at, speed, vehicle_count FROM frames
WHERE greatest(polled_at, landed_at) <= frame_at AND {seconds_between("polled_at", "frame_at")} < 7200
QUALIFY row_number() OVER (
    PARTITION BY frame_at, location_id ORDER BY polled_at DESC, response_id DESC) = 1"""


def map_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct hourly snapshots of the live map from the readings that had arrived by then."""
    return maps.map_playback(Tables(spark, data_dir).history)


# Builds one dashboard tile per listed location. Requires a ``steps`` CTE.
_TILES_CTES = f"""
marked AS (SELECT *, polled_at > max(polled_at) OVER () - INTERVAL 24 HOUR AS recent FROM steps),
jams AS (
    SELECT location_id FROM marked WHERE recent AND free_flow_speed > 0
    GROUP BY location_id, window_start HAVING sum(speed) * 2 < sum(free_flow_speed)),
tiles AS (
    SELECT l.location_id, location_name, max(polled_at) AS last_polled_at,
        last(speed ORDER BY polled_at, response_id) AS last_speed,
        count(*) FILTER (recent) AS n_recent, avg(speed) FILTER (recent) AS avg_speed,
        (SELECT count(*) FROM jams WHERE jams.location_id = l.location_id) AS n_congested,
        count(*) FILTER (recent AND prev_speed >= 30 AND speed * 100 <= prev_speed * 40
            AND {seconds_between("prev_polled_at", "polled_at")} <= 300) AS n_drops
    FROM locations l LEFT JOIN marked USING (location_id) GROUP BY l.location_id, location_name)"""
_TRAVEL_TIME_COLUMNS = (
    "n_timed",
    "avg_travel_time",
    "avg_confidence",
    "p95_travel_time",
)

DASHBOARD_REFRESH_SQL = f"{WITH_READINGS}, {_TILES_CTES} FROM tiles"


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all dashboard tables and return the summary tile for each location."""
    tables = Tables(spark, data_dir)
    dashboard = Dashboard(spark, new_workspace_path(spark, "dashboard"))
    dashboard.refresh(tables.history, tables.locations)
    return dashboard.read("tiles").drop("lat", "lon", *_TRAVEL_TIME_COLUMNS)


RESPONSES_TO_DASHBOARD_SQL = f"""{WITH_RESPONSES},
steps AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, polled_at) AS window_start,
        lag(polled_at) OVER polls AS prev_polled_at, lag(speed) OVER polls AS prev_speed
    FROM exact SEMI JOIN locations USING (location_id) WINDOW polls AS {POLL_ORDER_WINDOW}),
{_TILES_CTES},
timed AS (
    SELECT location_id, travel_time, confidence,
        100 * count(*) OVER (PARTITION BY location_id ORDER BY travel_time)
            >= 95 * count(*) OVER (PARTITION BY location_id) AS is_high
    FROM steps WHERE {IS_TRUSTED})
SELECT tiles.*, count(travel_time) AS n_timed, avg(travel_time) AS avg_travel_time,
    avg(confidence) AS avg_confidence, min(travel_time) FILTER (is_high) AS p95_travel_time
FROM tiles LEFT JOIN timed USING (location_id) GROUP BY ALL"""


def responses_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch of raw responses into the data lake and return the final dashboard tiles."""
    tables = Tables(spark, data_dir)
    workspace_dir = new_workspace_path(spark, "lake-dashboard")
    # Each refresh scans the whole lake, so the batch count must not grow with the data volume.
    feeds = [Feed(tables.responses, "landed_at")]
    batches = list(split_into_batches(feeds, stateful=False)) or [[tables.responses]]
    for batch_id, (responses_df,) in enumerate(batches):
        landing_dir = f"{workspace_dir}/landing/{batch_id}"
        land(responses_df, landing_dir, "json")
        run_dashboard_load(
            spark,
            tables.path("locations"),
            landing_dir,
            workspace_dir,
            f"{workspace_dir}/dashboard",
        )
    return (
        Dashboard(spark, f"{workspace_dir}/dashboard").read("tiles").drop("lat", "lon")
    )
