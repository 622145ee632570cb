"""Build the serving tables for the dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, unix_micros

from kerbflow.folder import Folder
from kerbflow.functions import clock, traffic
from kerbflow.jobs.loads import load_lake
from kerbflow.operators import congestion, incidents, maps, speeds, travel_times
from kerbflow.operators.frames import materialize_and_broadcast_if_small, union_by_name
from kerbflow.operators.readings import ORDER_BY_LOCATION, deduplicate_history
from kerbflow.session import cached, run_concurrently
from kerbflow.sinks.batch_log import BatchDirectories, write_parquet
from kerbflow.sinks.versioned import VersionedTable
from kerbflow.sources.landing import load_locations, scan_responses

ZOOM_TILES_SCHEMA = """
    cell_size int, cell_y bigint, cell_x bigint, hour_of_day int, n_points bigint,
    n_readings bigint, avg_speed double, avg_vehicle_count double
"""


class Dashboard:
    """The dashboard's serving tables.

    These are ``tiles``, ``heatmap``, ``congestion_alerts``, ``incident_alerts`` and
    ``reliability``. Each refresh publishes all five atomically to a numbered directory. The
    dashboard reads the latest one, so a failed refresh leaves the previous one in use.
    """

    def __init__(self, spark: SparkSession, folder: str, recent_span: int = clock.DAY):
        self.spark = spark
        self.refreshes = BatchDirectories(spark, folder)
        self.recent_span = recent_span

    def refresh(self, history: DataFrame, locations: DataFrame) -> None:
        """Rebuild all tables for the ``recent_span`` ending at the latest poll in ``history``.

        Travel times are computed over the full history.
        """
        refresh_id = self.refreshes.next_number()
        self.refreshes.publish(refresh_id, partial(self._write, history, locations))

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the latest refresh."""
        return self.spark.read.parquet((self.refreshes.newest() / table_name).path)

    def _write(
        self, history: DataFrame, locations: DataFrame, staging_dir: Folder
    ) -> None:
        # Lake rows carry denormalised location attributes; use those from `locations` instead.
        history = history.drop("location_name", "lat", "lon")
        # Collect the cutoff as a literal so that predicate pushdown can skip older files.
        latest_poll_micros = (
            history.agg(F.max(unix_micros("polled_at"))).first()[0] or 0
        )
        cutoff = clock.timestamp_literal(latest_poll_micros - self.recent_span)
        is_recent = col("polled_at") > cutoff
        lookback_start = clock.shift(cutoff, -traffic.DROP_MAX_GAP_S * clock.SECOND)

        with (
            cached(
                deduplicate_history(
                    history.filter(col("polled_at") > lookback_start), ORDER_BY_LOCATION
                )
            ) as readings_with_lookback,
            cached(
                speeds.travel_time_counts(
                    deduplicate_history(history, ORDER_BY_LOCATION)
                )
            ) as travel_time_counts,
        ):
            recent_readings = readings_with_lookback.filter(is_recent)
            tables = {
                "heatmap": maps.heatmap(recent_readings, locations),
                "congestion_alerts": congestion.congestion_alerts(
                    recent_readings, key="location_id"
                ),
                "incident_alerts": incidents.incident_alerts(
                    readings_with_lookback
                ).filter(is_recent),
                "reliability": speeds.travel_time_reliability(travel_time_counts),
            }
            alerts = tables["congestion_alerts"], tables["incident_alerts"]
            tables["tiles"] = _build_tiles(
                history, locations, travel_time_counts, recent_readings, *alerts
            )
            writes = [
                partial(write_parquet, df, (staging_dir / name).path)
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, *writes)


def run_dashboard_load(
    spark: SparkSession,
    locations_path: str,
    response_folder: str,
    lake_folder: str,
    dashboard_folder: str,
) -> None:
    """Ingest a folder of JSON Lines responses into the lake, then refresh the dashboard from it."""
    locations = load_locations(spark, locations_path)
    lake = load_lake(scan_responses(spark, response_folder), locations, lake_folder)
    Dashboard(spark, dashboard_folder).refresh(lake.read(), locations)


def write_zoom_tiles(
    readings: DataFrame, locations: DataFrame, path: str
) -> VersionedTable:
    """Write heatmap tiles partitioned by cell size, so reading a zoom level scans one partition."""
    table = VersionedTable(
        readings.sparkSession, path, ZOOM_TILES_SCHEMA, ["cell_size"]
    )
    table.replace(maps.heatmap_zoom_levels(readings, locations))
    return table


def _build_tiles(
    history: DataFrame,
    locations: DataFrame,
    travel_time_counts: DataFrame,
    recent_readings: DataFrame,
    congestion_alerts: DataFrame,
    incident_alerts: DataFrame,
) -> DataFrame:
    """Build one summary row per listed location, with its coordinates for the live map."""
    latest_reading = F.max(struct("polled_at", "response_id", "speed"))
    latest_by_location = (
        _get_latest_polls(history)
        .groupBy("location_id")
        .agg(
            latest_reading["polled_at"].alias("last_polled_at"),
            latest_reading["speed"].alias("last_speed"),
        )
    )
    events = union_by_name(
        recent_readings.select("location_id", "speed"),
        congestion_alerts.select("location_id", lit(True).alias("jam")),
        incident_alerts.select("location_id", lit(True).alias("drop")),
    )
    event_stats = events.groupBy("location_id").agg(
        count("speed").alias("n_recent"),
        avg("speed").alias("avg_speed"),
        count("jam").alias("n_congested"),
        count("drop").alias("n_drops"),
    )
    return (
        locations.join(latest_by_location, "location_id", "left")
        .join(event_stats, "location_id", "left")
        .join(
            travel_times.travel_time_summary(travel_time_counts), "location_id", "left"
        )
        .fillna(0, ["n_recent", "n_congested", "n_drops", "n_timed"])
    )


def _get_latest_polls(history: DataFrame) -> DataFrame:
    """Return the rows of each location's latest poll, avoiding the full sort of a struct max."""
    max_poll_times = history.groupBy("location_id").agg(F.max("polled_at").alias("end"))
    joined = history.join(
        materialize_and_broadcast_if_small(max_poll_times), "location_id"
    )
    return joined.filter(col("polled_at").eqNullSafe(col("end")))
