"""Map tables: heatmaps by grid cell and hourly snapshots of the live layer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, col, count, explode, lit, struct

from kerbflow.functions import clock, geo
from kerbflow.functions.clock import HOUR
from kerbflow.operators.frames import broadcast_lookup_if_small
from kerbflow.operators.readings import join_locations

# Tile side lengths, in micro-degrees.
ZOOM_LEVELS = (10_000, 50_000, 100_000, 500_000)


def heatmap(
    readings: DataFrame,
    locations: DataFrame,
    cell_degrees: float = 0.1,
    duration: str = "1 hour",
) -> DataFrame:
    """Compute the mean speed and vehicle count per grid cell and time window."""
    cells = locations.withColumns(geo.grid_cell(geo.cell_size(cell_degrees)))
    cell_readings = join_locations(
        readings,
        broadcast_lookup_if_small(cells.select("location_id", "cell_y", "cell_x")),
    )
    return cell_means(cell_readings, F.window("polled_at", duration))


def cell_means(df: DataFrame, window: Column) -> DataFrame:
    """Average readings by ``window``, ``cell_y`` and ``cell_x``. Supports streaming input."""
    return (
        df.groupBy(window, "cell_y", "cell_x")
        .agg(
            avg("speed").alias("avg_speed"),
            avg("vehicle_count").alias("avg_vehicle_count"),
            count("*").alias("n_readings"),
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def heatmap_zoom_levels(
    readings: DataFrame, locations: DataFrame, cell_sizes: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Roll up tiles by hour of day at several cell sizes, in one pass over the readings."""
    hourly_totals = readings.groupBy(
        "location_id", clock.hour_of_day("polled_at").alias("hour_of_day")
    ).agg(
        count("*").alias("n"),
        F.sum(col("speed").cast("double")).alias("speed"),
        F.sum(col("vehicle_count").cast("double")).alias("vehicles"),
    )
    return (
        join_locations(hourly_totals, locations)
        .withColumn("cell_size", explode(lit(list(cell_sizes))))
        .withColumns(geo.grid_cell(col("cell_size")))
        .groupBy("cell_size", "cell_y", "cell_x", "hour_of_day")
        .agg(
            count("*").alias("n_points"),
            F.sum("n").alias("n_readings"),
            (F.sum("speed") / F.sum("n")).alias("avg_speed"),
            (F.sum("vehicles") / F.sum("n")).alias("avg_vehicle_count"),
        )
    )


def heatmap_smoothed(
    readings: DataFrame, locations: DataFrame, cell_degrees: float = 0.01
) -> DataFrame:
    """Build a daily heatmap of mean speed per cell, smoothed with a 3x3 kernel.

    The weights are 4 for the centre cell, 2 for edge neighbours and 1 for diagonal neighbours.
    """
    cells = locations.withColumns(geo.grid_cell(geo.cell_size(cell_degrees)))
    daily_means = (
        join_locations(readings, cells)
        .groupBy(clock.utc_date("polled_at").alias("poll_date"), "cell_y", "cell_x")
        .agg(avg("speed").alias("speed"))
    )
    dy, dx = col("dy"), col("dx")
    weight = (2 - F.abs(dy)) * (2 - F.abs(dx))
    return (
        daily_means.withColumn("dy", explode(lit([-1, 0, 1])))
        .withColumn("dx", explode(lit([-1, 0, 1])))
        .withColumns({"cell_y": col("cell_y") + dy, "cell_x": col("cell_x") + dx})
        .groupBy("poll_date", "cell_y", "cell_x")
        .agg(
            bool_or((dy == 0) & (dx == 0)).alias("measured"),
            count("*").alias("n_cells"),
            (F.sum(weight * col("speed")) / F.sum(weight)).alias("smoothed_speed"),
        )
    )


def map_playback(history: DataFrame, visible_hours: int = 2) -> DataFrame:
    """Reconstruct the live map at each full hour, using only the readings landed by then."""
    first_frame = clock.ceil_to_period("polled_at", HOUR)
    frames = array(
        *[clock.shift(first_frame, hours * HOUR) for hours in range(visible_hours)]
    )
    reading = struct("polled_at", "response_id", "speed", "vehicle_count")
    return (
        history.withColumn("frame_at", explode(frames))
        .filter(col("landed_at") <= col("frame_at"))
        .groupBy("location_id", "frame_at")
        .agg(F.max(reading).alias("shown"))
        .select("frame_at", "location_id", "shown.*")
        .select(
            "frame_at",
            "location_id",
            "response_id",
            "polled_at",
            "speed",
            "vehicle_count",
        )
    )
