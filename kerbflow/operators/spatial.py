"""Spatial analysis of how traffic at one location relates to traffic at nearby locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    least,
    lit,
    size,
    stack,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from kerbflow.functions import clock, geo
from kerbflow.functions.clock import HOUR, SECOND
from kerbflow.functions.traffic import is_congested
from kerbflow.operators.components import assign_node_ids, with_components
from kerbflow.operators.congestion import find_congestion_onsets
from kerbflow.operators.frames import union_by_name, sum_columns, with_group_totals
from kerbflow.operators.proximity import (
    clique_cell,
    with_proximity_components,
    proximity_join,
    find_nearby_pairs,
)
from kerbflow.operators.readings import (
    flow_totals,
    join_locations,
    poll_hour,
    speed_ratio,
)
from kerbflow.operators.timeline import aggregate_as_of
from kerbflow.session import checkpoint

# (dy, dx) offsets to four of a cell's eight neighbours. Symmetry covers the other four.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def neighbour_correlation(
    readings: DataFrame,
    locations: DataFrame,
    radius_m: float = 1000,
    min_hours: int = 24,
) -> DataFrame:
    """Compute the Pearson correlation of hourly speeds for point pairs within ``radius_m``.

    Hourly speeds are packed into one array per point and day, so each pair is joined once per
    day instead of once per hour.
    """
    hour = col("hour_of_day")
    hourly_speeds = array(*[avg(when(hour == h, col("speed"))) for h in range(24)])
    speeds_by_day = checkpoint(
        readings.withColumn("hour_of_day", clock.hour_of_day("polled_at"))
        .groupBy("location_id", clock.utc_date("polled_at").alias("day"))
        .agg(hourly_speeds.alias("speeds"))
    )
    eligible_locations = (
        speeds_by_day.groupBy("location_id")
        .agg(F.sum(size(array_compact("speeds"))).alias("hours"))
        .filter(col("hours") >= min_hours)
    )
    points = _select_positions(locations).join(
        eligible_locations, "location_id", "semi"
    )
    ids = "a.location_id", "b.location_id"
    pairs = find_nearby_pairs(points, radius_m).select(
        least(*ids).alias("location_a"),
        greatest(*ids).alias("location_b"),
        "distance_m",
    )

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        pairs.join(speeds_by_day.toDF("location_a", "day", "a"), "location_a")
        .join(speeds_by_day.toDF("location_b", "day", "b"), ["location_b", "day"])
        .select("location_a", "location_b", "distance_m", inline(arrays_zip("a", "b")))
        .dropna(subset=["a", "b"])
        .groupBy("location_a", "location_b")
        .agg(
            F.min("distance_m").alias("distance_m"),
            count("*").alias("n_hours"),
            when(has_variance("a") & has_variance("b"), pearson).alias("correlation"),
        )
        .filter(col("n_hours") >= min_hours)
    )


def congestion_spillover(
    history: DataFrame,
    locations: DataFrame,
    radius_m: float = 1000,
    max_lag_s: int = 600,
) -> DataFrame:
    """Measure how often, and how soon, congestion at a point is followed by congestion nearby.

    Points are joined only for the ``max_lag_s`` periods in or just after which both have an
    onset. An as-of lookup then finds the neighbour's next onset for each source onset, which
    avoids a pairwise join of onsets.
    """
    max_lag = max_lag_s * SECOND
    onsets = checkpoint(find_congestion_onsets(history))
    period = clock.period_index("polled_at", max_lag).alias("period")
    spans = onsets.groupBy("location_id", period).agg(
        F.min("polled_at").alias("first"), F.max("polled_at").alias("last")
    )
    candidate_pairs = (
        find_nearby_pairs(
            join_locations(spans, _select_positions(locations)), radius_m, col("period")
        )
        .select(stack(lit(2), "a", "b", "b", "a").alias("source", "target"))
        .filter(
            "source.location_id != target.location_id and source.first < target.last"
        )
        .filter(clock.elapsed_micros("source.last", "target.first") <= max_lag)
        .select("source.location_id", "source.period", "target.location_id")
        .toDF("source_id", "period", "target_id")
    )
    source_onsets = onsets.toDF("row_id", "source_id", "at")
    onset_counts = source_onsets.groupBy("source_id").agg(count("*").alias("n_onsets"))
    probes = source_onsets.withColumn("period", clock.period_index("at", max_lag))
    probes = checkpoint(
        probes.join(candidate_pairs, ["source_id", "period"]).drop("period")
    )
    target_onsets = onsets.toDF("row_id", "target_id", "at").withColumn(
        "onset", col("at")
    )
    lag = clock.elapsed_micros("at", "later_onset")
    return (
        aggregate_as_of(probes, target_onsets, ["target_id"], later={"onset": F.min})
        .filter(lag <= max_lag)
        .groupBy("source_id", "target_id")
        .agg(
            count("*").alias("n_followed"), (avg(lag) / SECOND).alias("avg_lag_seconds")
        )
        .join(onset_counts, "source_id")
        .select("source_id", "target_id", "n_onsets", "n_followed", "avg_lag_seconds")
    )


def find_congestion_zones(
    readings: DataFrame, locations: DataFrame, cell_degrees: float = 0.01
) -> DataFrame:
    """Merge adjacent grid cells that are congested in the same hour into zones."""
    cell_key = ["hour_start", "cell_y", "cell_x"]
    cells = locations.withColumns(geo.grid_cell(geo.cell_size(cell_degrees)))
    totals = flow_totals(
        join_locations(readings, cells), poll_hour(), "cell_y", "cell_x"
    )
    congested = assign_node_ids(totals.filter(is_congested()), *cell_key)

    neighbours = [
        struct(
            (col("cell_y") + dy).alias("cell_y"), (col("cell_x") + dx).alias("cell_x")
        )
        for dy, dx in _FORWARD_NEIGHBOURS
    ]
    edges = congested.select(
        col("node").alias("a"), "hour_start", inline(array(*neighbours))
    ).join(congested.select(col("node").alias("b"), *cell_key), cell_key)

    # Node IDs increase with the cell key, so a component's ID is the node ID of its first cell.
    is_first = col("node") == col("component")
    return (
        with_components(congested, edges)
        .groupBy("component")
        .agg(
            *[F.max(when(is_first, col(column))).alias(column) for column in cell_key],
            count("*").alias("n_cells"),
            *sum_columns("n_readings", "speed", "free_flow_speed"),
        )
        .select(*cell_key, "n_cells", "n_readings", speed_ratio())
    )


def track_jams(
    readings: DataFrame, locations: DataFrame, radius_m: float = 600
) -> DataFrame:
    """Cluster congested point-hours that are close in space and time, returning one row per jam."""
    congested = flow_totals(readings, "location_id", poll_hour()).filter(is_congested())
    point_hours = join_locations(congested, locations).select(
        "location_id", "hour_start", "lat", "lon"
    )
    members = with_proximity_components(
        point_hours, radius_m, step=clock.period_index("hour_start", HOUR)
    )
    point_spans = members.groupBy("component", "location_id").agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        count("*").alias("n_point_hours"),
    )
    origin = struct("first_hour", col("location_id").alias("origin_id"))
    return (
        point_spans.groupBy("component")
        .agg(
            F.min(origin).alias("origin"),
            F.max("last_hour").alias("last_hour"),
            count("*").alias("n_points"),
            *sum_columns("n_point_hours"),
        )
        .select("origin.*", "last_hour", "n_points", "n_point_hours")
    )


def find_incident_hotspots(
    incidents: DataFrame,
    locations: DataFrame,
    radius_m: float = 500,
    min_reports: int = 10,
) -> DataFrame:
    """Find hotspots by density-based clustering (DBSCAN) of points weighted by report count.

    All points in a clique cell with enough reports are core points and need no neighbour search.
    The other cells hold fewer than ``min_reports`` points each, so their search cost is linear.
    """
    report_counts = incidents.groupBy("location_id").agg(count("*").alias("n_reports"))
    points = checkpoint(join_locations(report_counts, _select_positions(locations)))
    cell_points = with_group_totals(
        points.withColumn("cell", clique_cell(radius_m)),
        "cell",
        F.sum("n_reports").alias("around"),
    )

    is_core = col("around") >= min_reports
    pairs = checkpoint(
        proximity_join(
            _select_positions(cell_points.filter(~is_core)), points, radius_m
        )
    )
    densities = pairs.groupBy("a").agg(F.sum("b.n_reports").alias("around"))
    core_points = union_by_name(cell_points, densities.select("a.*", "around")).filter(
        is_core
    )

    clustered = with_proximity_components(_select_positions(core_points), radius_m)
    labelled = with_group_totals(
        clustered, "component", F.min("location_id").alias("hotspot_id")
    )
    core_labels = checkpoint(labelled.select("location_id", "hotspot_id"))
    core_neighbours = pairs.join(
        core_labels, col("b.location_id") == col("location_id")
    )
    assignments = union_by_name(
        points.select("location_id", "n_reports"),
        core_labels.withColumn("core", lit(True)),
        core_neighbours.select("a.location_id", "hotspot_id"),
    )
    hotspot = F.min("hotspot_id")
    role = (
        when(F.max("core"), "core")
        .when(hotspot.isNotNull(), "border")
        .otherwise("isolated")
    )
    return assignments.groupBy("location_id").agg(
        F.max("n_reports").alias("n_reports"),
        role.alias("role"),
        hotspot.alias("hotspot_id"),
    )


def _select_positions(points: DataFrame) -> DataFrame:
    return points.select("location_id", "lat", "lon")
