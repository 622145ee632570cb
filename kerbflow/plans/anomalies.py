"""Queries on accidents and other traffic anomalies in the stored history."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import baselines, incidents
from kerbflow.plans.shared_sql import (
    CONNECTED_COMPONENTS_CTES,
    WITH_READINGS,
    seconds_between,
    utc,
)
from kerbflow.session import checkpoint
from kerbflow.sources.tables import Tables

INCIDENT_ALERTS_SQL = f"""{WITH_READINGS}
SELECT response_id, location_id, polled_at, speed, prev_polled_at, prev_speed FROM steps
WHERE prev_speed >= 30 AND speed * 100 <= prev_speed * 40
    AND {seconds_between("prev_polled_at", "polled_at")} <= 300"""


def incident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible accidents from sudden speed drops between a point's consecutive readings."""
    return incidents.incident_alerts(Tables(spark, data_dir).history)


ALERT_THRESHOLD_SWEEP_SQL = f"""{WITH_READINGS},
settings AS (
    SELECT *, unnest([30, 40, 50, 60]) AS keep_pct FROM (SELECT unnest([20, 30, 40]) AS min_prev))
SELECT min_prev, keep_pct, count(DISTINCT response_id) AS n_alerts,
    count(DISTINCT response_id) FILTER (incident_id IS NOT NULL) AS n_true,
    count(DISTINCT incident_id) AS n_detected, n_true / nullif(n_alerts, 0) AS alert_precision,
    count(DISTINCT incident_id) / (SELECT nullif(count(location_id), 0) FROM incidents)
        AS alert_recall
FROM settings
LEFT JOIN steps s ON prev_speed >= min_prev AND speed * 100 <= prev_speed * keep_pct
    AND {seconds_between("prev_polled_at", "polled_at")} <= 300
LEFT JOIN incidents i ON i.location_id = s.location_id
    AND {seconds_between("started_at", "polled_at")} BETWEEN -120 AND 600
GROUP BY min_prev, keep_pct"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision and recall against reported incidents for twelve threshold pairs."""
    tables = Tables(spark, data_dir)
    return incidents.alert_threshold_sweep(tables.history, tables.incidents)


ALERT_LEAD_TIMES_SQL = f"""
SELECT incident_id, i.location_id, min(polled_at) AS alerted_at,
    {seconds_between("alerted_at", "reported_at")} AS lead_seconds
FROM incidents i LEFT JOIN ({INCIDENT_ALERTS_SQL}) a
    ON a.location_id = i.location_id AND {seconds_between("started_at", "polled_at")} BETWEEN -120 AND 600
GROUP BY incident_id, i.location_id, reported_at"""


def alert_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time from each incident's first alert to the operator's report."""
    alerts = checkpoint(incident_alerts(spark, data_dir))
    return incidents.alert_lead_times(alerts, Tables(spark, data_dir).incidents)


_INCIDENT_SPANS_CTE = f"""
spans AS (
    SELECT incident_id, location_id, {utc("reported_at")} AS reported_at,
        {utc("started_at")} AS t0,
        {utc("if(cleared_at > started_at, cleared_at, started_at + INTERVAL 30 MINUTE)")} AS t1,
        coalesce(nullif(lower(trim(incident_kind, ' ')), ''), 'unknown') AS incident_kind
    FROM incidents)"""

INCIDENT_EVENTS_SQL = f"""WITH RECURSIVE {_INCIDENT_SPANS_CTE},
nodes AS (SELECT *, row_number() OVER (ORDER BY t0, incident_id) AS node FROM spans),
links AS (
    SELECT p.node AS a, q.node AS b FROM nodes p JOIN nodes q USING (location_id)
    WHERE p.t0 < q.t1 AND q.t0 < p.t1),
{CONNECTED_COMPONENTS_CTES}
SELECT arg_min(incident_id, node) AS first_incident_id, location_id, min(t0) AS started_at,
    max(t1) AS ended_at, min(reported_at) AS first_reported_at, count(*) AS n_reports
FROM nodes JOIN components USING (node) WHERE location_id IS NOT NULL
GROUP BY location_id, component"""


def incident_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping incident reports into events to avoid double counting."""
    return incidents.merge_overlapping_incidents(Tables(spark, data_dir).incidents)


INCIDENT_IMPACT_SQL = f"""{WITH_READINGS}, {_INCIDENT_SPANS_CTE}
SELECT incident_id, incident_kind,
    count(*) FILTER (polled_at >= t0 AND polled_at < t1) AS n_during,
    avg(speed) FILTER (polled_at >= t0 - INTERVAL 1 HOUR AND polled_at < t0) AS speed_before,
    avg(speed) FILTER (polled_at >= t0 AND polled_at < t1) AS speed_during,
    avg(speed) FILTER (polled_at >= t1 AND polled_at < t1 + INTERVAL 1 HOUR) AS speed_after
FROM spans LEFT JOIN readings USING (location_id) GROUP BY ALL"""


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average speed before, during and after each reported incident."""
    tables = Tables(spark, data_dir)
    return incidents.incident_impact(tables.history, tables.incidents)


BASELINE_ANOMALIES_SQL = f"""{WITH_READINGS},
slots AS (
    SELECT location_id, working_day, hour_of_day, median(speed::DOUBLE) AS usual_speed,
        greatest(mad(speed::DOUBLE), 1) AS spread
    FROM readings GROUP BY ALL HAVING count(*) >= 10)
SELECT response_id, location_id, polled_at, speed, usual_speed, spread,
    (usual_speed - speed) / spread AS score
FROM readings JOIN slots USING (location_id, working_day, hour_of_day) WHERE score > 6"""


def baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect speeds far below the location and time baseline, which allows for rush hours."""
    return baselines.detect_baseline_anomalies(Tables(spark, data_dir).history)


ROBUST_BASELINE_SQL = f"""{WITH_READINGS},
passes AS (
    SELECT location_id, hour_of_day, count(*) AS n_all, list(speed) AS kept
    FROM readings GROUP BY ALL
    UNION
    SELECT location_id, hour_of_day, n_all,
        [s FOR s IN kept IF (s * n - total) * (s * n - total) <= 9 * (n * squares - total * total)]
    FROM (
        SELECT *, len(kept) AS n, list_sum(kept) AS total,
            list_sum([s * s FOR s IN kept]) AS squares
        FROM passes))
SELECT location_id, hour_of_day, len(kept) AS n_kept, n_all - len(kept) AS n_discarded,
    list_avg(kept) AS avg_speed, list_stddev_pop(kept) AS sd_speed
FROM passes
QUALIFY row_number() OVER (PARTITION BY location_id, hour_of_day ORDER BY len(kept)) = 1"""


def robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline speeds per point and hour of day, sigma-clipping glitches and incidents."""
    return baselines.compute_robust_baseline(Tables(spark, data_dir).readings)


LEVEL_SHIFTS_SQL = f"""{WITH_READINGS},
hourly AS (
    SELECT location_id, poll_date, hour_start, avg(speed) AS speed FROM readings GROUP BY ALL),
daily AS (SELECT location_id, poll_date, avg(speed) AS speed FROM hourly GROUP BY ALL),
splits AS (
    SELECT location_id, poll_date AS shift_date, avg(speed) OVER earlier AS speed_before,
        avg(speed) OVER later AS speed_after,
        var_pop(speed) OVER earlier * count(*) OVER earlier
            + var_pop(speed) OVER later * count(*) OVER later AS squared_error
    FROM daily
    WINDOW days AS (PARTITION BY location_id ORDER BY poll_date),
        earlier AS (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (days ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 3 AND count(*) OVER later >= 3)
SELECT * EXCLUDE (squared_error),
    abs(speed_after - speed_before) > 0.15 * abs(speed_before) AS is_shift
FROM splits
QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY round(squared_error, 9), shift_date) = 1
"""


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of a sustained change in each point's speed, such as the start of roadworks."""
    return baselines.detect_level_shifts(Tables(spark, data_dir).readings)
