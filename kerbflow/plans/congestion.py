"""Queries on congestion over the stored history."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import congestion
from kerbflow.plans.shared_sql import POLL_ORDER_WINDOW, WITH_READINGS, seconds_between
from kerbflow.sources.tables import Tables

_ALERTS_CTE = """
alerts AS (
    SELECT location_name, window_start, sum(speed) / sum(free_flow_speed) AS speed_ratio,
        count(*) AS n_readings
    FROM located WHERE free_flow_speed > 0 GROUP BY ALL HAVING speed_ratio < 0.5)"""

CONGESTION_ALERTS_SQL = f"{WITH_READINGS}, {_ALERTS_CTE} SELECT * FROM alerts"


def congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5-minute windows in which a road's speed was below half its free-flow speed."""
    return congestion.congestion_alerts(Tables(spark, data_dir).located)


ALERT_COOLDOWN_SQL = f"""{WITH_READINGS}, {_ALERTS_CTE},
successors AS (
    SELECT *, min(window_start) OVER (road RANGE BETWEEN INTERVAL 30 MINUTE FOLLOWING
            AND UNBOUNDED FOLLOWING) AS next_sent,
        count(*) OVER (road RANGE BETWEEN INTERVAL 5 MINUTE FOLLOWING
            AND INTERVAL 25 MINUTE FOLLOWING) AS n_suppressed,
        row_number() OVER road = 1 AS is_first
    FROM alerts WINDOW road AS (PARTITION BY location_name ORDER BY window_start)),
sent AS (
    SELECT * FROM successors WHERE is_first
    UNION ALL
    SELECT n.* FROM sent s JOIN successors n
        ON n.location_name = s.location_name AND n.window_start = s.next_sent)
SELECT location_name, window_start, n_suppressed FROM sent"""


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle congestion alerts to at most one notification per road every 30 minutes."""
    return congestion.apply_alert_cooldown(congestion_alerts(spark, data_dir))


CONGESTION_EPISODES_SQL = f"""{WITH_READINGS},
judged AS (
    SELECT *, speed * 2 < free_flow_speed AS congested,
        polled_at > lag(polled_at) OVER {POLL_ORDER_WINDOW} + INTERVAL 300 SECOND AS after_gap
    FROM readings WHERE free_flow_speed > 0),
runs AS (
    SELECT *, count(*) FILTER (NOT congested OR after_gap) OVER {POLL_ORDER_WINDOW} AS run FROM judged)
SELECT location_id, first(response_id ORDER BY polled_at, response_id) AS first_response_id,
    min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS n_readings,
    min(speed) AS min_speed, sum(speed) / sum(free_flow_speed) AS speed_ratio
FROM runs WHERE congested GROUP BY location_id, run
HAVING {seconds_between("started_at", "ended_at")} >= 300"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive congested readings into episodes with a start, an end and a severity."""
    return congestion.find_congestion_episodes(Tables(spark, data_dir).history)


CONGESTION_LEVEL_ROLLUP_SQL = f"""{WITH_READINGS},
graded AS (
    SELECT *, CASE WHEN speed <= 0 THEN 'stopped'
        WHEN coalesce(free_flow_speed, 0) <= 0 THEN 'unknown'
        WHEN speed < 0.5 * free_flow_speed THEN 'heavy'
        WHEN speed < 0.75 * free_flow_speed THEN 'moderate' ELSE 'free' END AS grade
    FROM located)
SELECT ['road_day', 'road', 'day', 'all'][grouping(location_name, poll_date) + 1] AS scope,
    location_name, poll_date, count(DISTINCT location_id) AS n_points,
    count(*) FILTER (grade = 'stopped') AS n_stopped,
    count(*) FILTER (grade = 'unknown') AS n_unknown, count(*) FILTER (grade = 'heavy') AS n_heavy,
    count(*) FILTER (grade = 'moderate') AS n_moderate, count(*) FILTER (grade = 'free') AS n_free
FROM graded GROUP BY CUBE (location_name, poll_date) HAVING count(*) > 0"""


def congestion_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by congestion level per road and day, with subtotals for drill-down."""
    tables = Tables(spark, data_dir)
    return congestion.congestion_level_rollup(
        tables.readings_by_point, tables.locations
    )


WORST_ROADS_DAILY_SQL = f"""{WITH_READINGS},
hourly AS (
    SELECT location_name, poll_date, hour_of_day, sum(speed) AS speed,
        sum(free_flow_speed) AS free_flow_speed, count(*) AS n
    FROM located WHERE free_flow_speed > 0 GROUP BY ALL),
daily AS (
    SELECT poll_date, location_name, sum(speed) / sum(free_flow_speed) AS speed_ratio,
        sum(n)::BIGINT AS n_readings,
        first(hour_of_day ORDER BY speed / free_flow_speed, hour_of_day) AS worst_hour
    FROM hourly GROUP BY ALL)
SELECT poll_date,
    (row_number() OVER (PARTITION BY poll_date ORDER BY speed_ratio, location_name))::INT AS place,
    location_name, speed_ratio, n_readings, worst_hour
FROM daily QUALIFY place <= 10"""


def worst_roads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most congested roads and their worst hour."""
    return congestion.worst_roads_daily(Tables(spark, data_dir).located_by_point)


RECURRING_BOTTLENECKS_SQL = f"""{WITH_READINGS},
observed AS (
    SELECT location_id, hour_of_day, poll_date, sum(speed) * 2 < sum(free_flow_speed) AS congested
    FROM readings WHERE free_flow_speed > 0 AND working_day GROUP BY ALL),
slots AS (
    SELECT location_id, hour_of_day, count(*) AS n_days, count(*) FILTER (congested) AS n_congested,
        string_agg(if(congested, 'x', ' '), '' ORDER BY poll_date) AS marks,
        max(poll_date) FILTER (congested) AS last_congested
    FROM observed GROUP BY ALL)
SELECT location_id, hour_of_day, n_days, n_congested,
    length(list_max(string_split(marks, ' '))) AS longest_streak, last_congested
FROM slots WHERE n_days >= 5 AND n_congested * 2 >= n_days"""


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points congested at the same hour on at least half of the observed working days."""
    return congestion.find_recurring_bottlenecks(Tables(spark, data_dir).readings)


NETWORK_CONGESTION_INDEX_SQL = f"""{WITH_READINGS},
point_hours AS (
    SELECT location_id, hour_start, sum(speed) / sum(free_flow_speed) AS ratio,
        avg(speed) AS mean_speed, avg(vehicle_count) AS mean_count
    FROM readings WHERE free_flow_speed > 0 GROUP BY ALL)
SELECT hour_start, count(*) AS n_points, count(*) FILTER (ratio < 0.5) AS n_congested,
    avg(ratio) AS avg_ratio, sum(mean_count) AS vehicles,
    CASE WHEN vehicles > 0 THEN sum(mean_speed * mean_count) / vehicles END AS weighted_speed
FROM point_hours GROUP BY hour_start"""


def network_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide congestion metrics for each hour."""
    return congestion.network_congestion_index(Tables(spark, data_dir).readings)


def approx_congested_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct congested road points per day and in the trailing week."""
    return congestion.approx_congested_locations(Tables(spark, data_dir).history)


APPROX_TOP_CONGESTED_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, location_id))::INT AS place, location_id,
    count(*) AS est_rows
FROM reading_history WHERE free_flow_speed > 0 AND speed * 2 < free_flow_speed
GROUP BY location_id QUALIFY place <= 20"""


def approx_top_congested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty road points with the most congested rows, including duplicates."""
    return congestion.top_congested(Tables(spark, data_dir).history)
