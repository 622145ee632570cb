"""Speed queries over the reading history."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import series, speeds
from kerbflow.plans.shared_sql import POLL_ORDER_WINDOW, WITH_READINGS, seconds_between
from kerbflow.sources.tables import Tables

AVG_SPEED_SQL = f"""{WITH_READINGS}
SELECT location_name, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    avg(speed) AS avg_speed, count(*) AS n_readings
FROM located GROUP BY ALL"""


def avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average speed per road in 5-minute windows."""
    return speeds.avg_speed(Tables(spark, data_dir).located)


DAILY_HISTORY_SQL = f"""{WITH_READINGS}
SELECT location_name, poll_date, avg(speed) AS avg_speed, min(speed) AS min_speed,
    max(speed) AS max_speed, count(*) AS n_readings
FROM located GROUP BY ALL"""


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily speed statistics per road."""
    return speeds.daily_history(Tables(spark, data_dir).located)


LATEST_READINGS_SQL = f"""{WITH_READINGS}
SELECT location_name, response_id, polled_at, lat, lon, speed, vehicle_count FROM located
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY polled_at DESC, response_id DESC) = 1
"""


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per road for the live map layer."""
    tables = Tables(spark, data_dir)
    return speeds.latest_readings(tables.history, tables.locations)


WEEKLY_SPEED_PROFILE_SQL = f"""{WITH_READINGS},
hourly AS (
    SELECT location_id, hour_start, hour_of_day, avg(speed) AS speed FROM readings GROUP BY ALL)
SELECT location_id, isodow(hour_start)::INT AS weekday, hour_of_day, count(*) AS n_days,
    median(speed) AS typical_speed, min(speed) AS slowest_speed, max(speed) AS fastest_speed
FROM hourly GROUP BY ALL"""


def weekly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road point's median hourly speed by day of week and hour."""
    return speeds.weekly_speed_profile(Tables(spark, data_dir).readings)


WEEK_OVER_WEEK_SQL = f"""{WITH_READINGS},
hourly AS (SELECT location_name, hour_start, avg(speed) AS speed FROM located GROUP BY ALL)
SELECT h.location_name, h.hour_start::DATE AS poll_date, count(*) AS n_hours,
    avg(h.speed) AS avg_speed, avg(p.speed) AS prior_avg_speed,
    CASE WHEN avg(p.speed) > 0 THEN avg(h.speed) / avg(p.speed) END AS speed_index
FROM hourly h JOIN hourly p
    ON p.location_name = h.location_name AND p.hour_start = h.hour_start - INTERVAL 7 DAY
GROUP BY ALL"""


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each road's daily speed with the same day a week earlier, using matching hours."""
    return speeds.week_over_week(Tables(spark, data_dir).located)


PEAK_HOURS_SQL = f"""{WITH_READINGS},
hourly AS (
    SELECT location_name, poll_date, hour_of_day, avg(vehicle_count::DOUBLE) AS vehicles
    FROM located GROUP BY ALL)
SELECT location_name, poll_date, count(*) AS n_hours,
    first(hour_of_day ORDER BY vehicles DESC, hour_of_day) AS peak_hour,
    max(vehicles) AS peak_load, avg(vehicles) AS avg_load
FROM hourly GROUP BY ALL"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak hour per road and day, by estimated vehicle count."""
    return speeds.peak_hours(Tables(spark, data_dir).located)


TRAVEL_TIME_RELIABILITY_SQL = f"""{WITH_READINGS},
parts AS (
    SELECT location_id,
        CASE WHEN working_day AND hour_of_day BETWEEN 6 AND 9 THEN 'morning'
            WHEN working_day AND hour_of_day BETWEEN 16 AND 19 THEN 'evening'
            ELSE 'off_peak' END AS day_part,
        count(*) AS n_readings, avg(travel_time) AS avg_travel_time,
        list(travel_time ORDER BY travel_time) AS times
    FROM readings WHERE travel_time > 0 AND confidence BETWEEN 0.5 AND 1 GROUP BY ALL)
SELECT * EXCLUDE (times), times[(n_readings * 50 + 99) // 100] AS p50,
    times[(n_readings * 95 + 99) // 100] AS p95,
    (p95 - avg_travel_time) / avg_travel_time AS buffer_index
FROM parts"""


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time reliability per road point for peak and off-peak periods."""
    return speeds.travel_time_reliability(Tables(spark, data_dir).readings)


APPROX_SPEED_PERCENTILES_SQL = f"""{WITH_READINGS},
periods AS (
    SELECT *, unnest([strftime(date_trunc('week', polled_at), '%Y-%m-%d'), 'all']) AS period
    FROM readings),
lists AS (
    SELECT location_id, period, list(speed ORDER BY speed) AS speeds FROM periods GROUP BY ALL)
SELECT location_id, period, len(speeds) AS n_readings, speeds[(n_readings * 15 + 99) // 100] AS p15,
    speeds[(n_readings * 50 + 99) // 100] AS p50, speeds[(n_readings * 85 + 99) // 100] AS p85
FROM lists"""


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile speeds per road point, by week and overall."""
    return speeds.speed_percentiles(Tables(spark, data_dir).readings)


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 50 readings per road point for interactive charts."""
    return speeds.dashboard_sample(Tables(spark, data_dir).readings)


TIME_WEIGHTED_SPEED_SQL = f"""{WITH_READINGS},
holds AS (
    SELECT *, least(lead(polled_at) OVER {POLL_ORDER_WINDOW}, polled_at + INTERVAL 1 HOUR) AS held_until
    FROM readings),
pieces AS (
    SELECT location_id, speed, polled_at, held_until,
        unnest([hour_start, hour_start + INTERVAL 1 HOUR]) AS hour_start
    FROM holds),
held AS (
    SELECT *, epoch_us(least(held_until, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(polled_at, hour_start)) AS micros
    FROM pieces)
SELECT location_id, hour_start, sum(micros) / 1e6 AS covered_seconds,
    sum(speed * micros) / sum(micros) AS weighted_speed
FROM held WHERE micros > 0 GROUP BY ALL"""


def time_weighted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly speed per road point, time-weighted to avoid bias from irregular polling."""
    return series.time_weighted_speed(Tables(spark, data_dir).history)


ROLLING_SPEED_SQL = f"""{WITH_READINGS},
weighted AS (SELECT *, if(confidence > 0 AND confidence <= 1, confidence, NULL) AS w FROM readings)
SELECT response_id, location_id, polled_at, count(*) OVER recent AS n_readings,
    avg(speed) OVER recent AS avg_speed,
    sum(speed * w) OVER recent / sum(w) OVER recent AS weighted_speed
FROM weighted
WINDOW recent AS (PARTITION BY location_id ORDER BY epoch_us(polled_at) RANGE 899999999 PRECEDING)
"""


def rolling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 15-minute average speed at each reading, for trend lines."""
    return series.rolling_speed(Tables(spark, data_dir).history)


_OBSERVATIONS_CTE = """
observations AS (
    SELECT location_id, polled_at, avg(speed) AS speed,
        row_number() OVER (PARTITION BY location_id ORDER BY polled_at) AS place
    FROM readings GROUP BY location_id, polled_at)"""

RESAMPLE_MINUTES_SQL = f"""{WITH_READINGS}, {_OBSERVATIONS_CTE},
bridges AS (
    SELECT a.location_id, a.polled_at AS t0, b.polled_at AS t1, a.speed AS s0, b.speed AS s1,
        unnest(range(date_trunc('minute', a.polled_at), b.polled_at, INTERVAL 1 MINUTE)) AS t
    FROM observations a JOIN observations b
        ON b.location_id = a.location_id AND b.place = a.place + 1
    WHERE {seconds_between("a.polled_at", "b.polled_at")} <= 300)
SELECT location_id, polled_at AS minute_start, speed, false AS interpolated
FROM observations WHERE polled_at = date_trunc('minute', polled_at)
UNION ALL
SELECT location_id, t, s0 + (s1 - s0) * {seconds_between("t0", "t")} / {seconds_between("t0", "t1")}, true
FROM bridges WHERE t > t0"""


def resample_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular polls to one-minute intervals, linearly interpolating short gaps."""
    return series.resample_minutes(Tables(spark, data_dir).readings)


SMOOTHED_SPEED_SQL = f"""{WITH_READINGS}, {_OBSERVATIONS_CTE},
smoothing AS (
    SELECT *, speed AS smoothed FROM observations WHERE place = 1
    UNION ALL
    SELECT o.*, o.speed
        + (s.smoothed - o.speed) * 0.5 ** ({seconds_between("s.polled_at", "o.polled_at")} / 300)
    FROM smoothing s JOIN observations o ON o.location_id = s.location_id AND o.place = s.place + 1)
SELECT location_id, polled_at, speed, smoothed FROM smoothing"""


def smoothed_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a 5-minute half-life to each road point's speed."""
    return series.smoothed_speed(Tables(spark, data_dir).readings)
