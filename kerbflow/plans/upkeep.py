"""Table maintenance jobs. Each writes to a new workspace and reads the result back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from kerbflow.jobs import history
from kerbflow.jobs.daily import DailyStatistics
from kerbflow.jobs.warehouse import Warehouse
from kerbflow.plans import shared_sql as sql
from kerbflow.plans.shared_sql import WITH_MERGED, WITH_READINGS
from kerbflow.schemas import cast_to_integers
from kerbflow.session import new_workspace_path
from kerbflow.sources.tables import Tables

HISTORY_UPSERT_SQL = f"""{WITH_MERGED}
SELECT * EXCLUDE (travel_time, confidence) FROM merged"""


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised responses into the reading history and return the result."""
    return _build_merged_history(spark, data_dir).drop(
        "travel_time", "confidence", "poll_date"
    )


DELAY_REPORT_SQL = f"""{WITH_MERGED},
delays AS (
    SELECT *, CASE WHEN speed > 0 AND free_flow_speed > 0 AND {sql.IS_TRUSTED}
        THEN greatest(travel_time * (free_flow_speed - speed) / free_flow_speed, 0) END AS delay
    FROM merged),
hours AS (
    SELECT location_id, polled_at::DATE AS poll_date, hour(polled_at), count(*) AS n_readings,
        count(delay) AS n_usable, avg(delay) AS one, avg(delay * vehicle_count) AS everyone
    FROM delays GROUP BY ALL)
SELECT location_id, poll_date, sum(n_readings)::BIGINT AS n_readings,
    sum(n_usable)::BIGINT AS n_usable, count(one) AS n_hours, avg(one) AS avg_delay_seconds,
    avg(everyone) AS avg_vehicle_seconds
FROM hours GROUP BY ALL"""


def delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report congestion delay per road point and day, including newly merged responses."""
    merged = _build_merged_history(spark, data_dir)
    return history.report_delays(
        merged, new_workspace_path(spark, "delay-report")
    ).read()


STAR_SCHEMA_LOAD_SQL = f"""{WITH_READINGS},
ids AS (
    SELECT location_id FROM readings UNION SELECT location_id FROM locations
    UNION SELECT location_id FROM location_edits),
entries AS (
    SELECT location_id, NULL::TIMESTAMP AS valid_from,
        {{'listed': lat IS NOT NULL, 'location_name': location_name, 'lat': lat, 'lon': lon}}
            AS entry
    FROM ids LEFT JOIN locations USING (location_id)
    UNION ALL SELECT location_id, {sql.utc("edited_at")},
        arg_max({{'listed': NOT retired, 'location_name': if(retired, NULL, location_name),
            'lat': if(retired, NULL, lat), 'lon': if(retired, NULL, lon)}}, edit_id)
    FROM location_edits GROUP BY ALL),
changes AS (
    FROM entries QUALIFY entry IS DISTINCT FROM
        lag(entry) OVER (PARTITION BY location_id ORDER BY valid_from NULLS FIRST)),
versions AS (
    SELECT location_id, (row_number() OVER w)::INT AS version_no, valid_from,
        lead(valid_from) OVER w AS valid_to, entry.*
    FROM changes WINDOW w AS (PARTITION BY location_id ORDER BY valid_from NULLS FIRST))
SELECT v.*, count(speed) AS n_readings, avg(speed) AS avg_speed
FROM versions v LEFT JOIN readings r ON r.location_id = v.location_id
    AND coalesce(valid_from <= polled_at, true) AND coalesce(polled_at < valid_to, true)
GROUP BY ALL"""


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reporting warehouse and summarise the facts for each road point version."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, new_workspace_path(spark, "warehouse"))
    warehouse.load(tables.history, tables.locations, tables.location_edits)
    return warehouse.version_summary().drop("point_key")


DAILY_HISTORY_INCREMENTAL_SQL = f"""{WITH_READINGS}
SELECT location_id, poll_date, count(*) AS n_readings, avg(speed) AS avg_speed,
    min(speed) AS min_speed, max(speed) AS max_speed,
    count(DISTINCT date_trunc('week', landed_at)) AS n_loads,
    max(date_trunc('week', landed_at))::DATE AS last_load
FROM readings GROUP BY ALL"""


def daily_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily statistics per point in weekly increments, so late readings update past days."""
    history_df = Tables(spark, data_dir).history
    daily_stats = DailyStatistics(spark, new_workspace_path(spark, "daily-statistics"))
    daily_stats.catch_up(history_df)
    return cast_to_integers(daily_stats.read(), "min_speed", "max_speed")


LAKE_COMPACTION_SQL = f"""{WITH_READINGS},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, polled_at ORDER BY response_id DESC) = 1
        AS survives
    FROM history)
SELECT polled_at::DATE AS poll_date, count(*) AS rows_before,
    count(*) - count(DISTINCT response_id) AS copies_removed,
    count(DISTINCT response_id) - count(*) FILTER (survives) AS retries_removed,
    count(*) FILTER (survives) AS rows_after, (sum(speed) FILTER (survives))::BIGINT AS speed_sum
FROM marked GROUP BY ALL"""


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by road point and poll time, and report rows removed per date."""
    lake = history.dated_history_table(
        spark, new_workspace_path(spark, "compacted-history")
    )
    return cast_to_integers(
        history.compact(Tables(spark, data_dir).history, lake), "speed_sum"
    )


HISTORY_RETENTION_SQL = f"""{WITH_READINGS},
aged AS (SELECT *, max(poll_date) OVER () - poll_date AS age FROM readings)
SELECT location_id,
    CASE WHEN age < 7 THEN window_start WHEN age < 14 THEN hour_start
        ELSE poll_date::TIMESTAMP END AS period_start,
    CASE WHEN age < 7 THEN '5min' WHEN age < 14 THEN 'hour' ELSE 'day' END AS grain,
    count(*) AS n_readings, avg(speed) AS avg_speed, min(speed) AS min_speed,
    max(speed) AS max_speed, avg(vehicle_count) AS avg_vehicle_count
FROM aged GROUP BY ALL"""


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample history: 5-minute grain for the latest week, hourly for the prior, then daily."""
    downsampled = history.downsample(
        Tables(spark, data_dir).history, new_workspace_path(spark, "thinned")
    )
    return cast_to_integers(
        downsampled.read().drop("poll_date"), "min_speed", "max_speed"
    )


HISTORY_VALIDATION_SQL = f"""{WITH_READINGS},
checked AS (
    SELECT response_id, unnest([
        if(location_name IS NULL, 'unlisted_location', NULL),
        if(speed < 0, 'negative_speed', NULL),
        if(free_flow_speed <= 0 OR (free_flow_speed IS NULL AND speed > 0), 'bad_free_flow', NULL),
        if((speed <= 0 AND vehicle_count <> 100) OR (speed > 0 AND free_flow_speed > 0
            AND abs(vehicle_count - {sql.VEHICLE_COUNT_ESTIMATE}) > 3), 'bad_count', NULL),
        if(travel_time <= 0, 'bad_travel_time', NULL),
        if(isnan(confidence) OR confidence NOT BETWEEN 0 AND 1, 'bad_confidence', NULL),
        if(landed_at < polled_at, 'landed_early', NULL)]) AS rule_name, location_id
    FROM readings LEFT JOIN locations USING (location_id))
SELECT * FROM checked WHERE rule_name IS NOT NULL"""


def history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined reading's rule violations. Valid readings go to a clean table."""
    tables = Tables(spark, data_dir)
    path = new_workspace_path(spark, "validated-history")
    _, quarantined = history.validate(tables.history, tables.locations, path)
    rule = explode("broken_rules").alias("rule_name")
    return quarantined.select("response_id", rule, "location_id")


def _build_merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    merged = history.MergedHistory(spark, new_workspace_path(spark, "merged-history"))
    merged.initialise(tables.history)
    merged.merge(tables.responses)
    return merged.table.read()
