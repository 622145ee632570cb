"""Data quality queries for the traffic feed and the reading history."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import collectors, feed_health
from kerbflow.plans.shared_sql import (
    POLL_ORDER_WINDOW,
    WITH_READINGS,
    WITH_RESPONSES,
    seconds_between,
)
from kerbflow.sources.tables import Tables

RESPONSE_OUTCOMES_SQL = f"""{WITH_RESPONSES},
judged AS (
    SELECT response_id, landed_at::DATE AS landed_date, CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
        WHEN response_id NOT IN (SELECT response_id FROM usable) THEN 'rejected'
        WHEN location_id NOT IN (SELECT location_id FROM locations) THEN 'unlisted'
        ELSE 'loaded' END AS outcome
    FROM requests)
SELECT location_id, landed_date, count(*) AS n_rows,
    count(*) - count(DISTINCT response_id) AS n_copies,
    count(DISTINCT response_id) FILTER (outcome = 'failed') AS n_failed,
    count(DISTINCT response_id) FILTER (outcome = 'rejected') AS n_rejected,
    count(DISTINCT response_id) FILTER (outcome = 'unlisted') AS n_unlisted,
    count(DISTINCT response_id) FILTER (outcome = 'loaded') AS n_loaded
FROM responses JOIN judged USING (response_id) GROUP BY ALL"""


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed responses by outcome for each location and day."""
    tables = Tables(spark, data_dir)
    return feed_health.count_response_outcomes(tables.responses, tables.locations)


FEED_OUTAGES_SQL = f"""{WITH_RESPONSES},
ordered AS (
    SELECT *, coalesce(status_code, 0) AS status, lead(polled_at) OVER polls AS next_polled_at,
        count(*) FILTER (status_code = 200) OVER polls AS run
    FROM requests WINDOW polls AS {POLL_ORDER_WINDOW}),
failures AS (
    SELECT *, count(*) OVER (PARTITION BY location_id, run, status) AS times
    FROM ordered WHERE status <> 200)
SELECT location_id, first(response_id ORDER BY polled_at, response_id) AS first_response_id,
    min(polled_at) AS started_at, count(*) AS n_failed,
    first(status ORDER BY times DESC, status) AS main_status,
    last(next_polled_at ORDER BY polled_at, response_id) AS recovered_at
FROM failures GROUP BY location_id, run HAVING count(*) >= 3"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more failed requests per location, which the load drops silently."""
    return feed_health.find_feed_outages(Tables(spark, data_dir).responses)


POLL_GAPS_SQL = f"""{WITH_READINGS}
SELECT location_id, prev_polled_at AS gap_start, polled_at AS gap_end,
    {seconds_between("prev_polled_at", "polled_at")} AS gap_seconds
FROM steps WHERE gap_seconds > 5400"""


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 90 minutes in each location's reading history."""
    return feed_health.find_poll_gaps(Tables(spark, data_dir).history)


_SENDERS_CTE = (
    "senders AS (SELECT DISTINCT * FROM request_log JOIN poll_loops USING (loop_id))"
)

POLL_DRIFT_SQL = f"""{WITH_READINGS}, {_SENDERS_CTE},
polls AS (
    SELECT DISTINCT location_id, poll_date, polled_at, loop_id, cadence_seconds
    FROM readings LEFT JOIN (FROM senders WHERE cadence_seconds > 0) USING (response_id)),
paced AS (
    SELECT *, lag(polled_at) OVER (PARTITION BY location_id, loop_id ORDER BY polled_at) AS before,
        if(loop_id IS NULL, NULL, {seconds_between("before", "polled_at")}) AS step,
        if(step > 0, greatest(floor(step / cadence_seconds + 0.5), 1), NULL) AS periods
    FROM polls),
spans AS (
    SELECT location_id, poll_date, cadence_seconds, loop_id, min(polled_at) AS began,
        max(polled_at) AS ended
    FROM polls GROUP BY ALL),
shared AS (
    SELECT DISTINCT location_id, poll_date, cadence_seconds, true AS overlap
    FROM spans a JOIN spans b USING (location_id, poll_date, cadence_seconds)
    WHERE a.loop_id <> b.loop_id AND b.began BETWEEN a.began AND a.ended)
SELECT location_id, poll_date, cadence_seconds, count(*) AS n_polls,
    coalesce(sum(periods - 1), 0)::BIGINT AS n_skipped,
    count(*) FILTER (periods > 5) AS n_long_gaps,
    sum(step) FILTER (periods <= 5) / sum(periods) FILTER (periods <= 5) - cadence_seconds
        AS avg_drift_seconds,
    max(step) AS longest_step_seconds, count(overlap) > 0 AS interleaved
FROM paced LEFT JOIN shared USING (location_id, poll_date, cadence_seconds)
GROUP BY location_id, poll_date, cadence_seconds"""


def poll_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from the polling cadence and count skipped polls for each location."""
    tables = Tables(spark, data_dir)
    return collectors.compute_poll_drift(
        tables.history, tables.request_log, tables.poll_loops
    )


FAILURE_CAUSES_SQL = f"""{WITH_RESPONSES}, {_SENDERS_CTE},
traced AS (
    SELECT response_id, location_id, polled_at, status_code, collector_id,
        status_code IS DISTINCT FROM 200 AS failed,
        bool_and(failed) OVER poll AND count(DISTINCT location_id) OVER poll > 1 AS lost
    FROM requests LEFT JOIN senders USING (response_id)
    WINDOW poll AS (PARTITION BY collector_id, polled_at))
SELECT * EXCLUDE (failed, lost), CASE WHEN collector_id IS NULL THEN 'untraced'
    WHEN lost THEN 'collector' WHEN lag(failed) OVER w OR lead(failed) OVER w THEN 'point'
    ELSE 'sporadic' END AS cause
FROM traced
WINDOW w AS (PARTITION BY collector_id, location_id, lost ORDER BY polled_at, response_id)
QUALIFY failed"""


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed request to its collector and classify the cause of the failure."""
    tables = Tables(spark, data_dir)
    return collectors.classify_failures(
        tables.responses, tables.request_log, tables.poll_loops
    )


STUCK_FEEDS_SQL = f"""{WITH_READINGS},
runs AS (SELECT *, count(*) FILTER (speed <> prev_speed) OVER {POLL_ORDER_WINDOW} AS run FROM steps)
SELECT location_id, first(response_id ORDER BY polled_at, response_id) AS first_response_id,
    min(polled_at) AS started_at, max(polled_at) AS ended_at, speed, count(*) AS n_readings
FROM runs GROUP BY location_id, run, speed
HAVING n_readings >= 10 AND {seconds_between("started_at", "ended_at")} >= 1800"""


def stuck_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more identical speeds spanning at least 30 minutes."""
    return feed_health.find_stuck_feeds(Tables(spark, data_dir).history)


SPEED_SPIKES_SQL = f"""{WITH_READINGS},
around AS (
    SELECT *, list(speed) OVER five AS speeds, list(polled_at) OVER five AS times
    FROM readings
    WINDOW five AS (PARTITION BY location_id ORDER BY polled_at, response_id
        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
judged AS (
    SELECT *, list_sort(speeds)[3] AS median_speed
    FROM around WHERE {seconds_between("times[1]", "times[5]")} <= 600)
SELECT response_id, location_id, polled_at, speed, median_speed,
    list_sort([abs(other - median_speed) FOR other IN speeds])[3] AS mad
FROM judged WHERE abs(speed - median_speed) > greatest(15, 5 * mad)"""


def speed_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed outliers that would trigger false accident alerts, with replacement values."""
    return feed_health.find_speed_spikes(Tables(spark, data_dir).history)


ARRIVAL_LATENESS_SQL = f"""{WITH_READINGS},
delays AS (
    SELECT *, {seconds_between("polled_at", "landed_at")} AS delay,
        unnest([30, 120, 600, 3600, 86400]) AS allowed_seconds
    FROM readings)
SELECT poll_date, allowed_seconds, count(*) AS n_readings, count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (delay > allowed_seconds) AS n_late, n_late / n_readings AS late_share,
    count(DISTINCT (location_id, window_start)) FILTER (delay > allowed_seconds) AS n_windows_hit
FROM delays GROUP BY poll_date, allowed_seconds"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late readings and affected 5-minute windows for each allowed-lateness threshold."""
    return feed_health.arrival_lateness(Tables(spark, data_dir).readings)


BODY_SCHEMA_DRIFT_SQL = f"""{WITH_RESPONSES},
segments AS (
    SELECT landed_at::DATE AS landed_date, json_extract(doc, '$.flowSegmentData') AS segment,
        count(*) OVER (PARTITION BY landed_at::DATE) AS day_total
    FROM parsed WHERE json_type(doc, '$.flowSegmentData') = 'OBJECT'),
members AS (SELECT *, unnest(json_keys(segment)) AS field_name FROM segments),
typed AS (
    SELECT *, json_type(segment, '$."' || field_name || '"') AS kind,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type
    FROM members)
SELECT landed_date, field_name, json_type, count(*) AS n_responses, count(*) / day_total AS share,
    min(landed_date) OVER (PARTITION BY field_name, json_type) AS first_seen
FROM typed GROUP BY landed_date, field_name, json_type, day_total"""


def body_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types returned by the traffic API each day."""
    return feed_health.body_schema_drift(Tables(spark, data_dir).responses)


LOCATION_COVERAGE_SQL = f"""{WITH_READINGS}
SELECT location_id,
    CASE WHEN location_name IS NULL THEN 'unlisted' WHEN count(polled_at) = 0 THEN 'never_polled'
        WHEN max(polled_at) < (SELECT max(polled_at) - INTERVAL 24 HOUR FROM history) THEN 'silent'
        ELSE 'active' END AS status,
    count(polled_at) AS n_readings, count(DISTINCT hour_start) AS n_hours,
    coalesce(count(DISTINCT hour_start)
        / (SELECT date_diff('hour', min(hour_start), max(hour_start)) + 1 FROM readings), 0)
        AS coverage,
    max(polled_at) AS last_polled_at
FROM readings FULL JOIN locations USING (location_id) GROUP BY location_id, location_name"""


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's coverage and status: active, silent, never polled or unlisted."""
    tables = Tables(spark, data_dir)
    return feed_health.location_coverage(tables.history, tables.locations)


def _per_location_join_sql(agg_expr: str, subquery: str) -> str:
    return f"(SELECT location_id, {agg_expr} FROM ({subquery}) GROUP BY ALL) USING (location_id)"


LOCATION_QUALITY_SCORE_SQL = f"""WITH
polled AS (
    SELECT location_id, count(DISTINCT response_id) AS stored,
        {seconds_between("min(polled_at)", "max(polled_at)")} AS span
    FROM reading_history GROUP BY location_id)
SELECT location_id, coalesce(stored, 0) AS n_readings,
    coalesce(failed / asked, 0) AS outage_share, coalesce(lost / nullif(span, 0), 0) AS gap_share,
    coalesce(frozen / stored, 0) AS frozen_share, coalesce(spikes / stored, 0) AS spike_share,
    if(stored > 0, (1 - outage_share) * (1 - gap_share) * (1 - frozen_share) * (1 - spike_share), 0)
        AS score
FROM locations LEFT JOIN polled USING (location_id)
LEFT JOIN {_per_location_join_sql("count(DISTINCT response_id) AS asked", "FROM responses")}
LEFT JOIN {_per_location_join_sql("sum(n_failed) AS failed", FEED_OUTAGES_SQL)}
LEFT JOIN {_per_location_join_sql("sum(gap_seconds) AS lost", POLL_GAPS_SQL)}
LEFT JOIN {_per_location_join_sql("sum(n_readings) AS frozen", STUCK_FEEDS_SQL)}
LEFT JOIN {_per_location_join_sql("count(*) AS spikes", SPEED_SPIKES_SQL)}"""


def location_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listed location's data quality from its outages, gaps, stuck feeds and spikes."""
    tables = Tables(spark, data_dir)
    return feed_health.score_location_quality(
        tables.history, tables.responses, tables.locations
    )
