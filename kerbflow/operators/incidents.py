"""Incident alerts based on sudden speed drops, and their evaluation against reported incidents."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    sequence,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from kerbflow.functions import traffic
from kerbflow.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    elapsed_micros,
    period_index,
    shift,
)
from kerbflow.operators.frames import union_by_name
from kerbflow.operators.readings import build_location_timeline
from kerbflow.operators.timeline import Timeline, aggregate_as_of
from kerbflow.session import checkpoint

ALERT_COLUMNS = (
    "response_id",
    "location_id",
    "polled_at",
    "speed",
    "prev_polled_at",
    "prev_speed",
)

# Assumed incident duration when a report has no valid end time.
DEFAULT_DURATION = 30 * MINUTE

# Tolerance before and after an incident's start within which an alert matches the incident.
MATCH_BEFORE = 2 * MINUTE
MATCH_AFTER = 10 * MINUTE

# Time range before and after a report within which readings can confirm it.
EVIDENCE_BEFORE = 15 * MINUTE
EVIDENCE_AFTER = 5 * MINUTE


def incident_alerts(
    history: DataFrame,
    min_prev_speed: int = traffic.DROP_MIN_SPEED,
    max_speed_pct: int = traffic.DROP_KEEP_PCT,
    max_gap_s: int = traffic.DROP_MAX_GAP_S,
) -> DataFrame:
    """Return readings whose speed is at most ``max_speed_pct`` percent of the previous reading's.

    The previous reading must be within ``max_gap_s``, with a speed of at least ``min_prev_speed``.
    """
    return (
        build_location_timeline(history, "speed")
        .with_previous("polled_at", "speed")
        .filter(traffic.is_sudden_drop(min_prev_speed, max_speed_pct, max_gap_s))
        .select(*ALERT_COLUMNS)
    )


def alert_threshold_sweep(
    history: DataFrame,
    incidents: DataFrame,
    min_prev_speeds: Sequence[int] = (20, 30, 40),
    max_speed_pcts: Sequence[int] = (30, 40, 50, 60),
    match_before: int = MATCH_BEFORE,
    match_after: int = MATCH_AFTER,
) -> DataFrame:
    """Compute incident alert precision and recall for each pair of thresholds.

    An alert matches an incident at the same location if it falls within
    ``[started_at - match_before, started_at + match_after]``. The readings are sorted once, for
    the loosest thresholds; stricter thresholds filter that result.
    """
    threshold_grid = list(product(min_prev_speeds, max_speed_pcts))
    candidate_alerts = checkpoint(
        incident_alerts(history, min(min_prev_speeds), max(max_speed_pcts))
    )
    candidate_alerts = candidate_alerts.withColumnRenamed("response_id", "row_id")
    reports = incidents.filter(col("location_id").isNotNull()).select(
        "location_id", "started_at", col("incident_id").alias("row_id")
    )

    # An interval contains an event if the latest event as of its end is at or after its start.
    labeled_alerts = aggregate_as_of(
        candidate_alerts.withColumn("at", shift("polled_at", match_before)),
        reports.withColumn("at", col("started_at")),
        ["location_id"],
        earlier={"started_at": F.max},
    ).withColumn(
        "is_true", col("earlier_started_at") >= shift("polled_at", -match_after)
    )
    alert_times = {
        f"alert_{index}": when(traffic.is_sudden_drop(*thresholds), col("polled_at"))
        for index, thresholds in enumerate(threshold_grid)
    }
    reports_with_alert_times = aggregate_as_of(
        reports.withColumn("at", shift("started_at", match_after)),
        candidate_alerts.withColumns({"at": col("polled_at"), **alert_times}),
        ["location_id"],
        earlier=dict.fromkeys(alert_times, F.max),
    )

    def build_metrics(index: int, min_prev_speed: int, max_speed_pct: int) -> Column:
        is_alert = traffic.is_sudden_drop(min_prev_speed, max_speed_pct)
        is_detected = col(f"earlier_alert_{index}") >= shift(
            "started_at", -match_before
        )
        return struct(
            lit(min_prev_speed).alias("min_prev"),
            lit(max_speed_pct).alias("keep_pct"),
            count_if(is_alert).alias("n_alerts"),
            count_if(is_alert & col("is_true")).alias("n_true"),
            count_if(is_detected).alias("n_detected"),
            count("started_at").alias("n_incidents"),
        )

    metrics = array(
        *[
            build_metrics(index, *thresholds)
            for index, thresholds in enumerate(threshold_grid)
        ]
    )
    return (
        union_by_name(labeled_alerts, reports_with_alert_times)
        .agg(metrics.alias("tallies"))
        .select(inline("tallies"))
        .withColumn("alert_precision", try_divide("n_true", "n_alerts"))
        .withColumn("alert_recall", try_divide("n_detected", "n_incidents"))
        .drop("n_incidents")
    )


def incident_end() -> Column:
    """Return ``cleared_at`` if it is after the start, otherwise the start plus ``DEFAULT_DURATION``."""
    reported_end = when(col("cleared_at") > col("started_at"), col("cleared_at"))
    return reported_end.otherwise(shift("started_at", DEFAULT_DURATION))


def incident_impact(
    history: DataFrame, incidents: DataFrame, margin: int = HOUR
) -> DataFrame:
    """Compute a location's mean speed during each incident and for ``margin`` before and after.

    Running totals are looked up at the four interval bounds and subtracted. The cost is independent
    of incident duration, and overlapping incidents do not duplicate readings.
    """
    bounds = [
        shift("started_at", -margin),
        col("started_at"),
        incident_end(),
        shift(incident_end(), margin),
    ]
    normalized_kind = coalesce(
        nullif(lower(trim("incident_kind")), lit("")), lit("unknown")
    )
    probes = incidents.select(
        "location_id",
        col("incident_id").alias("row_id"),
        normalized_kind.alias("incident_kind"),
        posexplode(array(*[shift(bound, -MICROSECOND) for bound in bounds])).alias(
            "bound", "at"
        ),
    )
    readings = _with_as_of_columns(
        _filter_to_span_days(history, incidents, bounds[0], bounds[-1])
    )
    running_totals = aggregate_as_of(
        probes, readings, ["location_id"], earlier={"speed": F.sum, "n": F.sum}
    )

    def mean_speed(period: int) -> Column:
        return try_divide(
            _running_total_delta("earlier_speed", period),
            _running_total_delta("earlier_n", period),
        )

    return running_totals.groupBy(
        col("row_id").alias("incident_id"), "incident_kind"
    ).agg(
        _running_total_delta("earlier_n", 1).alias("n_during"),
        mean_speed(0).alias("speed_before"),
        mean_speed(1).alias("speed_during"),
        mean_speed(2).alias("speed_after"),
    )


def merge_overlapping_incidents(incidents: DataFrame) -> DataFrame:
    """Merge each location's reports that overlap in time, directly or transitively, into events.

    Reports with a null ``location_id`` are dropped.
    """
    reports = incidents.filter(col("location_id").isNotNull()).select(
        "location_id",
        "started_at",
        "incident_id",
        "reported_at",
        incident_end().alias("end"),
    )
    order_columns = ["started_at", "incident_id"]
    reports_with_max_end = Timeline(
        reports, ["location_id"], order_columns
    ).with_running(earlier={"end": F.max})
    return (
        Timeline(checkpoint(reports_with_max_end), ["location_id"], order_columns)
        .with_runs("incident_id", col("started_at") < col("earlier_end"))
        .groupBy(col("run_id").alias("first_incident_id"), "location_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("end").alias("ended_at"),
            F.min("reported_at").alias("first_reported_at"),
            count("*").alias("n_reports"),
        )
    )


def alert_lead_times(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return each incident's first matching alert and its lead time relative to the report."""
    probes = incidents.select(
        "location_id",
        "started_at",
        "reported_at",
        col("incident_id").alias("row_id"),
        shift("started_at", -MATCH_BEFORE - MICROSECOND).alias("at"),
    )
    next_alerts = aggregate_as_of(
        probes, _with_as_of_columns(alerts), ["location_id"], later={"polled_at": F.min}
    )
    is_match = col("later_polled_at") <= shift("started_at", MATCH_AFTER)
    alerted_at = when(is_match, col("later_polled_at"))
    return next_alerts.select(
        col("row_id").alias("incident_id"),
        "location_id",
        alerted_at.alias("alerted_at"),
        (elapsed_micros(alerted_at, "reported_at") / SECOND).alias("lead_seconds"),
    )


def is_evidence() -> Column:
    """Return whether a reading is congested and arrived in time to confirm a report."""
    congested = traffic.has_free_flow() & traffic.is_congested()
    return congested & traffic.is_timely("polled_at", "landed_at")


def confirm_reports(
    reports: DataFrame, evidence: DataFrame, min_evidence: int = 2
) -> DataFrame:
    """Count ``evidence`` readings around each report; confirm those with at least ``min_evidence``."""
    window_end = shift("reported_at", EVIDENCE_AFTER)
    bounds = array(shift("reported_at", -EVIDENCE_BEFORE - MICROSECOND), window_end)
    probes = reports.select(
        "location_id",
        "reported_at",
        col("incident_id").alias("row_id"),
        posexplode(bounds).alias("bound", "at"),
    )
    readings = _with_as_of_columns(evidence)
    evidence_stats = aggregate_as_of(
        probes,
        readings,
        ["location_id"],
        earlier={"n": F.sum},
        later={"polled_at": F.min},
    )
    evidence_time = when(col("later_polled_at") <= window_end, col("later_polled_at"))
    return (
        evidence_stats.groupBy(col("row_id").alias("incident_id"), "location_id")
        .agg(
            _running_total_delta("earlier_n", 0).alias("n_slow"),
            F.min(evidence_time).alias("first_slow_at"),
        )
        .withColumn("confirmed", col("n_slow") >= min_evidence)
    )


def _filter_to_span_days(
    history: DataFrame, spans: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Filter readings to the locations and days covered by ``spans``, usually a small subset."""
    day = period_index("polled_at", DAY)
    min_day, max_day = history.agg(F.min(day), F.max(day)).first()
    start_day = greatest(period_index(start, DAY), lit(min_day or 0))
    end_day = least(period_index(end, DAY), lit(max_day or 0))
    days = explode(when(start_day <= end_day, sequence(start_day, end_day))).alias(
        "day"
    )
    span_days = spans.select("location_id", days)
    return history.withColumn("day", day).join(
        span_days, ["location_id", "day"], "semi"
    )


def _with_as_of_columns(readings: DataFrame) -> DataFrame:
    """Add the columns required by ``aggregate_as_of``, plus a constant ``n`` for counting rows."""
    columns = {"at": col("polled_at"), "row_id": col("response_id"), "n": lit(1)}
    return readings.withColumns(columns)


def _running_total_delta(total_column: str, period: int) -> Column:
    """Return an aggregate for the change in a running total from bound ``period`` to the next."""
    sign = when(col("bound") == period + 1, 1).when(col("bound") == period, -1)
    return F.sum(sign * zeroifnull(total_column))
