"""Feed quality checks for missing, late, stuck or invalid data and for schema drift."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnan,
    lead,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kerbflow.functions import clock, json_values, traffic
from kerbflow.functions.clock import DAY, HOUR, MINUTE, SECOND
from kerbflow.operators.frames import union_by_name, sum_columns
from kerbflow.operators.readings import (
    deduplicate_readings,
    join_locations,
    build_location_timeline,
)
from kerbflow.operators.responses import (
    SEGMENT_KEY,
    filter_status,
    is_successful,
    parse_flow,
    fill_missing_poll_time,
)

ALLOWED_LATENESS_S = (30, 120, 600, 3600, 86400)


def count_response_outcomes(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Count duplicate, failed, rejected, unlisted and loaded rows per location and landing date."""
    group_keys = ["location_id", "landed_date"]
    succeeded = col("answered")
    is_valid = col("usable")
    distinct_responses = (
        parse_flow(responses.withColumn("body", when(is_successful(), col("body"))))
        .groupBy(
            "response_id",
            "location_id",
            clock.utc_date("landed_at").alias("landed_date"),
            is_successful().alias("answered"),
            col("reason").isNull().alias("usable"),
        )
        .agg(F.count("*").alias("rows"))
    )
    daily_counts = distinct_responses.groupBy(*group_keys).agg(
        F.sum("rows").alias("n_rows"),
        F.sum(col("rows") - 1).alias("n_copies"),
        count_if(~succeeded).alias("n_failed"),
        count_if(succeeded & ~is_valid).alias("n_rejected"),
        count_if(is_valid).alias("n_usable"),
    )
    return (
        _with_listed_flag(daily_counts, locations, "left")
        .withColumn("n_unlisted", when(_is_unlisted(), col("n_usable")).otherwise(0))
        .withColumn("n_loaded", col("n_usable") - col("n_unlisted"))
        .drop("n_usable", "listed")
    )


def find_feed_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of failed requests per location, with their most common status and recovery time."""
    requests = fill_missing_poll_time(responses, col("landed_at"))
    timeline = build_location_timeline(
        requests,
        zeroifnull("status_code").alias("status"),
        (~is_successful()).alias("failed"),
    )
    # A run continues after every failure, so it also includes the successful request that ends it.
    failed = col("failed")
    status_counts = (
        timeline.with_runs("response_id", col("prev_failed"), "failed")
        .filter(failed | col("prev_failed"))
        .groupBy("location_id", "run_id", "status", "failed")
        .agg(F.count("*").alias("times"), F.min("polled_at").alias("polled_at"))
    )
    frequency_sort_key = struct(-col("times"), "status")
    return (
        status_counts.groupBy("location_id", col("run_id").alias("first_response_id"))
        .agg(
            F.min("polled_at").alias("started_at"),
            F.sum(when(failed, col("times"))).alias("n_failed"),
            F.min(when(failed, frequency_sort_key))["status"].alias("main_status"),
            F.min(when(~failed, col("polled_at"))).alias("recovered_at"),
        )
        .filter(col("n_failed") >= min_failures)
    )


def find_poll_gaps(history: DataFrame, max_gap: int = 90 * MINUTE) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive polls of a location."""
    return (
        find_event_gaps(history, "polled_at", max_gap)
        .filter(col("gap_end").isNotNull())
        .withColumn(
            "gap_seconds", clock.elapsed_micros("gap_start", "gap_end") / SECOND
        )
    )


def find_event_gaps(events: DataFrame, time_column: str, max_gap: int) -> DataFrame:
    """Find each location's gaps longer than ``max_gap`` and its trailing gap (null ``gap_end``).

    Such a gap cannot fit inside a time bucket of length ``max_gap``, so only the first and last
    event of each bucket are sorted: a few rows per location per day, regardless of event volume.
    """
    buckets = events.groupBy(
        "location_id", clock.period_index(time_column, max_gap)
    ).agg(F.min(time_column).alias("first"), F.max(time_column).alias("gap_start"))
    next_event_time = lead("first").over(
        Window.partitionBy("location_id").orderBy("first")
    )
    return buckets.select(
        "location_id", "gap_start", next_event_time.alias("gap_end")
    ).filter(
        col("gap_end").isNull()
        | (clock.elapsed_micros("gap_start", "gap_end") > max_gap)
    )


def find_stuck_feeds(
    history: DataFrame, min_readings: int = 10, min_duration: int = 30 * MINUTE
) -> DataFrame:
    """Find long runs of consecutive readings in which a location reports an identical speed."""
    # Most runs have a single reading. Filtering to repeats drops those before the shuffle; the
    # first reading of a longer run is still available as the predecessor of the second.
    speed_unchanged = col("speed") == col("prev_speed")
    return (
        build_location_timeline(history, "speed")
        .with_runs("response_id", speed_unchanged, "polled_at", "speed")
        .filter(speed_unchanged)
        .groupBy("location_id", col("run_id").alias("first_response_id"))
        .agg(
            F.min("prev_polled_at").alias("started_at"),
            F.max("polled_at").alias("ended_at"),
            F.min("speed").alias("speed"),
            (F.count("*") + 1).alias("n_readings"),
        )
        .filter(col("n_readings") >= min_readings)
        .filter(clock.elapsed_micros("started_at", "ended_at") >= min_duration)
    )


def find_speed_spikes(
    history: DataFrame,
    half_window: int = 2,
    max_span_s: int = 600,
    min_deviation: int = 15,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Detect speed outliers with a Hampel filter over ``half_window`` readings on either side.

    ``median_speed`` is the replacement value for a spike.
    """

    def median(values: Column) -> Column:
        return sort_array(values)[half_window]

    # Each row evaluates the reading at the center of its trailing window.
    window_size = 2 * half_window + 1
    trailing_windows = build_location_timeline(history, "speed").with_trail(
        window_size, "response_id", "polled_at", "speed"
    )
    speeds = col("trail_speed")
    median_speed = col("median_speed")
    deviation = F.abs(speeds[half_window] - median_speed)
    return (
        trailing_windows.filter(
            clock.elapsed_micros(col("trail_polled_at")[0], "polled_at")
            <= max_span_s * SECOND
        )
        .withColumn("median_speed", median(speeds))
        .filter(deviation > min_deviation)
        .withColumn(
            "mad",
            median(
                array(*[F.abs(speeds[i] - median_speed) for i in range(window_size)])
            ),
        )
        .filter(deviation > mad_multiplier * col("mad"))
        .select(
            col("trail_response_id")[half_window].alias("response_id"),
            "location_id",
            col("trail_polled_at")[half_window].alias("polled_at"),
            speeds[half_window].alias("speed"),
            "median_speed",
            "mad",
        )
    )


def arrival_lateness(
    readings: DataFrame,
    thresholds_s: Sequence[int] = ALLOWED_LATENESS_S,
    window_duration: int = 5 * MINUTE,
) -> DataFrame:
    """Count late readings and affected windows per day for each allowed-lateness threshold."""
    delay = clock.elapsed_micros("polled_at", "landed_at")
    late_columns = {seconds: f"late_{seconds}" for seconds in thresholds_s}
    # Only late readings need grouping by window; the rest collapse into one group per day.
    is_late = delay > min(thresholds_s) * SECOND
    window_counts = readings.groupBy(
        clock.utc_date("polled_at").alias("poll_date"),
        when(is_late, col("location_id")),
        when(is_late, clock.period_index("polled_at", window_duration)),
    ).agg(
        F.count("*").alias("n_readings"),
        count_if(delay < 0).alias("n_early"),
        *[
            count_if(delay > seconds * SECOND).alias(name)
            for seconds, name in late_columns.items()
        ],
    )
    threshold_metrics = [
        struct(
            lit(seconds).alias("allowed_seconds"),
            F.sum(name).alias("n_late"),
            (F.sum(name) / F.sum("n_readings")).alias("late_share"),
            count_if(col(name) > 0).alias("n_windows_hit"),
        )
        for seconds, name in late_columns.items()
    ]
    return (
        window_counts.groupBy("poll_date")
        .agg(
            *sum_columns("n_readings", "n_early"),
            array(*threshold_metrics).alias("choices"),
        )
        .select("poll_date", "n_readings", "n_early", inline("choices"))
        .select(
            "poll_date",
            "allowed_seconds",
            "n_readings",
            "n_early",
            "n_late",
            "late_share",
            "n_windows_hit",
        )
    )


def body_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the response fields and JSON types observed each day, with their first-seen dates."""
    body_schemas = json_values.extract_fields(
        filter_status(responses), "body", SEGMENT_KEY, shape=json_values.member_types()
    )
    daily_schemas = (
        body_schemas.filter(col("shape").isNotNull())
        .select(
            "response_id", clock.utc_date("landed_at").alias("landed_date"), "shape"
        )
        .distinct()
        .groupBy("landed_date", "shape")
        .agg(F.count("*").alias("n_responses"))
    )
    # Append a null sentinel field to every schema; its count gives the daily response total.
    field_counts = (
        daily_schemas.select("*", inline(concat("shape", array(lit(None)))))
        .groupBy(
            "landed_date",
            col("key").alias("field_name"),
            col("value").alias("json_type"),
        )
        .agg(*sum_columns("n_responses"))
    )
    daily_total = when(col("field_name").isNull(), col("n_responses"))
    day_window = Window.partitionBy("landed_date")
    field_window = Window.partitionBy("field_name", "json_type")
    return (
        field_counts.withColumn(
            "share", col("n_responses") / F.max(daily_total).over(day_window)
        )
        .filter(col("field_name").isNotNull())
        .withColumn("first_seen", F.min("landed_date").over(field_window))
    )


def with_broken_rules(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the validation rules that each stored reading fails."""
    speed = col("speed")
    free_flow = col("free_flow_speed")
    count = col("vehicle_count")
    expected_count = traffic.estimate_vehicle_count(speed, free_flow)
    tolerance = traffic.COUNT_NOISE
    rules = {
        "unlisted_location": _is_unlisted(),
        "negative_speed": speed < 0,
        "bad_free_flow": coalesce(free_flow <= 0, speed > 0),
        "bad_count": when(speed <= 0, count != expected_count).otherwise(
            (free_flow > 0)
            & ~count.between(expected_count - tolerance, expected_count + tolerance)
        ),
        "bad_travel_time": col("travel_time") <= 0,
        "bad_confidence": isnan("confidence") | ~col("confidence").between(0, 1),
        "landed_early": col("landed_at") < col("polled_at"),
    }
    violations = array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    return _with_listed_flag(readings, locations, "left").select(
        *readings.columns, violations.alias("broken_rules")
    )


def location_coverage(
    history: DataFrame, locations: DataFrame, inactivity_threshold: int = DAY
) -> DataFrame:
    """Report each location's status (active, silent, never polled, unlisted) and hourly coverage."""
    hour = clock.period_index("polled_at", HOUR)
    history_span = history.agg(
        struct(
            (F.max(hour) - F.min(hour) + 1).alias("hours"),
            F.max("polled_at").alias("now"),
        )
    ).scalar()
    poll_stats = (
        deduplicate_readings(history)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("n_readings"),
            count_distinct(hour).alias("n_hours"),
            F.max("polled_at").alias("last_polled_at"),
        )
    )
    status = (
        when(_is_unlisted(), "unlisted")
        .when(col("last_polled_at").isNull(), "never_polled")
        .when(
            clock.elapsed_micros("last_polled_at", "span.now") > inactivity_threshold,
            "silent",
        )
        .otherwise("active")
    )
    return (
        _with_listed_flag(poll_stats, locations, "full")
        .fillna(0, ["n_readings", "n_hours"])
        .withColumn("span", history_span)
        .select(
            "location_id",
            status.alias("status"),
            "n_readings",
            "n_hours",
            zeroifnull(col("n_hours") / col("span.hours")).alias("coverage"),
            "last_polled_at",
        )
    )


def score_location_quality(
    history: DataFrame, responses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Score each listed location's feed from 0 to 1 to identify locations to replace.

    Four fault rates are measured: the fraction of requests in outages, of time between the first
    and last reading lost to gaps, of stuck readings, and of spikes. A rate is 0 if its denominator
    is zero or null. ``score`` is the product of ``1 - rate``, or 0 if there are no readings.
    """

    def aggregate_by_location(df: DataFrame, **aggregates: Column) -> DataFrame:
        return df.groupBy("location_id").agg(
            *[aggregates[name].alias(name) for name in aggregates]
        )

    def safe_divide(numerator: str, denominator: str) -> Column:
        return zeroifnull(try_divide(numerator, denominator))

    span_seconds = clock.elapsed_micros(F.min("polled_at"), F.max("polled_at")) / SECOND
    metrics = union_by_name(
        aggregate_by_location(
            deduplicate_readings(history),
            n_readings=F.count("*"),
            span_seconds=span_seconds,
        ),
        aggregate_by_location(responses, n_requests=count_distinct("response_id")),
        aggregate_by_location(find_feed_outages(responses), n_failed=F.sum("n_failed")),
        aggregate_by_location(
            find_poll_gaps(history), gap_seconds=F.sum("gap_seconds")
        ),
        aggregate_by_location(find_stuck_feeds(history), n_frozen=F.sum("n_readings")),
        aggregate_by_location(find_speed_spikes(history), n_spikes=F.count("*")),
    )
    totals = metrics.groupBy("location_id").agg(
        *sum_columns(*metrics.drop("location_id").columns)
    )
    fault_rates = {
        "outage_share": safe_divide("n_failed", "n_requests"),
        "gap_share": safe_divide("gap_seconds", "span_seconds"),
        "frozen_share": safe_divide("n_frozen", "n_readings"),
        "spike_share": safe_divide("n_spikes", "n_readings"),
    }
    score = greatest(math.prod(1 - rate for rate in fault_rates.values()), lit(0.0))
    return locations.join(totals, "location_id", "left").select(
        "location_id",
        zeroifnull("n_readings").alias("n_readings"),
        *[rate.alias(name) for name, rate in fault_rates.items()],
        when(col("n_readings") > 0, score).otherwise(0.0).alias("score"),
    )


def _with_listed_flag(df: DataFrame, locations: DataFrame, how: str) -> DataFrame:
    return join_locations(
        df, locations.select("location_id", lit(True).alias("listed")), how
    )


def _is_unlisted() -> Column:
    return col("listed").isNull()
