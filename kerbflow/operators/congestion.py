"""Congestion metrics for roads running below half their free-flow speed.

Functions that take ``enriched_readings`` expect readings joined with their locations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    element_at,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
    when,
    window,
)

from kerbflow.functions import clock
from kerbflow.functions.clock import MINUTE, SECOND
from kerbflow.functions.traffic import has_free_flow, is_congested
from kerbflow.operators.frames import sum_columns
from kerbflow.operators.readings import (
    flow_totals,
    join_locations,
    build_location_timeline,
    poll_hour,
    speed_ratio,
)
from kerbflow.session import checkpoint

# Placeholder for the previous notification time when a road has had no notifications yet.
_NO_NOTIFICATION_SENTINEL = -(2**62)
_DAY_STATE_SCHEMA = "struct<day: bigint, before: bigint, after: bigint>"


def congestion_alerts(
    enriched_readings: DataFrame,
    threshold: float = 0.5,
    duration: str = "5 minutes",
    key: str = "location_name",
) -> DataFrame:
    """Return windows where a road's speed ratio is below ``threshold``. Supports streaming."""
    return filter_congested_windows(
        flow_totals(enriched_readings, key, window("polled_at", duration)),
        threshold,
        key,
    )


def filter_congested_windows(
    window_totals: DataFrame, threshold: float, key: str = "location_name"
) -> DataFrame:
    """Filter flow totals per ``key`` and ``window`` to speed ratios below ``threshold``."""
    speed_ratios = window_totals.select(
        key, col("window.start").alias("window_start"), speed_ratio(), "n_readings"
    )
    return speed_ratios.filter(col("speed_ratio") < threshold)


def apply_alert_cooldown(alerts: DataFrame, cooldown: int = 30 * MINUTE) -> DataFrame:
    """Throttle congestion alerts to notifications at least ``cooldown`` apart per road.

    Whether an alert is sent depends on the previous notification, which requires a sequential
    fold. Only a day's first few alerts can be its first notification, so each day is folded once
    per candidate. Chaining those results gives each day's initial state without collecting all of
    a road's alerts in one task.
    """
    day_start = unix_micros(
        clock.period_start("window_start", max(clock.DAY, cooldown))
    )
    starts = sort_array(collect_list(unix_micros("window_start"))).alias("starts")
    daily_alerts = checkpoint(
        alerts.groupBy("location_name", day_start.alias("day")).agg(starts)
    )

    def append_if_due(sent_times: Column, start: Column) -> Column:
        is_due = start >= element_at(sent_times, -1) + cooldown
        return when(is_due, array_append(sent_times, start)).otherwise(sent_times)

    # Seed each day with the previous notification to count the alerts it suppresses that day.
    return (
        daily_alerts.join(
            _propagate_cooldown_across_days(daily_alerts, cooldown),
            ["location_name", "day"],
        )
        .withColumn(
            "sent", explode(aggregate("starts", array("before"), append_if_due))
        )
        .filter(col("sent") > _NO_NOTIFICATION_SENTINEL)
        .groupBy("location_name", timestamp_micros("sent").alias("window_start"))
        .agg(
            (F.sum(_count_alerts_within(col("sent"), cooldown)) - 1).alias(
                "n_suppressed"
            )
        )
    )


def _propagate_cooldown_across_days(
    daily_alerts: DataFrame, cooldown: int
) -> DataFrame:
    """Return each road's last notification time as of the start and end of each day."""

    def update_last_sent(last_sent: Column, start: Column) -> Column:
        return when(start >= last_sent + cooldown, start).otherwise(last_sent)

    def build_candidate(first_sent: Column) -> Column:
        return struct(
            first_sent.alias("first"),
            aggregate("starts", first_sent, update_last_sent).alias("last"),
        )

    def append_day_state(states: Column, day: Column) -> Column:
        prev_sent = coalesce(
            try_element_at(states, lit(-1))["after"], lit(_NO_NOTIFICATION_SENTINEL)
        )
        selected = get(
            F.filter(
                day["ways"],
                lambda candidate: candidate["first"] >= prev_sent + cooldown,
            ),
            0,
        )
        day_state = struct(day["day"], prev_sent, coalesce(selected["last"], prev_sent))
        return array_append(states, day_state.cast(_DAY_STATE_SCHEMA))

    road_window = Window.partitionBy("location_name").orderBy("day")
    candidate_starts = F.slice(
        "starts", 1, _count_alerts_within(col("day"), cooldown) + 1
    )
    cooldown_expired = (
        col("ways")[0]["first"] >= lag("end").over(road_window) + cooldown
    )
    day_states = aggregate(
        "days", array().cast(f"array<{_DAY_STATE_SCHEMA}>"), append_day_state
    )
    return (
        daily_alerts.withColumns(
            {
                "ways": transform(candidate_starts, build_candidate),
                "end": array_max("starts"),
            }
        )
        .withColumn("after_quiet", cooldown_expired)
        .withColumn("chain", count_if("after_quiet").over(road_window))
        .groupBy("location_name", "chain")
        .agg(sort_array(collect_list(struct("day", "ways"))).alias("days"))
        .select("location_name", inline(day_states))
    )


def _count_alerts_within(start: Column, duration: int) -> Column:
    return size(
        F.filter(
            "starts",
            lambda alert_time: (start <= alert_time) & (alert_time < start + duration),
        )
    )


def find_congestion_episodes(
    history: DataFrame, max_gap_s: int = 300, min_duration: int = 5 * MINUTE
) -> DataFrame:
    """Find runs of consecutive congested readings per location lasting at least ``min_duration``."""
    timeline = build_location_timeline(
        history.filter(has_free_flow()),
        "speed",
        "free_flow_speed",
        is_congested().alias("congested"),
    )
    within_max_gap = (
        clock.elapsed_micros("prev_polled_at", "polled_at") <= max_gap_s * SECOND
    )
    continues_run = col("prev_congested") & within_max_gap
    return (
        timeline.with_runs("response_id", continues_run, "polled_at", "congested")
        .filter("congested")
        .groupBy("location_id", col("run_id").alias("first_response_id"))
        .agg(
            F.min("polled_at").alias("started_at"),
            F.max("polled_at").alias("ended_at"),
            count("*").alias("n_readings"),
            F.min("speed").alias("min_speed"),
            (F.sum("speed") / F.sum("free_flow_speed")).alias("speed_ratio"),
        )
        .filter(clock.elapsed_micros("started_at", "ended_at") >= min_duration)
    )


def find_congestion_onsets(history: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Find congested readings that follow an uncongested reading within ``max_gap_s``."""
    timeline = build_location_timeline(
        history.filter(has_free_flow()), is_congested().alias("congested")
    )
    within_max_gap = (
        clock.elapsed_micros("prev_polled_at", "polled_at") <= max_gap_s * SECOND
    )
    return (
        timeline.with_previous("polled_at", "congested")
        .filter(col("congested") & ~col("prev_congested") & within_max_gap)
        .select("response_id", "location_id", "polled_at")
    )


def congestion_level_rollup(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Count readings by congestion level per road and day, with subtotals and a grand total."""
    speed = col("speed")
    free_flow = col("free_flow_speed")
    # Order matters: each reading is assigned the first matching level.
    levels = {
        "n_stopped": speed <= 0,
        "n_unknown": free_flow.isNull() | (free_flow <= 0),
        "n_heavy": is_congested(),
        "n_moderate": speed * 4 < free_flow * 3,
        "n_free": lit(True),
    }
    level = coalesce(
        *[when(condition, index) for index, condition in enumerate(levels.values())]
    )
    counts = [
        count_if(col("level") == index).alias(name) for index, name in enumerate(levels)
    ]
    daily_counts = (
        readings.withColumn("level", level)
        .groupBy("location_id", clock.utc_date("polled_at").alias("poll_date"))
        .agg(*counts)
    )
    scope = lit(["road_day", "road", "day", "all"])[grouping_id()]
    n_points = count_distinct("location_id").alias("n_points")
    return (
        join_locations(daily_counts, locations)
        .cube("location_name", "poll_date")
        .agg(scope.alias("scope"), n_points, *sum_columns(*levels))
        .select("scope", "location_name", "poll_date", "n_points", *levels)
    )


def worst_roads_daily(enriched_readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's ``top_n`` most congested roads and report each road's worst hour.

    Hourly sums are pivoted into columns, so road names are shuffled per day rather than per hour.
    """
    hourly_sums, hourly_ratios = [], []
    for hour in range(24):
        for name in ("speed", "free_flow_speed"):
            hourly_sums.append(
                F.sum(when(col("hour") == hour, col(name))).alias(f"{name}_{hour}")
            )
        free_flow = col(f"free_flow_speed_{hour}")
        ratio = (col(f"speed_{hour}") / free_flow).alias("ratio")
        hourly_ratios.append(
            when(free_flow.isNotNull(), struct(ratio, lit(hour).alias("hour")))
        )
    rank_window = Window.partitionBy("poll_date").orderBy(
        "speed_ratio", "location_name"
    )
    return (
        enriched_readings.filter(has_free_flow())
        .withColumn("hour", clock.hour_of_day("polled_at"))
        .groupBy("location_name", clock.utc_date("polled_at").alias("poll_date"))
        .agg(
            *sum_columns("speed", "free_flow_speed"),
            count("*").alias("n_readings"),
            *hourly_sums,
        )
        .select(
            "*",
            speed_ratio(),
            array_min(array(*hourly_ratios))["hour"].alias("worst_hour"),
        )
        .withColumn("place", row_number().over(rank_window))
        # Spark applies this limit per task before the shuffle, so no task sorts a whole day.
        .filter(col("place") <= top_n)
        .select(
            "poll_date",
            "place",
            "location_name",
            "speed_ratio",
            "n_readings",
            "worst_hour",
        )
    )


def find_recurring_bottlenecks(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Find locations congested at the same hour on at least half of their observed working days."""
    group_keys = ["location_id", "hour_of_day"]
    # Gaps and islands: consecutive congested days share a running count of uncongested days.
    streak_id = count_if(~is_congested()).over(
        Window.partitionBy(*group_keys).orderBy("hour_start")
    )
    streaks = (
        flow_totals(
            readings.filter(clock.is_working_day("polled_at")),
            "location_id",
            poll_hour(),
        )
        .withColumn("hour_of_day", clock.hour_of_day("hour_start"))
        .withColumn("streak", streak_id)
        .groupBy(*group_keys, "streak")
        .agg(
            count("*").alias("n_days"),
            count_if(is_congested()).alias("n_congested"),
            F.max(when(is_congested(), clock.utc_date("hour_start"))).alias(
                "last_congested"
            ),
        )
    )
    return (
        streaks.groupBy(*group_keys)
        .agg(
            *sum_columns("n_days", "n_congested"),
            F.max("n_congested").alias("longest_streak"),
            F.max("last_congested").alias("last_congested"),
        )
        .filter((col("n_days") >= min_days) & (col("n_congested") * 2 >= col("n_days")))
    )


def network_congestion_index(readings: DataFrame) -> DataFrame:
    """Compute hourly network congestion, counting each location once regardless of poll rate."""
    location_hourly = (
        readings.filter(has_free_flow())
        .groupBy("location_id", poll_hour())
        .agg(
            *sum_columns("speed", "free_flow_speed"),
            avg("speed").alias("mean_speed"),
            avg("vehicle_count").alias("mean_count"),
        )
    )
    total_vehicles = F.sum("mean_count")
    weighted_speed_sum = F.sum(col("mean_speed") * col("mean_count"))
    return location_hourly.groupBy("hour_start").agg(
        count("*").alias("n_points"),
        count_if(is_congested()).alias("n_congested"),
        avg(speed_ratio()).alias("avg_ratio"),
        total_vehicles.alias("vehicles"),
        when(total_vehicles > 0, weighted_speed_sum / total_vehicles).alias(
            "weighted_speed"
        ),
    )


def approx_congested_locations(
    history: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct congested locations per day and trailing week with HyperLogLog sketches.

    The default precision has a standard error of 0.8% and uses 8 KB per day.
    """
    congested_location_id = when(has_free_flow() & is_congested(), col("location_id"))
    daily_sketches = history.groupBy(clock.utc_date("polled_at").alias("day")).agg(
        hll_sketch_agg(congested_location_id, precision_bits).alias("points")
    )
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("points"))
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(7)))))
        .groupBy(date_add("day", "age").alias("poll_date"))
        .agg(
            F.max(daily_estimate).alias("points_day"),
            hll_sketch_estimate(hll_union_agg("points")).alias("points_week"),
        )
        .filter(col("points_day").isNotNull())
    )


def top_congested(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` locations by number of congested rows.

    The counts are exact. Partial counts are distributed across the cluster, whereas frequent-item
    sketches of useful accuracy would all have to be merged by a single task.
    """
    sort_order = [desc("est_rows"), asc("location_id")]
    top_locations = (
        history.filter(has_free_flow() & is_congested())
        .groupBy("location_id")
        .agg(count("*").alias("est_rows"))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # An unpartitioned window is safe here because its input is limited to top_n rows.
    return top_locations.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )
