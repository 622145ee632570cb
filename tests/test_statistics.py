"""Tests for sketches, sampling and statistics whose ties and thresholds need exact arithmetic."""

from collections import Counter
from datetime import date, timedelta

import pytest

from kerbflow.operators import baselines, congestion, series
from kerbflow.plans.speeds import dashboard_sample
from kerbflow.sources.tables import Tables
from tests.rows import at, make_df, history, reading, collect_sorted_tuples


def test_approx_distinct_counts_are_within_five_percent(spark):
    congested_by_day = {
        0: range(3),
        1: range(60_000),
        2: range(50_000, 90_000),
        8: [],
        9: [],
    }
    rows = [
        (location_id, at(day=day), 10, 60)
        for day, ids in congested_by_day.items()
        for location_id in ids
    ]
    rows += [
        (-1, at(day=day), 10, free_flow)
        for day in congested_by_day
        for free_flow in (None, 0, 20)
    ]
    schema = (
        "location_id bigint, polled_at timestamp, speed bigint, free_flow_speed bigint"
    )
    actual = collect_sorted_tuples(
        congestion.approx_congested_locations(make_df(spark, rows + rows[:9], schema))
    )
    assert [row[0] for row in actual] == [
        at(day=day).date() for day in congested_by_day
    ]
    for day, (_, daily_count, weekly_count) in zip(
        congested_by_day, actual, strict=True
    ):
        weekly_ids = {
            location_id
            for offset in range(7)
            for location_id in congested_by_day.get(day - offset, [])
        }
        assert daily_count == pytest.approx(len(congested_by_day[day]), rel=0.05)
        assert weekly_count == pytest.approx(len(weekly_ids), rel=0.05)


def test_dashboard_sample_is_stratified_by_location(spark, awkward_dir):
    columns = ("location_id", "polled_at", "response_id", "speed")
    readings = collect_sorted_tuples(Tables(spark, awkward_dir).readings, *columns)
    sample = collect_sorted_tuples(
        dashboard_sample(spark, awkward_dir), *columns, "slot", "weight"
    )
    assert {row[:4] for row in sample} <= set(readings)
    for location_id, count in Counter(row[0] for row in readings).items():
        location_sample = [row for row in sample if row[0] == location_id]
        assert [row[4] for row in location_sample] == list(range(1, min(count, 50) + 1))
        assert sum(row[5] for row in location_sample) == pytest.approx(count)


def test_clip_outliers_keeps_speed_exactly_at_threshold():
    assert baselines.clip_outliers([50, 60], [9, 1], 3) == (10, 0, 51, 3)
    assert baselines.clip_outliers([50, 60], [10, 1], 3) == (10, 1, 50, 0)
    assert baselines.clip_outliers([0, 2**62], [9 * 10**12, 10**12], 3)[1] == 0


def test_outlier_clipping_iterates_until_convergence(spark):
    outliers = [4**power for power in range(30)]
    rows = [reading(n, at(8), speed) for n, speed in enumerate([0] * 40 + outliers)]
    assert collect_sorted_tuples(
        baselines.compute_robust_baseline(history(spark, rows))
    ) == [(1, 8, 40, 30, 0, 0)]


def test_level_shift_ties_resolve_to_earliest_split(spark):
    daily_speeds = {
        1: [50] * 9,
        2: [20, 20, 20, 70, 20, 20, 20],
        3: [40, 40, 40, 46, 46, 46],
        4: [9] * 5,
    }
    # Hourly means with a fractional part of 1/3 cannot be represented exactly as doubles.
    rows = [
        reading(
            len(daily_speeds) * 100 * day + 10 * location_id + n,
            at(day=day),
            speed + delta,
            location_id,
        )
        for location_id, speeds in daily_speeds.items()
        for day, speed in enumerate(speeds)
        for n, delta in enumerate([0, 0, int(location_id != 3)])
    ]
    shifts_df = baselines.detect_level_shifts(history(spark, rows))
    assert collect_sorted_tuples(
        shifts_df, "location_id", "shift_date", "is_shift"
    ) == [
        (1, date(2025, 3, 6), False),
        (2, date(2025, 3, 6), True),
        (3, date(2025, 3, 6), False),
    ]


def test_alert_cooldown_over_a_month_of_continuous_congestion(spark):
    window_starts = [at(minute=5 * i) for i in range(30 * 288 + 2)]
    schema = "location_name string, window_start timestamp"
    alerts_df = make_df(spark, [("", start) for start in window_starts], schema)
    assert collect_sorted_tuples(
        congestion.apply_alert_cooldown(alerts_df), "window_start", "n_suppressed"
    ) == [
        *[(start, 5) for start in window_starts[:-2:6]],
        (window_starts[-2], 1),
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_smoothed_speed_matches_ewma_across_days_and_gaps(spark):
    time, smoothed, rows, expected = at(), 0.0, [], []
    for i in range(3000):
        gap_seconds = 4e7 if i == 2000 else (1e-6, 45, 200)[i % 3]
        time = time + timedelta(seconds=gap_seconds)
        speed = i * 37 % 101 - 5
        decay = 0.5 ** (gap_seconds / 300) if i else 0
        smoothed = decay * smoothed + (1 - decay) * speed
        rows.append(reading(i, time, speed))
        expected.append(smoothed)
    actual = collect_sorted_tuples(
        series.smoothed_speed(history(spark, rows)), "polled_at", "smoothed"
    )
    assert [value for _, value in actual] == pytest.approx(expected, abs=1e-9)
