"""Tests for parsing raw responses into readings, using synthetic and often invalid bodies."""

import json
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from kerbflow.functions import traffic
from kerbflow.operators import responses as steps
from kerbflow.operators.feed_health import body_schema_drift
from kerbflow.sources.landing import load_locations
from tests.rows import (
    SAMPLE_LOCATIONS,
    at,
    body,
    make_df,
    points,
    response,
    responses,
    collect_sorted_tuples,
    values,
)

# (raw speed, free-flow speed, speed noise, count noise, expected speed, expected count)
ARITHMETIC_CASES = [
    (60, 60, 0, 0, 60, 20),
    (30, 60, 2, -3, 32, 34),
    (6, 60, -2, 3, 4, 303),
    (5, 60, 2, 0, 5, 240),
    (5.5, 60, -2, 0, 3.5, 342),
    (1, 90, 2, 0, 1, 1800),
    (0, 60, 2, 3, 0, 100),
    (-4, 60, 2, 3, -4, 100),
    (100, 5, 0, -3, 100, 2),
    (40, 0, 0, -1, 40, 1),
    (0, None, 0, 0, 0, 100),
    (30, -10, 0, 0, 30, 6),
    (1e-300, 60, 0, 1, 1e-300, None),
]

REJECT_REASON_CASES = [
    (body(40), None),
    (body(40.5), None),
    (body(0, None), None),
    (body(-1, "n/a"), None),
    (f"\n {body(40)}\t\r\n", None),
    ('{"flowSegmentData":{"\\u0063urrentSpeed":4e1,"freeFlowSpeed":60}}', None),
    (
        '{"flowSegmentData":{"currentSpeed":"x","currentSpeed":4,"freeFlowSpeed":6}}',
        None,
    ),
    (json.dumps({"padding": "x" * 300_000} | json.loads(body(40))), None),
    (None, "malformed_json"),
    ("", "malformed_json"),
    ("  ", "malformed_json"),
    (body(40)[:-1], "malformed_json"),
    (body(40) + "]", "malformed_json"),
    (body(40) + ",1]", "malformed_json"),
    (body(40) + ",1", "malformed_json"),
    (body(40) + " trailing", "malformed_json"),
    (body(40).replace('"', "'"), "malformed_json"),
    (body(float("nan")), "malformed_json"),
    (body(40).replace("40", "040"), "malformed_json"),
    (body(40).replace("60", "60,"), "malformed_json"),
    ("null", "missing_field"),
    ('{"x":1}', "missing_field"),
    (f"[{body(40)}]", "missing_field"),
    (json.dumps({"flowSegmentData": body(40)}), "missing_field"),
    ('{"flowSegmentData":{"currentSpeed":0}}', "missing_field"),
    (
        '{"flowSegmentData":{"a":{"currentSpeed":1},"freeFlowSpeed":60}}',
        "missing_field",
    ),
    (body(40, None), "bad_value"),
    (body(40, "60"), "bad_value"),
    (body("40"), "bad_value"),
    (body("Infinity"), "bad_value"),
    (body(True), "bad_value"),
    (body([40]), "bad_value"),
    (body(None), "bad_value"),
]


def test_speed_and_count_arithmetic(spark):
    schema = "raw double, free double, a int, b int, speed double, count bigint"
    speed = traffic.add_speed_noise(col("raw"), col("a"))
    count = traffic.add_count_noise(
        traffic.estimate_vehicle_count(speed, col("free")), speed, col("b")
    )
    for row in (
        make_df(spark, ARITHMETIC_CASES, schema).select("*", speed, count).collect()
    ):
        assert row[4:6] == row[6:8]


def test_reject_reasons(spark):
    rows = [
        response(response_id, payload)
        for response_id, (payload, _) in enumerate(REJECT_REASON_CASES)
    ]
    actual = collect_sorted_tuples(
        steps.deduplicate_and_parse(responses(spark, rows)), "response_id", "reason"
    )
    assert actual == [
        (response_id, reason)
        for response_id, (_, reason) in enumerate(REJECT_REASON_CASES)
    ]


def test_failed_requests_are_excluded_from_readings_and_rejects(spark):
    statuses = [200, 204, 403, 503, None]
    rows = [response(n, body(40), status=status) for n, status in enumerate(statuses)]
    valid_df, rejects_df = steps.split_rejects(
        steps.deduplicate_and_parse(responses(spark, rows + rows))
    )
    assert values(valid_df, "response_id") == [0]
    assert rejects_df.isEmpty()


def test_parse_flow_enforces_speed_type(spark):
    responses_df = responses(spark, [response(1, body(40)), response(2, body(40.5))])
    parsed_df = steps.parse_flow(responses_df, speed_type="bigint")
    assert collect_sorted_tuples(parsed_df, "response_id", "raw_speed", "reason") == [
        (1, 40, None),
        (2, None, "bad_value"),
    ]
    with pytest.raises(ValueError, match="speed_type"):
        steps.parse_flow(responses_df, speed_type="string")


def test_metric_keys_are_configurable(spark):
    payload = '{"flowSegmentData":{"currentSpeed":1,"secs":7,"trust.level":0.5}}'
    metrics_df = steps.extract_flow_metrics(
        responses(spark, [response(1, payload)]), "secs", "trust.level"
    )
    assert collect_sorted_tuples(metrics_df) == [(1, 1, 1.0, None, 7, 0.5)]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    payloads = ['{"flowSegmentData":{"a":1,"A":[],"a":"1"}}', '{"flowSegmentData":{}}']
    drift_df = body_schema_drift(
        responses(spark, [response(*row) for row in enumerate(payloads)])
    )
    assert collect_sorted_tuples(drift_df, "field_name", "json_type", "share") == [
        ("A", "array", 0.5),
        ("a", "string", 0.5),
    ]


def test_noise_is_deterministic_uniform_and_independent(spark):
    key = col("id")
    noise_cols = [
        traffic.deterministic_noise(key, 42, "speed", 2),
        traffic.deterministic_noise(key, 42, "count", 3),
    ]
    rows = collect_sorted_tuples(
        spark.range(35_000).repartition(7).select(key, *noise_cols)
    )
    assert [row[1:] for row in rows[:6]] == [
        (-2, -3),
        (1, 2),
        (0, 0),
        (0, -3),
        (2, 3),
        (-1, -1),
    ]
    counts = Counter(row[1:] for row in rows)
    assert counts.keys() == {(a, b) for a in range(-2, 3) for b in range(-3, 4)}
    assert 870 < min(counts.values()) <= max(counts.values()) < 1130


def test_zero_amplitude_disables_noise(spark):
    responses_df = responses(
        spark, [response(response_id, body(30, -10)) for response_id in range(20)]
    )
    noiseless_df = (
        steps.deduplicate_and_parse(responses_df)
        .transform(steps.jitter_speed, amplitude=0)
        .transform(steps.estimate_vehicles)
        .transform(steps.jitter_count, amplitude=0)
    )
    assert set(collect_sorted_tuples(noiseless_df, "speed", "vehicle_count")) == {
        (30, 6)
    }


def test_coordinates_use_shortest_decimal_without_exponent(spark):
    rng = random.Random(1)
    longitudes = [
        0.0,
        -0.0,
        20.0,
        -180.0,
        0.001,
        0.0005,
        -0.00012345,
        1e-10,
        1.0203e-4,
        0.1 + 0.2,
    ]
    longitudes += [
        round(rng.uniform(-180, 180), rng.randrange(17)) for _ in range(20_000)
    ]
    longitudes += [
        round(rng.uniform(-0.002, 0.002), rng.randrange(20)) for _ in range(5_000)
    ]
    locations_df = points(
        spark,
        [(location_id, "", 1.5, lon) for location_id, lon in enumerate(longitudes)],
    )
    result_df = steps.with_coordinates(locations_df)
    assert collect_sorted_tuples(result_df, "location_id", "coordinates") == [
        (location_id, f"1.5, {Decimal(repr(lon)):f}")
        for location_id, lon in enumerate(longitudes)
    ]


def test_missing_poll_times_get_one_timestamp_per_batch(spark):
    assert (
        steps.fill_missing_poll_time(spark.range(100))
        .select("polled_at")
        .distinct()
        .count()
        == 1
    )
    partly_null_df = make_df(spark, [(at(8),), (None,)], "polled_at timestamp")
    assert values(steps.fill_missing_poll_time(partly_null_df, at(9)), "polled_at") == [
        at(8),
        at(9),
    ]


def test_invalid_timestamp_raises_only_in_strict_mode(spark):
    raw_df = make_df(
        spark, [("2025-03-03 08:00:00.5",), (None,), ("NaT",)], "time string"
    )
    assert values(steps.cast_timestamp(raw_df.limit(2), "time"), "time") == [
        None,
        at(8, 0, 0.5),
    ]
    lenient_df = steps.cast_timestamp(raw_df, "time", strict=False)
    assert values(lenient_df, "time") == [None, None, at(8, 0, 0.5)]
    with pytest.raises(SparkRuntimeException, match="not a timestamp: NaT"):
        steps.cast_timestamp(raw_df, "time").collect()


def test_loads_locations_from_rows_or_files(spark, tmp_path):
    csv_path = tmp_path / "points.csv"
    csv_path.write_text(
        "location_id,location_name,lat,lon\n"
        "1,Mill Lane,-33.5,20\n"
        '2," Quay, ""Old"" N\\S ",-33.25,20.125\n'
    )
    assert (
        collect_sorted_tuples(load_locations(spark, SAMPLE_LOCATIONS))
        == SAMPLE_LOCATIONS
    )
    assert (
        collect_sorted_tuples(load_locations(spark, csv_path, "csv"))
        == SAMPLE_LOCATIONS
    )
