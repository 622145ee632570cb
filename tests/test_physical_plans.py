"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql.functions import avg

from kerbflow.operators.readings import join_locations
from kerbflow.plans import anomalies, feed_health, ingest, speeds


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture(autouse=True)
def whole_scan_details(settings):
    settings("spark.sql.maxMetadataStringLength", 1000)


def test_average_speed_reads_four_columns_and_shuffles_twice(
    spark, awkward_dir, final_plan
):
    plan = final_plan(speeds.avg_speed(spark, awkward_dir))
    assert (
        "struct<response_id:bigint,location_id:bigint,polled_at:timestamp,speed:bigint>"
        in plan
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert not re.search("Python|Arrow|SortAggregate|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [ingest.project_readings, ingest.split_rejects, ingest.load_audit]
)
def test_body_is_parsed_once_and_status_filter_is_pushed_down(
    spark, awkward_dir, final_plan, query
):
    plan = final_plan(query(spark, awkward_dir))
    assert plan.count("parseJson") == 1
    assert "PushedFilters: [EqualNullSafe(status_code,200)" in plan


def test_feed_outages_prunes_body_column(spark, awkward_dir, final_plan):
    assert "body" not in final_plan(feed_health.feed_outages(spark, awkward_dir))


@pytest.mark.usefixtures("tiny_slices")
def test_incident_alerts_shuffle_once_by_location_and_slice(
    spark, awkward_dir, final_plan
):
    plan = final_plan(anomalies.incident_alerts(spark, awkward_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", plan) == [
        ("location_id", "_slice")
    ]
    assert plan.count("FileScan") == plan.count("Sort [") == 1


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("query", [speeds.smoothed_speed, speeds.dashboard_sample])
def test_two_branches_share_one_scan(spark, awkward_dir, final_plan, query):
    assert final_plan(query(spark, awkward_dir)).count("FileScan") == 1


@pytest.mark.usefixtures("tiny_slices")
def test_second_scan_is_filtered_to_skewed_locations(spark, awkward_dir, final_plan):
    plan = final_plan(feed_health.stuck_feeds(spark, awkward_dir))
    assert plan.count("FileScan") == 2
    assert "In(location_id" in plan


def test_locations_too_large_to_broadcast_use_skew_join(spark, settings, final_plan):
    settings("spark.sql.autoBroadcastJoinThreshold", "1k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    settings("spark.sql.shuffle.partitions", 32)
    readings_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id div 9) location_id", "id speed"
    )
    locations_df = spark.range(10_000).selectExpr(
        "id location_id", "string(id) location_name"
    )
    grouped = join_locations(readings_df, locations_df).groupBy(
        "location_id", "location_name"
    )
    plan = final_plan(grouped.agg(avg("speed")))
    assert "skew=true" in plan
    assert "Broadcast" not in plan
