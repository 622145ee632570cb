"""Tests that sliced timelines match standard window functions and split skewed keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from kerbflow.operators.timeline import (
    Timeline,
    aggregate_as_of,
    with_global_row_number,
)
from tests.compare import assert_same_rows
from tests.rows import make_df, collect_sorted_tuples


@pytest.fixture
def plain(spark):
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows skewed to key 0, with a third at one timestamp and a run spanning many slices."""
    rng = random.Random(3)
    records = []
    for row_id in range(1500):
        key = rng.choice([0, 0, 0, 0, 1, 2, None, row_id])
        time = rng.choice([500, rng.randrange(1000), rng.randrange(1000)])
        value = 7 if 600 < time < 900 else rng.choice([None, 1, 1, 1, 2])
        records.append((key, None if row_id < 40 else time, row_id, value))
    return make_df(spark, records, "key bigint, time bigint, id bigint, value bigint")


@pytest.fixture(params=["whole", "sliced", "aggregated"])
def timeline(request, rows):
    if request.param != "whole":
        request.getfixturevalue("tiny_slices")
    if request.param == "aggregated":
        return Timeline(rows, ["key"], ["time", "id"], aggregated=True)
    # Duplicate many rows once, and several adjacent rows enough times to fill entire slices.
    is_heavily_duplicated = (col("time") == 500) & col("id").between(700, 760)
    num_copies = when(is_heavily_duplicated, 50).when(col("value") == 1, 2).otherwise(1)
    duplicated_df = rows.withColumn("copy", explode(sequence(lit(1), num_copies))).drop(
        "copy"
    )
    return Timeline(duplicated_df, ["key"], ["time", "id"])


def test_previous_and_next_match_lag_and_lead(rows, timeline, plain):
    lagged_df = rows.withColumn("prev_id", lag("id").over(plain))
    assert_same_rows(timeline.with_previous("id"), lagged_df)
    assert_same_rows(
        timeline.with_next("id"), rows.withColumn("next_id", lead("id").over(plain))
    )


def test_with_trail_matches_array_of_lags(rows, timeline, plain):
    trailing_ids = array(
        *[lag("id", offset).over(plain) for offset in reversed(range(20))]
    )
    actual = collect_sorted_tuples(timeline.with_trail(20, "id"), "id", "trail_id")
    assert actual == collect_sorted_tuples(rows.select("id", trailing_ids))


def test_running_aggregates(rows, timeline, plain):
    preceding_sum = F.sum("value").over(
        plain.rowsBetween(Window.unboundedPreceding, -1)
    )
    following_min = F.min("value").over(plain.rowsBetween(1, Window.unboundedFollowing))
    assert_same_rows(
        timeline.with_running(earlier={"value": F.sum}),
        rows.withColumn("earlier_value", preceding_sum),
    )
    assert_same_rows(
        timeline.with_running(later={"value": F.min}),
        rows.withColumn("later_value", following_min),
    )


@pytest.mark.parametrize("earlier, later", [("value", "value"), ("time", "value")])
def test_running_aggregates_reject_repeated_or_ordering_columns(
    timeline, earlier, later
):
    with pytest.raises(ValueError, match="copy"):
        timeline.with_running({earlier: F.sum}, {later: F.sum})


def test_with_runs_groups_consecutive_equal_values(rows, timeline, plain):
    matches_previous = col("value") == col("prev_value")
    run_start_id = when(~coalesce(matches_previous, lit(False)), col("id"))
    expected_df = rows.withColumn("prev_value", lag("value").over(plain)).withColumn(
        "run_id", last(run_start_id, ignorenulls=True).over(plain)
    )
    assert_same_rows(timeline.with_runs("id", matches_previous, "value"), expected_df)


@pytest.mark.usefixtures("tiny_slices")
def test_global_row_numbers_are_consecutive_across_slices(rows):
    assert collect_sorted_tuples(with_global_row_number(rows, "id"), "id", "place") == [
        (n, n + 1) for n in range(1500)
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_aggregate_as_of_matches_brute_force(spark):
    rng = random.Random(5)
    facts = [
        (rng.randrange(3), rng.randrange(60), row_id, 1, row_id)
        for row_id in range(600)
    ]
    probes = [
        (rng.randrange(4), rng.randrange(-1, 61), row_id) for row_id in range(300)
    ]
    result_df = aggregate_as_of(
        make_df(spark, probes, "key int, at int, row_id int"),
        make_df(spark, facts, "key int, at int, row_id int, n int, tag int"),
        ["key"],
        earlier={"n": F.sum},
        later={"tag": F.max},
    )
    assert collect_sorted_tuples(
        result_df, "key", "at", "row_id", "earlier_n", "later_tag"
    ) == sorted(
        (
            *(key, time, row_id),
            sum(f[0] == key and f[1] <= time for f in facts) or None,
            max((f[4] for f in facts if f[0] == key and f[1] > time), default=None),
        )
        for key, time, row_id in probes
    )


@pytest.mark.parametrize("time", ["id", "0", "if(id = 0, -1e15, id)"])
def test_skewed_key_is_split_across_slices(spark, time):
    total_rows = 900_000
    rows = spark.range(total_rows).selectExpr(
        "id", "if(id < 300000, -1, id div 50) key", f"{time} time"
    )
    sliced_df = Timeline(
        rows, ["key"], ["time", "id"], slice_column="slice"
    ).with_previous("id")
    max_slice_rows = (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < total_rows / 16


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    ids_df = spark.range(900_000).selectExpr("greatest(id, 300000) id")
    rows = ids_df.selectExpr("id div 50 key", "id")
    assert Timeline(rows, ["key"], ["id"])._sliced().count() == 600_000


@pytest.mark.usefixtures("tiny_slices")
def test_single_key_with_thousands_of_slices(spark):
    rows = spark.range(100_000).selectExpr("1 key", "id", "id div 30000 value")
    timeline = Timeline(rows, ["key"], ["id"])
    runs_df = timeline.with_runs("id", col("value") == col("prev_value"), "value")
    assert runs_df.filter("run_id = value * 30000").count() == 100_000
    assert timeline.with_trail(2, "id").filter("trail_id[0] = id - 1").count() == 99_999
