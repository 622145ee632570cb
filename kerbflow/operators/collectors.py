"""Collector diagnostics. The request log maps each response to the poll loop that requested it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    explode,
    floor,
    greatest,
    lit,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)

from kerbflow.functions import clock
from kerbflow.functions.clock import SECOND
from kerbflow.operators.frames import union_by_name, sum_columns
from kerbflow.operators.readings import DEDUP_KEYS
from kerbflow.operators.responses import is_successful, fill_missing_poll_time
from kerbflow.operators.timeline import Timeline
from kerbflow.session import checkpoint


def with_poll_loops(
    df: DataFrame, request_log: DataFrame, poll_loops: DataFrame
) -> DataFrame:
    """Add each response's poll loop columns, which are null if the request or loop is unknown."""
    request_loops = request_log.distinct().join(poll_loops, "loop_id")
    return df.join(request_loops, "response_id", "left")


def compute_poll_drift(
    history: DataFrame,
    request_log: DataFrame,
    poll_loops: DataFrame,
    max_gap_periods: int = 5,
) -> DataFrame:
    """Compute poll drift and skipped poll counts per location, day and cadence.

    Intervals are measured between consecutive polls of the same loop, so collectors do not affect
    each other's metrics; ``interleaved`` flags loops that overlapped in time. Each interval is
    rounded to the nearest whole number of periods, of which all but one count as skipped.
    ``avg_drift_seconds`` is the mean time by which a period exceeded the cadence. Intervals longer
    than ``max_gap_periods`` are excluded from the drift and counted in ``n_long_gaps``, because
    drift can accumulate to a whole period within them.

    Polls without a known loop and a positive cadence are counted in a row with a null cadence.
    They appear as skipped for the loop that actually sent them.
    """
    cadence = col("cadence_seconds")
    scheduled_loops = poll_loops.filter(cadence > 0).select("loop_id", cadence)
    loop_keys = ["location_id", "cadence_seconds", "loop_id"]
    polls = checkpoint(
        with_poll_loops(
            history.select(*DEDUP_KEYS).distinct(), request_log, scheduled_loops
        )
        .select(*loop_keys, "polled_at")
        .fillna(0, ["cadence_seconds", "loop_id"])
    )
    interval = when(
        cadence > 0, clock.elapsed_micros("prev_polled_at", "polled_at") / SECOND
    )
    periods = when(
        interval > 0, greatest(floor(try_divide(interval, cadence) + 0.5), lit(1))
    )
    is_short_gap = periods <= max_gap_periods
    daily_loop_stats = checkpoint(
        Timeline(polls, loop_keys, ["polled_at"])
        .with_previous("polled_at")
        .groupBy(*loop_keys, clock.utc_date("polled_at").alias("poll_date"))
        .agg(
            F.min("polled_at").alias("first"),
            F.max("polled_at").alias("last"),
            count("*").alias("n_polls"),
            zeroifnull(F.sum(periods - 1)).alias("n_skipped"),
            count_if(~is_short_gap).alias("n_long_gaps"),
            F.max(interval).alias("longest"),
            F.sum(when(is_short_gap, interval - periods * cadence)).alias("drift"),
            F.sum(when(is_short_gap, periods)).alias("periods"),
        )
    )
    group_keys = ["location_id", "poll_date", "cadence_seconds"]
    return (
        Timeline(daily_loop_stats, group_keys, ["first", "loop_id"], aggregated=True)
        .with_running(earlier={"last": F.max})
        .groupBy(*group_keys)
        .agg(
            *sum_columns("n_polls", "n_skipped", "n_long_gaps"),
            (F.sum("drift") / F.sum("periods")).alias("avg_drift_seconds"),
            F.max("longest").alias("longest_step_seconds"),
            (count_if(col("first") <= col("earlier_last")) > 0).alias("interleaved"),
        )
        .withColumn("cadence_seconds", nullifzero(cadence))
    )


def classify_failures(
    responses: DataFrame, request_log: DataFrame, poll_loops: DataFrame
) -> DataFrame:
    """Return each failed request with its collector and the first matching ``cause``.

    * ``untraced``: the collector is unknown;
    * ``collector``: the poll covered multiple locations and failed for all of them;
    * ``point``: the collector's previous or next request for the location also failed, ignoring
      failures classified as ``collector``;
    * ``sporadic``: any other failure.
    """
    requests = fill_missing_poll_time(responses, col("landed_at")).select(
        *DEDUP_KEYS, "status_code"
    )
    collectors = poll_loops.select("loop_id", "collector_id")
    requests = checkpoint(
        with_poll_loops(requests.distinct(), request_log, collectors).drop("loop_id")
    )
    is_failed = ~is_successful()
    is_traced = col("collector_id").isNotNull()
    traced = requests.filter(is_traced)
    poll_keys = ["collector_id", "polled_at"]

    is_failed_poll = every(is_failed) & (F.min("location_id") < F.max("location_id"))
    failed_polls = checkpoint(
        traced.groupBy(*poll_keys)
        .agg(is_failed_poll.alias("is_lost"))
        .filter("is_lost")
    )
    remaining = traced.join(failed_polls, poll_keys, "anti")
    attempts = remaining.select("collector_id", *DEDUP_KEYS, is_failed.alias("failed"))
    consecutive_failures = (
        Timeline(
            attempts, ["location_id", "collector_id"], ["polled_at", "response_id"]
        )
        .with_previous("response_id", "failed")
        .filter(col("failed") & col("prev_failed"))
        .select(explode(array("prev_response_id", "response_id")).alias("response_id"))
        .distinct()
        .withColumn("cause", lit("point"))
    )
    classified = union_by_name(
        requests.filter(~is_traced).withColumn("cause", lit("untraced")),
        traced.join(failed_polls, poll_keys, "semi").withColumn(
            "cause", lit("collector")
        ),
        remaining.join(consecutive_failures, "response_id", "left").fillna(
            "sporadic", ["cause"]
        ),
    )
    return classified.filter(is_failed)
