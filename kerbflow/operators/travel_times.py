"""Travel time and delay metrics per road point, based on the service's reported travel times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, when, zeroifnull

from kerbflow.functions import clock
from kerbflow.functions.traffic import has_free_flow
from kerbflow.operators import quantiles
from kerbflow.operators.frames import sum_columns
from kerbflow.operators.readings import poll_hour
from kerbflow.operators.spreading import DUPLICATE_COUNT_COLUMN, repartition_by_keys

MIN_CONFIDENCE = 0.5


def is_trusted(min_confidence: float = MIN_CONFIDENCE) -> Column:
    """Check for a positive travel time with a confidence between ``min_confidence`` and 1."""
    return (col("travel_time") > 0) & col("confidence").between(min_confidence, 1)


def travel_time_summary(
    readings: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Summarise trusted travel times per point: count, mean, mean confidence and 95th percentile.

    Accepts either readings or the pre-aggregated output of ``speeds.travel_time_counts``.
    """
    if "frequency" not in readings.columns:
        readings = readings.filter(is_trusted(min_confidence)).withColumn(
            "frequency", lit(1)
        )
    counts = readings.groupBy("location_id", "travel_time").agg(
        *sum_columns("frequency", "confidence")
    )
    n_timed = F.sum("frequency")
    total_time = F.sum(col("travel_time").cast("double") * col("frequency"))
    return quantiles.ranked_groups(counts, ["location_id"], "travel_time").agg(
        n_timed.alias("n_timed"),
        (total_time / n_timed).alias("avg_travel_time"),
        (F.sum("confidence") / n_timed).alias("avg_confidence"),
        quantiles.percentile("travel_time", 95).alias("p95_travel_time"),
    )


def delay_report(
    readings: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Compute the mean delay in seconds, per vehicle and across all vehicles, by point and day.

    A reading's delay is its travel time in excess of the free-flow travel time. It requires a
    trusted travel time and positive observed and free-flow speeds. Delays are averaged by hour
    first, so hours have equal weight regardless of polling frequency. A day without usable
    readings has null means.
    """
    speed = col("speed").cast("double")
    free_flow = col("free_flow_speed")
    is_usable = (speed > 0) & has_free_flow() & is_trusted(min_confidence)
    excess_time = greatest(
        col("travel_time") * (free_flow - speed) / free_flow, lit(0.0)
    )
    delays = readings.select(
        "location_id",
        poll_hour(),
        when(is_usable, excess_time).alias("delay"),
        "vehicle_count",
    )
    delay = col("delay")
    duplicate_count = col(DUPLICATE_COUNT_COLUMN)

    def weighted_count(value: Column) -> Column:
        return F.sum(when(value.isNotNull(), duplicate_count))

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * duplicate_count) / weighted_count(value)

    # Range partitioning keeps a point's hours adjacent, so days are partially aggregated before
    # the second shuffle.
    hourly_delays = (
        repartition_by_keys(delays, ["location_id", "hour_start"])
        .groupBy("location_id", "hour_start")
        .agg(
            F.sum(duplicate_count).alias("n_readings"),
            zeroifnull(weighted_count(delay)).alias("n_usable"),
            weighted_mean(delay).alias("delay"),
            weighted_mean(delay * col("vehicle_count")).alias("vehicle_seconds"),
        )
    )
    return hourly_delays.groupBy(
        "location_id", clock.utc_date("hour_start").alias("poll_date")
    ).agg(
        *sum_columns("n_readings", "n_usable"),
        count("delay").alias("n_hours"),
        avg("delay").alias("avg_delay_seconds"),
        avg("vehicle_seconds").alias("avg_vehicle_seconds"),
    )
