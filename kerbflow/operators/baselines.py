"""Per-location speed baselines, anomaly detection and level shift detection."""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    pandas_udf,
    struct,
    when,
)

from kerbflow.functions import clock
from kerbflow.operators import quantiles
from kerbflow.operators.readings import deduplicate_readings, hourly_speeds

SLOT_KEYS = ("location_id", "working_day", "hour_of_day")

# Relative tolerance for floating-point rounding error when comparing sums of doubles.
_ROUNDING_TOLERANCE = 1e-11


def usual_speeds(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Compute the mean speed per location, day type and hour of day.

    Only slots with at least ``min_readings`` readings and a positive mean are returned.
    """
    return (
        readings.withColumns(clock.time_slot_columns("polled_at"))
        .groupBy(*SLOT_KEYS)
        .agg(when(F.count("*") >= min_readings, avg("speed")).alias("usual_speed"))
        .where(col("usual_speed") > 0)
    )


def filter_below_baseline(readings: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return readings below half of their slot's ``baseline`` speed, from :func:`usual_speeds`."""
    return (
        readings.withColumns(clock.time_slot_columns("polled_at"))
        .join(baseline, list(SLOT_KEYS))
        .where(col("speed") * 2 < col("usual_speed"))
        .select("response_id", "location_id", "polled_at", "speed", "usual_speed")
    )


def detect_baseline_anomalies(
    history: DataFrame, min_score: float = 6, min_readings: int = 10
) -> DataFrame:
    """Return readings more than ``min_score`` median absolute deviations below their slot's median.

    Scores are computed per distinct speed. Only the few anomalous speeds are joined back to
    the history, so the second deduplication runs on the matching rows alone.
    """
    history_with_slots = history.withColumns(clock.time_slot_columns("polled_at"))
    deduplicated = deduplicate_readings(history).withColumns(
        clock.time_slot_columns("polled_at")
    )
    counts = quantiles.histogram(deduplicated, SLOT_KEYS, "speed")
    speed_drop = col("usual_speed") - col("speed")
    counts_with_median = quantiles.with_median(
        counts, SLOT_KEYS, "speed", "usual_speed"
    )
    deviations = counts_with_median.withColumn("deviation", F.abs(speed_drop))
    anomalous_speeds = (
        quantiles.with_median(deviations, SLOT_KEYS, "deviation", "spread")
        .withColumn("spread", greatest("spread", lit(1.0)))
        .withColumn("score", speed_drop / col("spread"))
        .where((col("score") > min_score) & (col("group_size") >= min_readings))
    )
    anomalies = history_with_slots.join(anomalous_speeds, [*SLOT_KEYS, "speed"]).select(
        "response_id",
        "location_id",
        "polled_at",
        "speed",
        "usual_speed",
        "spread",
        "score",
    )
    return deduplicate_readings(anomalies)


def compute_robust_baseline(readings: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of speed per location and hour of day.

    Clipping runs on each group's histogram, with one bin per distinct km/h, so any number of
    iterations needs only one scan of the readings.
    """
    keys = ["location_id", "hour_of_day"]
    by_hour = readings.withColumn("hour_of_day", clock.hour_of_day("polled_at"))
    histograms = (
        quantiles.histogram(by_hour, keys, "speed")
        .groupBy(*keys)
        .agg(collect_list(struct("speed", "frequency")).alias("bars"))
    )

    @pandas_udf("n_kept bigint, n_discarded bigint, avg_speed double, sd_speed double")
    def sigma_clip(speeds: pd.Series, frequencies: pd.Series) -> pd.DataFrame:
        groups = zip(speeds, frequencies, strict=True)
        return pd.DataFrame(
            clip_outliers(a.tolist(), b.tolist(), n_sigma) for a, b in groups
        )

    clipped = histograms.withColumn(
        "clipped", sigma_clip("bars.speed", "bars.frequency")
    )
    return clipped.select(*keys, "clipped.*")


def clip_outliers(
    values: list[int], frequencies: list[int], n_sigma: int
) -> tuple[int, int, float, float]:
    """Sigma-clip a histogram until convergence and return ``(n_kept, n_discarded, mean, stddev)``.

    Python's arbitrary-precision integers keep the comparison exact for values on the threshold.
    """
    bins = list(zip(values, frequencies, strict=True))
    while True:
        count = sum(freq for _, freq in bins)
        total = sum(value * freq for value, freq in bins)
        scaled_variance = (
            count * sum(value * value * freq for value, freq in bins) - total**2
        )
        threshold = n_sigma**2 * scaled_variance
        inliers = [
            (value, freq)
            for value, freq in bins
            if (value * count - total) ** 2 <= threshold
        ]
        if len(inliers) == len(bins):
            return (
                count,
                sum(frequencies) - count,
                total / count,
                math.sqrt(scaled_variance) / count,
            )
        bins = inliers


def detect_level_shifts(
    readings: DataFrame, min_days: int = 3, min_change: float = 0.15
) -> DataFrame:
    """Find the best change point in each location's daily speeds and flag whether the mean shifts.

    Minimising the squared error of a split is equivalent to maximising its explained sum of
    squares, which needs only the mean and size of each segment.
    """
    daily_speeds = (
        hourly_speeds(readings)
        .groupBy("location_id", clock.utc_date("hour_start").alias("shift_date"))
        .agg(avg("speed").alias("speed"))
    )
    location_window = Window.partitionBy("location_id")
    before_window = location_window.orderBy("shift_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = location_window.orderBy(desc("shift_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    n_before = col("n_before")
    n_after = col("n_after")
    change = F.abs(col("speed_after") - col("speed_before"))
    splits = (
        daily_speeds.select(
            "location_id",
            "shift_date",
            F.count("*").over(before_window).alias("n_before"),
            avg("speed").over(before_window).alias("speed_before"),
            F.count("*").over(after_window).alias("n_after"),
            avg("speed").over(after_window).alias("speed_after"),
        )
        .where((n_before >= min_days) & (n_after >= min_days))
        .withColumn(
            "explained", change * change * n_before * n_after / (n_before + n_after)
        )
        .withColumn("most", F.max("explained").over(location_window))
    )
    return (
        splits.where(
            col("most") - col("explained") <= _ROUNDING_TOLERANCE * (1 + col("most"))
        )
        .groupBy("location_id")
        .agg(
            F.min(struct("shift_date", "speed_before", "speed_after")).alias("earliest")
        )
        .select("location_id", "earliest.*")
        .withColumn(
            "is_shift",
            change > (min_change + _ROUNDING_TOLERANCE) * F.abs("speed_before"),
        )
    )
