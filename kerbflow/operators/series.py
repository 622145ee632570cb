"""Each point's speeds as a time series: weighted, rolled, resampled and smoothed."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    explode,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from kerbflow.functions import clock
from kerbflow.functions.clock import HOUR, MINUTE, SECOND
from kerbflow.operators.readings import DEDUP_KEYS, build_location_timeline
from kerbflow.operators.spreading import estimate_shuffle
from kerbflow.operators.timeline import Timeline

# A double holds 2 ** 256 with ease, and nothing is left of a value after as many halvings.
_HALF_LIVES_PER_RESCALE = 256

_BLOCKS_PER_BUCKET = 16


def time_weighted_speed(history: DataFrame) -> DataFrame:
    """Hourly speed per point, each reading weighted by how long it held (an hour at most)."""
    expiry = clock.shift("polled_at", HOUR)
    own_hour = clock.period_start("polled_at", HOUR)
    held = clock.elapsed_micros(
        greatest("polled_at", "hour_start"),
        least("next_polled_at", expiry, clock.shift("hour_start", HOUR)),
    )
    distance = F.sum(col("speed").cast("double") * col("held"))
    return (
        build_location_timeline(history, "speed")
        .with_next("polled_at")
        .withColumn("hour_start", explode(array(own_hour, clock.shift(own_hour, HOUR))))
        .withColumn("held", held)
        .filter(col("held") > 0)
        .groupBy("location_id", "hour_start")
        .agg(
            (F.sum("held") / SECOND).alias("covered_seconds"),
            (distance / F.sum("held")).alias("weighted_speed"),
        )
    )


def rolling_speed(history: DataFrame, span: int = 15 * MINUTE) -> DataFrame:
    """The trailing mean speed at every reading, plain and weighted by confidence.

    A sliding frame is added up anew for each row, which is quadratic for a densely polled point.
    Instead time is divided into blocks of ``span``: a reading's frame is the head of its own block
    and the tail of the block before, both up to the same offset, and both are running sums.

    Blocks are shuffled in *stretches*, so only a stretch's last block has to be sent twice.
    """
    block = clock.period_index("polled_at", span)
    key = ["location_id", "stretch"]
    stretch = explode(
        array_distinct(array(_block_bucket(block), _block_bucket(block + 1)))
    )
    rows = history.select(*DEDUP_KEYS, "speed", "confidence", stretch.alias("stretch"))
    # After the shuffle each row becomes three.
    load = estimate_shuffle(rows, key, fill=1 / 3)
    if load.is_crowded is None:
        return _compute_rolling_means(load.shuffle(rows), span, uncut=True)
    calm = _compute_rolling_means(
        load.shuffle(rows.filter(~load.is_crowded)), span, uncut=True
    )
    return calm.unionByName(
        _compute_rolling_means(rows.filter(load.is_crowded), span, uncut=False)
    )


def _block_bucket(block: Column) -> Column:
    return clock.floor_div(block, _BLOCKS_PER_BUCKET)


def _compute_rolling_means(rows: DataFrame, span: int, uncut: bool) -> DataFrame:
    weight = when((col("confidence") > 0) & (col("confidence") <= 1), col("confidence"))
    terms = {
        "count": lit(1),
        "speed": col("speed"),
        "weight": weight,
        "weighted": weight * col("speed"),
    }
    # A reading plays three parts. It asks last, when all readings of its instant have been added.
    head, tail, asking = (col("part") == part for part in range(3))
    parts = rows.withColumn("part", explode(lit([0, 1, 2]))).select(
        "response_id",
        "location_id",
        "stretch",
        (clock.period_index("polled_at", span) + tail.cast("int")).alias("block"),
        clock.period_offset("polled_at", span).alias("offset"),
        "part",
        *[when(head, term).alias(f"head_{name}") for name, term in terms.items()],
        *[when(tail, term).alias(f"tail_{name}") for name, term in terms.items()],
    )
    timeline = Timeline(
        parts.filter(_block_bucket(col("block")).eqNullSafe(col("stretch"))),
        ["location_id", "stretch", "block"],
        ["offset", "part", "response_id"],
        uncut=uncut,
    )
    summed = timeline.with_running(
        earlier={f"head_{name}": F.sum for name in terms},
        later={f"tail_{name}": F.sum for name in terms},
    )
    total = {
        name: zeroifnull(f"earlier_head_{name}") + zeroifnull(f"later_tail_{name}")
        for name in terms
    }
    return summed.filter(asking).select(
        "response_id",
        "location_id",
        timestamp_micros(col("block") * span + col("offset")).alias("polled_at"),
        total["count"].alias("n_readings"),
        (total["speed"] / total["count"]).alias("avg_speed"),
        try_divide(total["weighted"], total["weight"]).alias("weighted_speed"),
    )


def resample_minutes(readings: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Speeds at whole minutes, interpolated linearly across gaps of at most ``max_gap_s``."""
    gap = clock.elapsed_micros("polled_at", "next_polled_at")
    # An observation answers for the minutes from its own instant up to the next observation.
    reach = when(gap <= max_gap_s * SECOND, gap - clock.MICROSECOND).otherwise(0)
    first = clock.period_index(clock.ceil_to_period("polled_at", MINUTE), MINUTE)
    last = clock.period_index(clock.shift("polled_at", reach), MINUTE)
    minute_start = timestamp_micros(col("minute") * MINUTE)
    into_gap = clock.elapsed_micros("polled_at", minute_start)
    change = when(into_gap > 0, (col("next_speed") - col("speed")) * into_gap / gap)
    return (
        _build_speed_timeline(readings)
        .with_next("polled_at", "speed")
        .withColumn("minute", explode(when(first <= last, sequence(first, last))))
        .select(
            "location_id",
            minute_start.alias("minute_start"),
            (col("speed") + change.otherwise(0)).alias("speed"),
            (into_gap > 0).alias("interpolated"),
        )
    )


def smoothed_speed(readings: DataFrame, half_life_s: int = 300) -> DataFrame:
    """Exponentially smoothed speed per point, with weights that allow for uneven polling.

    Unrolled, the recurrence is a sum of each observation's intake, halved for every half-life
    since. Scaling the intakes to a common origin turns that into a plain running sum. The origin
    moves on with each *era* so that the scale cannot overflow, and an era starts with what
    remains of the one before.
    """
    half_life = half_life_s * SECOND
    era = _HALF_LIVES_PER_RESCALE * half_life
    half_lives = clock.elapsed_micros("prev_polled_at", "polled_at") / half_life
    uptake = coalesce(-expm1(-math.log(2) * half_lives), lit(1.0))
    scale = F.pow(2.0, clock.period_offset("polled_at", era) / half_life)
    # The join below would add these null checks to one branch only. With them on both, the two
    # branches are equal and share their shuffles.
    intakes = (
        _build_speed_timeline(
            readings.filter(isnotnull("location_id") & isnotnull("polled_at"))
        )
        .with_previous("polled_at")
        .withColumn("era", clock.period_index("polled_at", era))
        .withColumn("intake", uptake * col("speed") * scale)
    )

    piece = ["location_id", "slice", "era"]
    by_era = Window.partitionBy("location_id").orderBy("era")
    in_era = Window.partitionBy("location_id", "era").orderBy("slice")
    era_before = (
        F.sum("intake").over(by_era.rangeBetween(-1, -1))
        * 2.0**-_HALF_LIVES_PER_RESCALE
    )
    slices_before = F.sum("intake").over(
        in_era.rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        intakes.groupBy(*piece)
        .agg(F.sum("intake").alias("intake"))
        .select(
            *piece, era_before.alias("era_before"), slices_before.alias("slices_before")
        )
    )

    so_far = F.sum("intake").over(Window.partitionBy(*piece).orderBy("polled_at"))
    total = zeroifnull("era_before") + zeroifnull("slices_before") + col("so_far")
    return (
        intakes.withColumn("so_far", so_far)
        .join(carried, piece, "left")
        .select("location_id", "polled_at", "speed", (total / scale).alias("smoothed"))
    )


def _build_speed_timeline(readings: DataFrame) -> Timeline:
    """The mean speed of each point at each instant, in time order."""
    means = readings.groupBy("location_id", "polled_at").agg(
        avg("speed").alias("speed")
    )
    return Timeline(
        means, ["location_id"], ["polled_at"], aggregated=True, slice_column="slice"
    )
