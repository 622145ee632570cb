"""Traffic expressions for noise, vehicle count estimates, congestion and sudden speed drops."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    pmod,
    substring,
    try_add,
    try_divide,
    when,
)

from kerbflow.functions.clock import SECOND, elapsed_micros

# Maximum noise: SPEED_NOISE for speeds above NOISE_SPEED_THRESHOLD, COUNT_NOISE for vehicle counts.
NOISE_SEED = 42
NOISE_SPEED_THRESHOLD = 5
SPEED_NOISE = 2
COUNT_NOISE = 3

# Assumed vehicle counts in free-flow traffic and at a standstill.
FREE_FLOW_VEHICLES = 20
STANDSTILL_VEHICLES = 100

# A possible accident: speed drops from at least 30 km/h to at most 40% of that within 300 seconds.
DROP_MIN_SPEED = 30
DROP_KEEP_PCT = 40
DROP_MAX_GAP_S = 300

# Live results include a reading only if it arrived within this many seconds of its poll time.
MAX_DELAY_S = 120


def deterministic_noise(key: Column, seed: int, salt: str, amplitude: int) -> Column:
    """Hash the seed, salt and key to a uniform integer in ``[-amplitude, amplitude]``.

    Unlike ``rand``, this does not depend on partitioning, so retries and reruns are reproducible.
    Different salts give independent samples. MD5 lets other SQL engines reproduce the values.
    """
    digest = md5(concat(lit(f"{seed}|{salt}|"), key.cast("string")))
    hash_value = conv(substring(digest, 1, 8), 16, 10).cast("long")
    return pmod(hash_value, lit(2 * amplitude + 1)) - amplitude


def add_speed_noise(
    speed: Column, noise: Column, threshold: int = NOISE_SPEED_THRESHOLD
) -> Column:
    """Add ``noise`` only to speeds above ``threshold``, so moving traffic never appears stopped."""
    return speed + when(speed > threshold, noise).otherwise(0)


def estimate_vehicle_count(
    speed: Column,
    free_flow_speed: Column,
    free_flow_count: int = FREE_FLOW_VEHICLES,
    standstill_count: int = STANDSTILL_VEHICLES,
) -> Column:
    """Estimate vehicles in proportion to the slowdown, truncated toward zero; null on overflow."""
    slowdown = try_divide(free_flow_speed, speed)
    return when(speed > 0, (slowdown * free_flow_count).try_cast("long")).otherwise(
        standstill_count
    )


def add_count_noise(count: Column, speed: Column, noise: Column) -> Column:
    """Add ``noise`` to the count where speed is positive, and return the absolute value."""
    return F.abs(try_add(count, when(speed > 0, noise).otherwise(0)))


def has_free_flow() -> Column:
    """Check whether ``free_flow_speed`` is positive and therefore usable as a baseline."""
    return col("free_flow_speed") > 0


def is_congested(
    speed_col: str = "speed", free_flow_col: str = "free_flow_speed"
) -> Column:
    """Check whether speed is below half the free-flow speed, for single readings or their sums."""
    return col(speed_col) * 2 < col(free_flow_col)


def is_sudden_drop(
    min_prev_speed: int | Column = DROP_MIN_SPEED,
    max_retained_pct: int | Column = DROP_KEEP_PCT,
    max_gap_s: int = DROP_MAX_GAP_S,
) -> Column:
    """Check for a sudden drop from ``prev_speed`` to ``speed`` within ``max_gap_s`` seconds."""
    return (
        (col("prev_speed") >= min_prev_speed)
        & (elapsed_micros("prev_polled_at", "polled_at") <= max_gap_s * SECOND)
        & (col("speed") * 100 <= col("prev_speed") * max_retained_pct)
    )


def is_timely(
    event_time_col: str, arrival_time_col: str, max_delay_s: int = MAX_DELAY_S
) -> Column:
    """Check whether a row arrived between 0 and ``max_delay_s`` seconds after its event time."""
    return elapsed_micros(event_time_col, arrival_time_col).between(
        0, max_delay_s * SECOND
    )
