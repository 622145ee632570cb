"""Common preprocessing steps for analyses of stored readings.

Throughout the library, *history* may contain exact duplicate rows and *readings* are deduplicated.
A *point* or *location* is a ``location_id``; a *road* is all points sharing a ``location_name``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit

from kerbflow.functions.clock import HOUR, period_start
from kerbflow.functions.traffic import has_free_flow
from kerbflow.operators.frames import sum_columns
from kerbflow.operators.spreading import DUPLICATE_COUNT_COLUMN, repartition_by_keys
from kerbflow.operators.timeline import Timeline

DEDUP_KEYS = ("response_id", "location_id", "polled_at")

# Range partitioning keys, so that each task processes only a few hours or a few locations.
ORDER_BY_TIME = ("polled_at", "location_id")
ORDER_BY_LOCATION = ("location_id", "polled_at")


def deduplicate_readings(history: DataFrame) -> DataFrame:
    """Drop duplicate readings. Map-side aggregation collapses duplicates before the shuffle.

    Duplicates match on every column, so ``response_id`` alone would suffice. Including the
    location and timestamp in the key enables predicate pushdown on those columns.
    """
    return history.dropDuplicates(list(DEDUP_KEYS))


def deduplicate_history(
    history: DataFrame, range_keys: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`deduplicate_readings` to a stored table of any size, with bounded task sizes.

    With ``range_keys``, the result is range-partitioned on them. Later steps can then write a
    date's files, or aggregate a location's readings, within the existing partitions.
    """
    keys = [*range_keys, "response_id"]
    return deduplicate_readings(
        repartition_by_keys(history, keys, in_ranges=bool(range_keys)).drop(
            DUPLICATE_COUNT_COLUMN
        )
    )


def join_locations(
    df: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join location attributes, replacing existing ones. An inner join drops unlisted locations.

    The locations table grows with the road network, so there is no broadcast hint. Spark broadcasts
    it while its measured size allows; beyond that it shuffles and splits skewed partitions.
    """
    attribute_cols = [column for column in locations.columns if column != "location_id"]
    return df.drop(*attribute_cols).join(locations, "location_id", how)


def build_location_timeline(history: DataFrame, *columns: Column | str) -> Timeline:
    """Build a deduplicated timeline of ``columns`` per location, ordered by poll time, then id."""
    projected = history.select(*DEDUP_KEYS, *columns)
    return Timeline(projected, ["location_id"], ["polled_at", "response_id"])


def poll_hour() -> Column:
    """Truncate ``polled_at`` to the hour, as ``hour_start``."""
    return period_start("polled_at", HOUR).alias("hour_start")


def hourly_speeds(readings: DataFrame, key: str = "location_id") -> DataFrame:
    """Compute the mean ``speed`` per key and ``hour_start``.

    The result has at most 24 rows per key per day regardless of polling frequency, so ordinary
    window functions are safe on it.
    """
    return readings.groupBy(key, poll_hour()).agg(avg("speed").alias("speed"))


def flow_totals(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``speed`` and ``free_flow_speed`` over readings that have a valid free-flow speed."""
    valid_readings = readings.filter(has_free_flow()).withColumn("n_readings", lit(1))
    return merge_flow_totals(valid_readings, *keys)


def merge_flow_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up the results of :func:`flow_totals` to a coarser grain."""
    return totals.groupBy(*keys).agg(
        *sum_columns("speed", "free_flow_speed", "n_readings")
    )


def speed_ratio() -> Column:
    """Return the ratio of speed to free-flow speed, as ``speed_ratio``."""
    return (col("speed") / col("free_flow_speed")).alias("speed_ratio")
