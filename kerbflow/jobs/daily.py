"""Incrementally maintained daily speed statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    flatten,
    size,
    unix_micros,
)

from kerbflow.functions import clock
from kerbflow.jobs.journal import Journal
from kerbflow.operators.frames import sum_columns
from kerbflow.schemas import conform_to_schema
from kerbflow.sinks.versioned import VersionedTable

# Store the sum instead of the mean, and each load's week start, so aggregates merge exactly.
DAILY_TOTALS_SCHEMA = """
    location_id bigint, poll_date date, n_readings bigint, speed_sum double, min_speed double,
    max_speed double, loads array<date>
"""
APPLIED_READINGS_SCHEMA = """
    response_id bigint, location_id bigint, polled_at timestamp, speed double, landed_at timestamp
"""
_KEY_COLUMNS = ("location_id", "poll_date")


class DailyStatistics:
    """Speed statistics per location and poll date, updated as late readings arrive.

    A *load* is the data that landed in one UTC week, Monday to Sunday. Each load rewrites only the
    affected date partitions. A journal tracks applied readings, so each is counted exactly once
    even if loads are replayed, partial or out of order. The journal is only checked for duplicates
    where landing times overlap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, DAILY_TOTALS_SCHEMA, ["poll_date"])
        self.journal = Journal(spark, f"{path}/journal", APPLIED_READINGS_SCHEMA)

    def catch_up(self, history: DataFrame) -> None:
        """Apply all unprocessed readings, one weekly load at a time."""
        next_batch_id = self.journal.next_number()
        self._apply(next_batch_id - 1)
        landed_micros = unix_micros("landed_at")
        weeks = history.groupBy(clock.week_start("landed_at")).agg(
            F.min(landed_micros), F.max(landed_micros)
        )
        for batch_id, (_, start, end) in enumerate(
            sorted(weeks.collect()), next_batch_id
        ):
            load = conform_to_schema(
                history.filter(clock.is_in_time_range("landed_at", start, end)),
                APPLIED_READINGS_SCHEMA,
            )
            self.journal.admit(load.distinct(), batch_id)
            self._apply(batch_id)

    def read(self) -> DataFrame:
        """Return the statistics for all loads applied so far."""
        return self.table.read().select(
            *_KEY_COLUMNS,
            "n_readings",
            (col("speed_sum") / col("n_readings")).alias("avg_speed"),
            "min_speed",
            "max_speed",
            size("loads").cast("bigint").alias("n_loads"),
            array_max("loads").alias("last_load"),
        )

    def _apply(self, batch_id: int) -> None:
        """Merge a journal batch into the table, unless it has already been committed."""
        if batch_id > self.table.progress().get("batch", -1):
            self.table.merge(
                _aggregate_daily_totals(self.journal.batches([batch_id])),
                _merge_daily_totals,
                {"batch": batch_id},
            )


def _aggregate_daily_totals(load: DataFrame) -> DataFrame:
    return load.groupBy(
        "location_id", clock.utc_date("polled_at").alias("poll_date")
    ).agg(
        count("*").alias("n_readings"),
        F.sum("speed").alias("speed_sum"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        array(clock.week_start(F.max("landed_at"))).alias("loads"),
    )


def _merge_daily_totals(stored: DataFrame, load: DataFrame) -> DataFrame:
    return (
        stored.unionByName(load)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *sum_columns("n_readings", "speed_sum"),
            F.min("min_speed").alias("min_speed"),
            F.max("max_speed").alias("max_speed"),
            array_distinct(flatten(collect_list("loads"))).alias("loads"),
        )
    )
