"""Maintenance jobs for the reading history: upserts, compaction, downsampling and validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    rank,
    size,
    when,
)

from kerbflow import schemas
from kerbflow.functions import clock
from kerbflow.functions.clock import DAY, HOUR, MINUTE
from kerbflow.jobs.journal import damaged_line_log, screening
from kerbflow.jobs.loads import reject_lake
from kerbflow.operators import responses as steps
from kerbflow.operators.feed_health import with_broken_rules
from kerbflow.operators.frames import (
    materialize_and_broadcast_if_small,
    fits_broadcast,
    union_by_name,
)
from kerbflow.operators.readings import (
    ORDER_BY_TIME,
    deduplicate_readings,
    deduplicate_history,
)
from kerbflow.operators.spreading import (
    DUPLICATE_COUNT_COLUMN,
    estimate_shuffle,
    repartition_by_keys,
)
from kerbflow.operators.travel_times import delay_report
from kerbflow.session import cached, checkpoint, run_concurrently
from kerbflow.sinks.lake import distinct_values
from kerbflow.sinks.versioned import VersionedTable

MERGED_HISTORY_SCHEMA = (
    f"{schemas.FRACTIONAL_HISTORY}, merge_action string, poll_date date"
)
DATED_HISTORY_SCHEMA = f"{schemas.FRACTIONAL_HISTORY}, poll_date date"
DELAYS_SCHEMA = """
    location_id bigint, poll_date date, n_readings bigint, n_usable bigint, n_hours bigint,
    avg_delay_seconds double, avg_vehicle_seconds double
"""
DOWNSAMPLED_SCHEMA = """
    location_id bigint, period_start timestamp, grain string, n_readings bigint, avg_speed double,
    min_speed double, max_speed double, avg_vehicle_count double, poll_date date
"""
VALIDATED_SCHEMA = f"{DATED_HISTORY_SCHEMA}, broken_rules array<string>, verdict string"

# Downsampling tiers as (minimum age in days, grain name, interval), oldest first.
GRAINS = ((14, "day", DAY), (7, "hour", HOUR), (0, "5min", 5 * MINUTE))

# Compaction only sorts, so its tasks can handle more rows than usual and write larger files.
_COMPACTION_FILL = 3


class CompactionError(RuntimeError):
    """Raised when the compacted files fail reconciliation. The original files remain in use."""


class MergedHistory:
    """A history table, partitioned by poll date, that upserts new and revised responses.

    ``merge_action`` records how a row was last written: ``inserted`` or ``updated`` by a merge, or
    ``kept`` if unchanged since the initial load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = VersionedTable(
            spark, f"{folder}/history", MERGED_HISTORY_SCHEMA, ["poll_date"]
        )
        self.quarantine = reject_lake(spark, f"{folder}/rejects")
        self.damaged_lines = damaged_line_log(spark, folder)

    def initialise(self, history: DataFrame) -> None:
        """Seed the table with the deduplicated history, unless it already exists."""
        if not self.table.exists():
            readings = _with_poll_date(deduplicate_history(history, ORDER_BY_TIME))
            self.table.replace(
                readings.withColumn("merge_action", lit("kept")), gathered=True
            )

    def merge(self, responses: DataFrame) -> None:
        """Insert new readings and update those with a later ``landed_at``. Idempotent."""
        with screening(responses, self.damaged_lines) as screened:
            # The count materialises the cache, giving Spark size statistics for the batch.
            if screened.count() == 0:
                return
            valid, rejects = steps.split_rejects(screened)
            run_concurrently(
                self.spark,
                lambda: self._upsert(
                    _with_poll_date(steps.with_speed_and_vehicle_count(valid))
                ),
                lambda: self.quarantine.append(
                    rejects.withColumn("location_name", lit(None))
                ),
            )

    def _upsert(self, incoming: DataFrame) -> None:
        # A revision may change the poll time, so look up its id across all date partitions.
        matched = self.table.read().join(
            self._ids_to_look_up(incoming), "response_id", "semi"
        )
        stored = matched.select(
            "response_id",
            col("landed_at").alias("stored_landed_at"),
            col("poll_date").alias("stored_date"),
        )
        is_new = col("stored_landed_at").isNull()
        changes = (
            incoming.join(
                materialize_and_broadcast_if_small(stored), "response_id", "left"
            )
            .filter(is_new | (col("landed_at") > col("stored_landed_at")))
            .withColumn("merge_action", when(is_new, "inserted").otherwise("updated"))
        )
        with cached(changes):
            new_and_old_dates = explode(
                array_compact(array("poll_date", "stored_date"))
            )
            if affected_dates := distinct_values(
                changes.select(new_and_old_dates.alias("date")), "date"
            ):
                updated_ids = changes.filter(~is_new).select("response_id")
                self._rewrite(
                    affected_dates,
                    updated_ids,
                    schemas.conform_to_schema(changes, MERGED_HISTORY_SCHEMA),
                )

    def _ids_to_look_up(self, incoming: DataFrame) -> DataFrame:
        """Return all ids of a small batch, or the already stored ids of a large one.

        Only ids are shuffled.
        """
        ids = incoming.select("response_id")
        if fits_broadcast(ids):
            return broadcast(ids)
        tagged_ids = union_by_name(
            self.table.read().select("response_id", lit(True).alias("is_stored")),
            ids.withColumn("is_stored", lit(False)),
        )
        return materialize_and_broadcast_if_small(
            repartition_by_keys(tagged_ids, ["response_id"])
            .groupBy("response_id")
            .agg((F.min("is_stored") != F.max("is_stored")).alias("on_both_sides"))
            .filter("on_both_sides")
            .select("response_id")
        )

    def _rewrite(
        self, dates: list[date], updated_ids: DataFrame, changes: DataFrame
    ) -> None:
        # If the updated ids can be broadcast, unchanged rows are rewritten without a shuffle.
        can_broadcast = fits_broadcast(updated_ids)
        if can_broadcast:
            updated_ids = broadcast(updated_ids)
            range_partitioned = estimate_shuffle(changes, ORDER_BY_TIME).shuffle(
                changes, in_ranges=True
            )
            changes = range_partitioned.sortWithinPartitions(*ORDER_BY_TIME)
        unchanged = self.table.read(dates).join(updated_ids, "response_id", "anti")
        self.table.replace(
            unchanged.unionByName(changes), dates, gathered=can_broadcast
        )


def dated_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the history table with its full schema, partitioned by poll date."""
    return VersionedTable(spark, path, DATED_HISTORY_SCHEMA, ["poll_date"])


def compact(history: DataFrame, table: VersionedTable) -> DataFrame:
    """Rewrite whole date partitions, keeping the reading with the highest id per location and poll.

    ``history`` may be read from ``table`` itself. The new files are committed only if they match
    the expected totals. Returns an audit report of the rows removed per date.
    """
    history = schemas.conform_to_schema(history, schemas.FRACTIONAL_HISTORY)
    # Unlike doubles, decimals sum to the same total in any order.
    speed = col("speed").try_cast("decimal(28, 6)")
    total_count = F.sum(DUPLICATE_COUNT_COLUMN)
    distinct_count = count_if("is_first")
    retained_count = count_if("survives")
    # A separate pass over four columns is cheaper than caching full rows until the write.
    audit = checkpoint(
        _flag_poll_duplicates(history.select(*ORDER_BY_TIME, "response_id", "speed"))
        .groupBy("poll_date")
        .agg(
            total_count.alias("rows_before"),
            (total_count - distinct_count).alias("copies_removed"),
            (distinct_count - retained_count).alias("retries_removed"),
            retained_count.alias("rows_after"),
            F.sum(when(col("survives"), speed)).alias("speed_sum"),
        )
    )
    expected = _collect_totals_by_date(audit)

    def verify_totals(written: DataFrame) -> None:
        aggregations = [count("*").alias("rows_after"), F.sum(speed).alias("speed_sum")]
        actual = _collect_totals_by_date(
            written.groupBy("poll_date").agg(*aggregations)
        )
        if mismatched_dates := sorted(
            str(day) for day, _ in actual.items() ^ expected.items()
        ):
            raise CompactionError(
                f"rewritten totals differ on {', '.join(mismatched_dates)}"
            )

    deduplicated = _flag_poll_duplicates(history).filter("survives")
    table.replace(deduplicated, expected.keys(), check=verify_totals, gathered=True)
    return audit


def downsample(history: DataFrame, path: str) -> VersionedTable:
    """Write history aggregates, coarser for older data, partitioned by grain and date.

    Age is relative to the latest poll rather than the current date, so the output is reproducible.
    """
    latest_date = history.agg(clock.utc_date(F.max("polled_at"))).scalar()
    age = col("age")
    grain = coalesce(*[when(age >= min_age, name) for min_age, name, _ in GRAINS])
    interval = coalesce(
        *[when(age >= min_age, interval) for min_age, _, interval in GRAINS]
    )
    downsampled = (
        _with_poll_date(deduplicate_readings(history))
        .withColumn("age", datediff(latest_date, "poll_date"))
        .withColumn("period_start", clock.period_start("polled_at", interval))
        .groupBy("location_id", "period_start", "poll_date", "age")
        .agg(
            count("*").alias("n_readings"),
            avg("speed").alias("avg_speed"),
            F.min("speed").alias("min_speed"),
            F.max("speed").alias("max_speed"),
            avg("vehicle_count").alias("avg_vehicle_count"),
        )
        .withColumn("grain", grain)
    )
    table = VersionedTable(
        history.sparkSession, path, DOWNSAMPLED_SCHEMA, ["grain", "poll_date"]
    )
    table.replace(downsampled)
    return table


def validate(
    history: DataFrame, locations: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated readings into clean rows and quarantined rows with their failed rules.

    Both are partitions of one table, so they are written in one pass and committed atomically.
    Returns ``(clean, quarantined)``, read back from the table.
    """
    verdict = when(size("broken_rules") == 0, "clean").otherwise("quarantined")
    table = VersionedTable(
        history.sparkSession, path, VALIDATED_SCHEMA, ["verdict", "poll_date"]
    )
    readings = _with_poll_date(deduplicate_history(history, ORDER_BY_TIME))
    location_ids = locations.select("location_id")
    can_broadcast = fits_broadcast(location_ids)
    validated = with_broken_rules(
        readings, broadcast(location_ids) if can_broadcast else location_ids
    )
    table.replace(validated.withColumn("verdict", verdict), gathered=can_broadcast)
    clean = table.read(["clean"])
    quarantined = table.read(["quarantined"])
    return clean.drop("broken_rules", "verdict"), quarantined.drop("verdict")


def report_delays(readings: DataFrame, path: str) -> VersionedTable:
    """Write congestion delays per location and day, overwriting any previous report."""
    table = VersionedTable(readings.sparkSession, path, DELAYS_SCHEMA, ["poll_date"])
    table.replace(delay_report(readings))
    return table


def _with_poll_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("poll_date", clock.utc_date("polled_at"))


def _flag_poll_duplicates(history: DataFrame) -> DataFrame:
    """Repartition by time and set ``survives`` on the row to keep for each location and poll.

    ``is_first`` flags one row in each group of exact duplicates.
    """
    sort_order = [
        desc(column) for column in history.columns if column not in ORDER_BY_TIME
    ]
    poll_window = Window.partitionBy(*ORDER_BY_TIME).orderBy(*sort_order)
    row_number = F.row_number().over(poll_window)
    flags = {
        "survives": row_number == 1,
        "is_first": row_number == rank().over(poll_window),
    }
    return _with_poll_date(
        repartition_by_keys(history, ORDER_BY_TIME, _COMPACTION_FILL).withColumns(flags)
    )


def _collect_totals_by_date(daily_totals: DataFrame) -> dict[date, tuple]:
    return {
        row.poll_date: (row.rows_after, row.speed_sum) for row in daily_totals.collect()
    }
