"""Streaming alerts per location: sudden speed drops, congestion alarms and inactive feeds.

Each job logs rows from out-of-order files to ``folder/stragglers``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, unix_micros, when

from kerbflow.functions import clock, traffic
from kerbflow.operators.feed_health import find_event_gaps
from kerbflow.operators.frames import union_by_name
from kerbflow.operators.readings import DEDUP_KEYS, build_location_timeline
from kerbflow.operators.responses import filter_status
from kerbflow.operators.timeline import Timeline
from kerbflow.session import cached, run_concurrently
from kerbflow.sinks.batch_log import BatchLog
from kerbflow.sinks.versioned import VersionedTable
from kerbflow.streaming.arrivals import Stragglers
from kerbflow.streaming.job import StateTable, Stage, StreamJob, make_append_handler

ARRIVAL_ORDER = ("landed_at", "polled_at", "response_id")
READING_SCHEMA = (
    "response_id bigint, location_id bigint, polled_at timestamp, speed double"
)
ARRIVAL_SCHEMA = "response_id bigint, location_id bigint, landed_at timestamp"
FEED_GAP_SCHEMA = (
    "location_id bigint, last_seen_at timestamp, resumed_at timestamp, seen_date date"
)


def drop_out_of_order_arrivals(
    arrivals: DataFrame, latest_readings: DataFrame
) -> DataFrame:
    """Keep only arrivals that are newer than all readings previously received for their location.

    ``latest_readings`` holds each location's latest reading from earlier batches. Each accepted
    row gets ``prev_polled_at`` and ``prev_speed`` from the previously accepted reading, plus its
    timeline ``slice``. Duplicate and out-of-order readings are dropped.
    """
    # Rows from earlier batches have a null landed_at here, so they sort first.
    readings = union_by_name(arrivals, latest_readings.select(*DEDUP_KEYS, "speed"))
    readings = readings.withColumn(
        "reading", struct("polled_at", "response_id", "speed")
    )
    timeline = Timeline(readings, ["location_id"], ARRIVAL_ORDER, slice_column="slice")
    prev_reading = col("earlier_reading")
    return (
        timeline.with_running(earlier={"reading": F.max})
        .filter(
            col("landed_at").isNotNull()
            & (prev_reading.isNull() | (col("reading") > prev_reading))
        )
        .withColumns(
            {
                "prev_polled_at": prev_reading["polled_at"],
                "prev_speed": prev_reading["speed"],
            }
        )
        .drop("reading", "earlier_reading")
    )


def get_latest_readings(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each location's latest reading by poll time, then ID, plus any ``aggregates``."""
    latest_reading = F.max(struct("polled_at", "response_id", "speed")).alias("newest")
    per_location = readings.groupBy("location_id").agg(latest_reading, *aggregates)
    return per_location.select("*", "newest.*").drop("newest")


class IncidentAlertStream(StreamJob):
    """Logs a possible accident to ``folder/alerts`` when a location's speed drops suddenly."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_prev_speed: int = traffic.DROP_MIN_SPEED,
        retained_speed_pct: int = traffic.DROP_KEEP_PCT,
        max_gap_s: int = traffic.DROP_MAX_GAP_S,
    ):
        super().__init__(spark, folder)
        self.is_drop = traffic.is_sudden_drop(
            min_prev_speed, retained_speed_pct, max_gap_s
        )
        self.newest = StateTable(spark, f"{folder}/newest", READING_SCHEMA)
        self.alerts = BatchLog(
            spark,
            f"{folder}/alerts",
            f"{READING_SCHEMA}, prev_polled_at timestamp, prev_speed double",
        )
        self.stragglers = Stragglers(spark, folder, ARRIVAL_SCHEMA)

    def stages(self, history: DataFrame) -> list[Stage]:
        return [
            Stage(
                "alerts",
                history.select(*DEDUP_KEYS, "speed", "landed_at"),
                self._process,
            )
        ]

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _process(self, arrivals: DataFrame, batch_id: int) -> None:
        if self.newest.includes(batch_id):
            return
        latest_readings = self.newest.rows()

        def write_alerts() -> None:
            make_append_handler(self.alerts)(
                drop_out_of_order_arrivals(arrivals, latest_readings).filter(
                    self.is_drop
                ),
                batch_id,
            )

        with cached(arrivals):
            run_concurrently(
                self.spark,
                write_alerts,
                lambda: self.stragglers.watch(arrivals, batch_id),
            )
            self.newest.save(
                get_latest_readings(union_by_name(latest_readings, arrivals)), batch_id
            )


class CongestionAlarmStream(StreamJob):
    """Logs to ``folder/transitions`` when a location's congestion alarm is raised or cleared.

    The alarm is raised below half the free-flow speed and cleared at or above ``clear_pct``
    percent of it. Speeds in between leave it unchanged; this hysteresis prevents flapping.
    """

    def __init__(self, spark: SparkSession, folder: str, clear_pct: int = 70):
        super().__init__(spark, folder)
        self.clear_pct = clear_pct
        self.alarms = StateTable(
            spark, f"{folder}/alarms", f"{READING_SCHEMA}, raised boolean"
        )
        self.transitions = BatchLog(
            spark, f"{folder}/transitions", f"{READING_SCHEMA}, transition string"
        )
        self.stragglers = Stragglers(spark, folder, ARRIVAL_SCHEMA)

    def stages(self, history: DataFrame) -> list[Stage]:
        is_recovered = col("speed") * 100 >= col("free_flow_speed") * self.clear_pct
        signal = when(traffic.is_congested(), True).when(is_recovered, False)
        signals = history.filter(traffic.has_free_flow()).select(
            *DEDUP_KEYS, "speed", "landed_at", signal.alias("raised")
        )
        return [Stage("alarms", signals, self._process)]

    def result(self) -> DataFrame:
        return self.transitions.read()

    def _process(self, arrivals: DataFrame, batch_id: int) -> None:
        if self.alarms.includes(batch_id):
            return
        self.stragglers.watch(arrivals, batch_id)
        alarm_state = self.alarms.rows()
        is_raised = col("raised")
        # The alarm state equals the last signal, so it changes where consecutive signals differ.
        # Drop consecutive duplicates per slice first, leaving few rows to compare across slices.
        slice_window = Window.partitionBy("location_id", "slice").orderBy(
            *ARRIVAL_ORDER
        )
        candidate_transitions = (
            drop_out_of_order_arrivals(arrivals, alarm_state)
            .filter(is_raised.isNotNull())
            .withColumn(
                "repeats", lag(is_raised).over(slice_window).eqNullSafe(is_raised)
            )
            .filter(~col("repeats"))
            .select(*arrivals.columns)
        )
        with cached(union_by_name(alarm_state, candidate_transitions)) as signals:
            transitions = (
                build_location_timeline(signals, "speed", "landed_at", "raised")
                .with_previous("raised")
                .filter(col("landed_at").isNotNull())
                .filter(is_raised != coalesce("prev_raised", lit(False)))
                .withColumn(
                    "transition", when(is_raised, "raised").otherwise("cleared")
                )
            )
            make_append_handler(self.transitions)(transitions, batch_id)

            signal = when(
                is_raised.isNotNull(), struct("polled_at", "response_id", "raised")
            )
            all_readings = union_by_name(signals, arrivals.drop("raised"))
            self.alarms.save(
                get_latest_readings(
                    all_readings, F.max(signal)["raised"].alias("raised")
                ),
                batch_id,
            )


class SilentFeedStream(StreamJob):
    """Writes to ``folder/warnings`` when a location stops delivering successful responses.

    A warning is written as soon as a location has been inactive for longer than ``idle_timeout``,
    measured against the stream's latest arrival time. ``resumed_at`` is set when its feed resumes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, idle_timeout: int = 2 * clock.HOUR
    ):
        super().__init__(spark, folder)
        self.patience = idle_timeout
        self.last_seen = StateTable(
            spark, f"{folder}/last_seen", "location_id bigint, landed_at timestamp"
        )
        self.warnings = VersionedTable(
            spark, f"{folder}/warnings", FEED_GAP_SCHEMA, ["seen_date"]
        )
        self.stragglers = Stragglers(spark, folder, ARRIVAL_SCHEMA)

    def stages(self, responses: DataFrame) -> list[Stage]:
        arrivals = responses.select(
            "response_id", "location_id", "status_code", "landed_at"
        )
        return [Stage("warnings", arrivals, self._watch)]

    def result(self) -> DataFrame:
        return self.warnings.read().drop("seen_date")

    def _watch(self, arrivals: DataFrame, batch_id: int) -> None:
        max_arrival_time = self.stragglers.watch(arrivals, batch_id)
        if max_arrival_time is None or self.last_seen.includes(batch_id):
            return
        prev_stream_time = self.last_seen.clock()
        stream_time = (
            max_arrival_time
            if prev_stream_time is None
            else max(prev_stream_time, max_arrival_time)
        )

        is_open_gap = col("gap_end").isNull()
        deadline = unix_micros("gap_start") + self.patience
        # Locations that timed out in an earlier batch already have a warning.
        is_new_timeout = (
            deadline < stream_time
            if prev_stream_time is None
            else deadline.between(prev_stream_time, stream_time - 1)
        )
        heartbeats = union_by_name(self.last_seen.rows(), filter_status(arrivals))
        with cached(find_event_gaps(heartbeats, "landed_at", self.patience)) as gaps:
            warning_updates = gaps.filter(~is_open_gap | is_new_timeout).select(
                "location_id",
                col("gap_start").alias("last_seen_at"),
                col("gap_end").alias("resumed_at"),
                clock.utc_date("gap_start").alias("seen_date"),
            )
            self.warnings.upsert(warning_updates, ["location_id", "last_seen_at"])
            latest_heartbeats = gaps.filter(is_open_gap).withColumnRenamed(
                "gap_start", "landed_at"
            )
            self.last_seen.save(latest_heartbeats, batch_id, clock=stream_time)
