"""Streaming congestion alerts and speed anomalies computed from raw responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.functions import clock, geo, json_values, traffic
from kerbflow.jobs.journal import SCREENED, ResponseJournal, damaged_line_log
from kerbflow.jobs.loads import Locations, reading_lake
from kerbflow.operators import baselines, congestion
from kerbflow.operators.messages import decode_messages
from kerbflow.operators.responses import with_speed_and_vehicle_count, split_rejects
from kerbflow.session import cached
from kerbflow.sinks.batch_log import BatchLog
from kerbflow.sinks.versioned import VersionedTable
from kerbflow.streaming.arrivals import DISORDER_S, Stragglers
from kerbflow.streaming.job import Stage, StreamJob, make_append_handler
from kerbflow.streaming.loads import PublishMessages
from kerbflow.streaming.windows import WINDOW, with_safe_watermark

CONGESTION_ALERT_SCHEMA = """
    location_name string, window_start timestamp, speed_ratio double, n_readings bigint
"""
CONGESTION_INPUT_SCHEMA = (
    "location_name string, polled_at timestamp, speed double, free_flow_speed double"
)
BASELINE_SPEED_SCHEMA = (
    "location_id bigint, working_day boolean, hour_of_day int, usual_speed double"
)
ANOMALY_SCHEMA = """
    response_id bigint, location_id bigint, polled_at timestamp, speed double, usual_speed double
"""


class ResponsesToAlerts(StreamJob):
    """End-to-end job that loads responses into the lake via the message buffer and emits alerts.

    Every reading is written to ``folder/lake``. On-time readings also feed the congestion alerts,
    each of which is written to ``folder/alerts`` once, after its window closes. Readings that may
    have missed their window because their file arrived out of order are logged in
    ``folder/stragglers``.

    Each message is decoded once; the alerts stage reads on-time readings from ``folder/counted``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Locations,
        ratio: float = 0.5,
        duration: str = "5 minutes",
    ):
        super().__init__(spark, folder)
        self.ratio = ratio
        self.duration = duration
        extra_fields = ("location_id", "free_flow_speed", "travel_time", "confidence")
        self.publisher = PublishMessages(spark, folder, locations, extra_fields)
        self.lake = reading_lake(spark, f"{folder}/lake")
        self.counted = BatchLog(spark, f"{folder}/counted", CONGESTION_INPUT_SCHEMA)
        self.alerts = BatchLog(spark, f"{folder}/alerts", CONGESTION_ALERT_SCHEMA)
        self.stragglers = Stragglers(spark, folder, SCREENED, DISORDER_S * clock.SECOND)

    def stages(self, responses: DataFrame) -> list[Stage]:
        readings = _messages_to_readings(self.publisher.buffer.read_stream())
        on_time_readings = self.counted.read_stream()
        watermarked = with_safe_watermark(
            on_time_readings, "polled_at", traffic.MAX_DELAY_S
        )
        alerts = congestion.congestion_alerts(watermarked, self.ratio, self.duration)
        return [
            Stage("publish", responses, self._publish, feeds_later_stages=True),
            Stage("lake", readings, self._store, feeds_later_stages=True),
            Stage("alerts", alerts, make_append_handler(self.alerts)),
        ]

    def pending(self) -> DataFrame:
        """Return the open windows that currently meet the congestion threshold."""
        value_schema = "speed double, free_flow_speed double, n_readings bigint"
        state = self.open_state(
            "alerts", f"location_name string, {WINDOW}", value_schema
        )
        return congestion.filter_congested_windows(
            state.select("key.*", "value.*"), self.ratio
        )

    def result(self) -> DataFrame:
        """Return both emitted and pending alerts."""
        return self.alerts.read().unionByName(self.pending())

    def _publish(self, responses: DataFrame, batch_id: int) -> None:
        self.publisher.publish(responses, batch_id)
        journaled_df = self.publisher.journal.batches([batch_id])
        self.stragglers.watch(
            journaled_df.filter(traffic.is_timely("polled_at", "landed_at")), batch_id
        )

    def _store(self, readings: DataFrame, batch_id: int) -> None:
        with cached(readings):
            self.lake.append(readings)
            self.counted.write(
                readings.filter(traffic.is_timely("polled_at", "landed_at")), batch_id
            )


class BaselineAnomalyStream(StreamJob):
    """Logs responses below half their location's baseline speed to ``folder/anomalies``.

    Call :meth:`learn` first, and again whenever the baselines need refreshing; a running
    job picks them up in its next micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.usual_speeds = VersionedTable(
            spark, f"{folder}/usual_speeds", BASELINE_SPEED_SCHEMA
        )
        self.journal = ResponseJournal(
            spark, f"{folder}/journal", damaged_line_log(spark, folder)
        )
        self.anomalies = BatchLog(spark, f"{folder}/anomalies", ANOMALY_SCHEMA)

    def learn(self, readings: DataFrame) -> None:
        """Compute and store the baseline speed per location, day type and hour of day."""
        self.usual_speeds.replace(baselines.usual_speeds(readings))

    def stages(self, responses: DataFrame) -> list[Stage]:
        if not self.usual_speeds.exists():
            raise FileNotFoundError(
                f"no usual speeds have been learned in {self.folder}"
            )
        return [Stage("anomalies", responses, self._process)]

    def result(self) -> DataFrame:
        return self.anomalies.read()

    def _process(self, responses: DataFrame, batch_id: int) -> None:
        valid_df, _ = split_rejects(self.journal.admit(responses, batch_id))
        anomalies = baselines.filter_below_baseline(
            with_speed_and_vehicle_count(valid_df), self.usual_speeds.read()
        )
        make_append_handler(self.anomalies)(anomalies, batch_id)


def _messages_to_readings(messages: DataFrame) -> DataFrame:
    """Decode buffered messages into readings that match the lake schema."""
    decoded = decode_messages(
        messages,
        location_id=json_values.integer("location_id"),
        free_flow_speed=json_values.number("free_flow_speed"),
        travel_time=json_values.integer("travel_time"),
        confidence=json_values.number("confidence"),
    )
    coordinates = geo.parse_coordinates(col("coordinates"))
    return decoded.select(
        col("message_id").alias("response_id"),
        col("timestamp").alias("polled_at"),
        col("enqueued_at").alias("landed_at"),
        coordinates["lat"].alias("lat"),
        coordinates["lon"].alias("lon"),
        *("location_id", "location_name", "speed", "free_flow_speed", "vehicle_count"),
        *("travel_time", "confidence"),
    )
