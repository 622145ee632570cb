"""Confirm incident reports against streaming readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from kerbflow.functions import clock, traffic
from kerbflow.operators import incidents
from kerbflow.operators.frames import union_by_name
from kerbflow.session import cached
from kerbflow.sinks.batch_log import BatchLog
from kerbflow.streaming.arrivals import DISORDER_S
from kerbflow.streaming.job import StateTable, Stage, StreamJob, make_append_handler

VERDICT_SCHEMA = """
    incident_id bigint, location_id bigint, n_slow bigint, first_slow_at timestamp,
    confirmed boolean
"""
# Each row is either a report awaiting its verdict or a slow reading retained as possible evidence.
PENDING_SCHEMA = """
    location_id bigint, incident_id bigint, reported_at timestamp, response_id bigint,
    polled_at timestamp
"""

# The maximum time after a report during which evidence for it can still arrive.
EVIDENCE_WAIT_TIME = incidents.EVIDENCE_AFTER + traffic.MAX_DELAY_S * clock.SECOND

# Placeholder arrival time for a stream that has not produced any rows yet.
_NO_ARRIVAL_SENTINEL = -(2**55)


class IncidentConfirmationStream(StreamJob):
    """Writes one verdict per report to ``folder/verdicts``, once no more evidence can arrive.

    Verdicts wait for the readings stream, however far it lags the reports. Slow readings are
    evicted once the reports stream has also passed them, or lags by ``max_skew``, so state stays
    bounded when that stream is idle. Unlike a join, this never builds report-reading pairs.

    Late data is logged to ``folder/stragglers``: reports that arrived after their evidence was
    evicted, and evidence that arrived after verdicts it might have changed.
    """

    def __init__(self, spark: SparkSession, folder: str, max_skew: int = clock.DAY):
        super().__init__(spark, folder)
        self.max_skew = max_skew
        self.pending = StateTable(spark, f"{folder}/pending", PENDING_SCHEMA)
        self.verdicts = BatchLog(spark, f"{folder}/verdicts", VERDICT_SCHEMA)
        self.stragglers = BatchLog(spark, f"{folder}/stragglers", PENDING_SCHEMA)

    def stages(self, reports: DataFrame, history: DataFrame) -> list[Stage]:
        arrivals = union_by_name(
            reports.select(
                "location_id",
                "incident_id",
                "reported_at",
                col("reported_at").alias("landed_at"),
            ),
            # Readings that are not evidence still advance the watermark.
            history.select(
                "location_id",
                "response_id",
                when(incidents.is_evidence(), col("polled_at")).alias("polled_at"),
                "landed_at",
            ),
        )
        return [Stage("verdicts", arrivals, self._process)]

    def provisional(self) -> DataFrame:
        """Return provisional verdicts for pending reports, based on the evidence so far."""
        return _compute_verdicts(self.pending.rows())

    def result(self) -> DataFrame:
        """Return both final and provisional verdicts."""
        return self.verdicts.read().unionByName(self.provisional())

    def _process(self, arrivals: DataFrame, batch_id: int) -> None:
        if self.pending.includes(batch_id):
            return
        reading_landed_at = when(col("incident_id").isNull(), col("landed_at"))
        batch_max_times = arrivals.agg(
            *[F.max(unix_micros(ts)) for ts in ("reported_at", reading_landed_at)]
        )
        prev_max_times = [
            self.pending.clock(stream) for stream in ("reports", "readings")
        ]
        max_report_time, max_reading_time = map(
            _latest_arrival, prev_max_times, batch_max_times.first()
        )

        new_events = arrivals.drop("landed_at").dropna(
            "all", subset=["reported_at", "polled_at"]
        )
        if None not in prev_max_times:
            verdict_watermark, retention_watermark = self._horizons(*prev_max_times)
            is_late = (
                col("reported_at") < clock.timestamp_literal(retention_watermark)
            ) | (
                col("polled_at")
                < clock.timestamp_literal(verdict_watermark + incidents.EVIDENCE_AFTER)
            )
            self.stragglers.append(new_events.filter(is_late), batch_id)

        verdict_watermark, retention_watermark = self._horizons(
            max_report_time, max_reading_time
        )
        is_pending = col("reported_at") >= clock.timestamp_literal(verdict_watermark)
        is_retained = col("polled_at") >= clock.timestamp_literal(
            retention_watermark - incidents.EVIDENCE_BEFORE
        )
        with cached(
            union_by_name(self.pending.rows(), new_events).distinct()
        ) as all_events:
            ready_events = all_events.filter(col("reported_at").isNull() | ~is_pending)
            make_append_handler(self.verdicts)(
                _compute_verdicts(ready_events), batch_id
            )
            next_state = all_events.filter(is_pending | is_retained)
            self.pending.save(
                next_state, batch_id, reports=max_report_time, readings=max_reading_time
            )

    def _horizons(self, max_report_time: int, max_reading_time: int) -> tuple[int, int]:
        """Return the verdict and retention watermarks, given each stream's latest arrival time.

        Reports before the verdict watermark have all their evidence. Evidence must be retained
        for reports at or after the retention watermark.
        """
        allowed_lateness = DISORDER_S * clock.SECOND
        verdict_watermark = max_reading_time - allowed_lateness - EVIDENCE_WAIT_TIME
        return verdict_watermark, min(
            verdict_watermark,
            max(max_report_time - allowed_lateness, max_reading_time - self.max_skew),
        )


def _latest_arrival(*arrivals: int | None) -> int:
    return max({_NO_ARRIVAL_SENTINEL, *arrivals} - {None})


def _compute_verdicts(events: DataFrame) -> DataFrame:
    is_report = col("incident_id").isNotNull()
    return incidents.confirm_reports(
        events.filter(is_report), events.filter(~is_report)
    )
