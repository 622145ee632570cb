"""Shared infrastructure for streaming jobs: storage layout, triggers and query lifecycle."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kerbflow.folder import Folder
from kerbflow.schemas import empty_dataframe
from kerbflow.session import cached, configure, is_local, overridden
from kerbflow.sinks.batch_log import BatchLog
from kerbflow.sinks.versioned import VersionedTable

DEFAULT_TRIGGER_INTERVAL = "60 seconds"

# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Stage:
    """One streaming query of a job. Its handler must be idempotent, as batches may be retried."""

    name: str
    rows: DataFrame
    handle: BatchHandler
    output_mode: str = "append"
    feeds_later_stages: bool = False


class StreamJob(ABC):
    """A streaming job that stores outputs and checkpoints in ``folder`` and resumes from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder)

    @abstractmethod
    def stages(self, *streams: DataFrame) -> list[Stage]:
        """Return the job's stages for the given input streams, in dependency order."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output so far."""

    def start(
        self, *streams: DataFrame, every: str = DEFAULT_TRIGGER_INTERVAL
    ) -> list[StreamingQuery]:
        """Start all stages in the background. The caller is responsible for stopping them."""
        queries = []
        try:
            for stage in self.stages(*streams):
                queries.append(self._start(stage, processingTime=every))
        except BaseException:
            _stop_queries(queries)
            raise
        return queries

    def run(self, *streams: DataFrame, every: str = DEFAULT_TRIGGER_INTERVAL) -> None:
        """Run until interrupted, or until a stage ends or fails; then stop all stages."""
        queries = self.start(*streams, every=every)
        try:
            while not any(query.awaitTermination(1) for query in queries):
                pass
        finally:
            _stop_queries(queries)

    def drain(self, *streams: DataFrame) -> None:
        """Process all currently available input, then stop."""
        queries = []
        try:
            for stage in self.stages(*streams):
                queries.append(self._start(stage, availableNow=True))
                if stage.feeds_later_stages:
                    queries[-1].awaitTermination()
            for query in queries:
                query.awaitTermination()
        finally:
            _stop_queries(queries)

    def open_state(
        self, stage_name: str, key_schema: str, value_schema: str
    ) -> DataFrame:
        """Read the state store of a stage's last aggregation as ``key`` and ``value`` structs.

        It holds the windows that the watermark had not closed as of the last committed batch.
        Reading it does not prevent the job from resuming. Both schemas match fields by position.
        """
        checkpoint = Folder(self.spark, self._checkpoint(stage_name))
        if not (checkpoint / "commits").names():
            return empty_dataframe(
                self.spark, f"key struct<{key_schema}>, value struct<{value_schema}>"
            )
        state = self.spark.read.format("statestore").load(checkpoint.path)
        return state.select(
            col("key").cast(f"struct<{key_schema}>"),
            col("value").cast(f"struct<{value_schema}>"),
        )

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``rows`` to temporary Parquet files for the duration of a ``with`` block.

        When a plan references a cached batch twice, Spark misses the cache and recomputes it.
        """
        staging_dir = Folder(self.spark, self.folder).staging()
        try:
            rows.write.parquet((staging_dir / "rows").path)
            yield self.spark.read.schema(rows.schema).parquet(
                (staging_dir / "rows").path
            )
        finally:
            staging_dir.remove()

    def _checkpoint(self, stage_name: str) -> str:
        return f"{self.folder}/checkpoints/{stage_name}"

    def _start(self, stage: Stage, **trigger) -> StreamingQuery:
        writer = (
            stage.rows.writeStream.foreachBatch(stage.handle)
            .outputMode(stage.output_mode)
            .option("checkpointLocation", self._checkpoint(stage.name))
            .trigger(**trigger)
        )
        conf_overrides = {
            "spark.sql.shuffle.partitions": get_state_partition_count(self.spark),
            # A no-data micro-batch can close windows, but emits nothing in update mode.
            "spark.sql.streaming.noDataMicroBatches.enabled": stage.output_mode
            == "append",
        }
        with _START_LOCK, overridden(self.spark, conf_overrides):
            return writer.start()


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at the number of cores in local mode.

    Spark never coalesces state partitions, and each one writes files in every batch.
    """
    context = spark.sparkContext
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(shuffle_partitions, context.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )


def make_append_handler(log: BatchLog) -> BatchHandler:
    """Return a ``foreachBatch`` handler that computes each batch once and appends it to ``log``."""

    def append_batch(rows: DataFrame, number: int) -> None:
        with cached(rows):
            # A stateful operator only commits a partition's state once the partition is fully
            # consumed, so the count must run even if the log already contains this batch.
            if rows.count():
                log.write(rows, number)

    return append_batch


class StateTable:
    """Streaming state that is persisted as a table between batches.

    Spark's keyed state store sends all new rows for a key to one task. Storing state as a table
    lets ordinary batch operators process the rows and spread a hot key across many tasks.
    Handlers must write their outputs first and save state last, as saving commits the batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.table = VersionedTable(spark, path, schema)

    def includes(self, number: int) -> bool:
        """Return whether batch ``number`` is already committed and must be skipped on retry."""
        return number <= self.table.progress().get("batch", -1)

    def rows(self) -> DataFrame:
        """Return the state as of the last committed batch."""
        return self.table.read()

    def clock(self, name: str = "clock") -> int | None:
        """Return the event time saved with the state under ``name``, in microseconds."""
        return self.table.progress().get(name)

    def save(self, rows: DataFrame, number: int, **event_times: int) -> None:
        """Replace the state with ``rows`` and mark batch ``number`` as committed."""
        self.table.replace(rows, progress={"batch": number, **event_times})


def _stop_queries(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.stop()
