"""Streaming loads: responses to CSV, lake, SQL or the message buffer; messages to a lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kerbflow import schemas
from kerbflow.functions.traffic import NOISE_SEED
from kerbflow.jobs.journal import REJECTS, ResponseJournal, damaged_line_log
from kerbflow.jobs.loads import (
    CsvLoad,
    Locations,
    current,
    load_readings,
    reading_lake,
    reject_lake,
)
from kerbflow.operators import responses as steps
from kerbflow.operators.frames import broadcast_lookup_if_small
from kerbflow.operators.messages import decode_messages, encode_messages, first_sent
from kerbflow.session import cached, run_concurrently
from kerbflow.sinks.batch_log import BatchLog
from kerbflow.sinks.lake import Lake
from kerbflow.sinks.sql import SqlTable
from kerbflow.streaming.job import Stage, StreamJob

STORED_MESSAGE_SCHEMA = (
    f"message_id bigint, digest binary, poll_date date, {schemas.READING}"
)


class CsvLoadStream(StreamJob):
    """Streams new responses into a CSV history, producing the same rows as the batch load."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Locations,
        noise_seed: int | None = NOISE_SEED,
    ):
        super().__init__(spark, folder)
        self.load = CsvLoad(locations, self.folder, noise_seed)

    def stages(self, responses: DataFrame) -> list[Stage]:
        return [Stage("load", responses, self.load.load_batch)]

    def result(self) -> DataFrame:
        return self.load.readings()


class LakeLoadStream(StreamJob):
    """Streams new responses into ``folder/lake``; invalid bodies go to ``folder/rejects``."""

    def __init__(self, spark: SparkSession, folder: str, locations: Locations):
        super().__init__(spark, folder)
        self.locations = locations
        self.target: Lake | SqlTable = reading_lake(spark, f"{folder}/lake")
        self.rejects = reject_lake(spark, f"{folder}/rejects")
        self.damaged_lines = damaged_line_log(spark, folder)

    def stages(self, responses: DataFrame) -> list[Stage]:
        return [Stage("load", responses, self._load)]

    def result(self) -> DataFrame:
        return self.target.read()

    def _load(self, responses: DataFrame, _batch_id: int) -> None:
        locations = current(self.locations)
        load_readings(
            responses, locations, self.target, self.rejects, self.damaged_lines
        )


class SqlLoadStream(LakeLoadStream):
    """Streams new responses into a SQL table; invalid bodies go to ``folder/rejects``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Locations,
        url: str,
        table: str,
    ):
        super().__init__(spark, folder, locations)
        self.target = SqlTable(spark, url, table)


class PublishMessages(StreamJob):
    """Publishes each reading, without noise, to ``folder/buffer`` as a JSON message keyed by road.

    Invalid bodies go to ``folder/rejects``. ``extra_fields`` names additional columns of the
    enriched reading to include in the payload.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Locations,
        extra_fields: tuple[str, ...] = (),
    ):
        super().__init__(spark, folder)
        self.locations = locations
        self.extra_fields = extra_fields
        self.journal = ResponseJournal(
            spark, f"{folder}/journal", damaged_line_log(spark, folder)
        )
        self.buffer = BatchLog(spark, f"{folder}/buffer", schemas.MESSAGES)
        self.rejects = BatchLog(spark, f"{folder}/rejects", REJECTS)

    def stages(self, responses: DataFrame) -> list[Stage]:
        return [Stage("publish", responses, self.publish, feeds_later_stages=True)]

    def result(self) -> DataFrame:
        decoded = decode_messages(self.buffer.read())
        return decoded.select("message_key", "payload", *schemas.READING_COLUMNS)

    def publish(self, responses: DataFrame, batch_id: int) -> None:
        """Publish one batch idempotently. A retry completes the batch without adding duplicates."""
        locations = broadcast_lookup_if_small(current(self.locations))
        valid, rejects = steps.split_rejects(self.journal.admit(responses, batch_id))
        messages = encode_messages(steps.enrich(valid, locations), *self.extra_fields)
        run_concurrently(
            self.spark,
            lambda: self.buffer.append(messages, batch_id),
            lambda: self.rejects.append(
                steps.build_quarantine_records(rejects, locations), batch_id
            ),
        )


class ConsumeMessages(StreamJob):
    """Consumes the buffer into ``folder/lake``; invalid messages go to ``folder/dead_letters``.

    A resent message has the original's timestamp and so maps to the same date partition. Messages
    are therefore deduplicated against the lake, however late they arrive, without streaming state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lake = Lake(
            spark, f"{folder}/lake", STORED_MESSAGE_SCHEMA, "digest", "timestamp"
        )
        self.dead_letters = BatchLog(spark, f"{folder}/dead_letters", schemas.MESSAGES)
        self.receipts = BatchLog(
            spark, f"{folder}/receipts", "message_id bigint, is_good boolean"
        )

    def stages(self, messages: DataFrame) -> list[Stage]:
        return [Stage("consume", messages, self._consume)]

    def result(self) -> DataFrame:
        """Return each received message as ``stored`` (with its fields), ``repeat`` or ``bad``."""
        outcome = (
            when(~col("is_good"), "bad")
            .when(col("timestamp").isNull(), "repeat")
            .otherwise("stored")
        )
        received = self.receipts.read().join(self.lake.read(), "message_id", "left")
        return received.select(
            "message_id", outcome.alias("outcome"), *schemas.READING_COLUMNS
        )

    def _consume(self, messages: DataFrame, batch_id: int) -> None:
        with cached(decode_messages(messages)) as decoded, cached(
            first_sent(decoded)
        ) as readings:
            run_concurrently(
                self.spark,
                lambda: self.lake.append(readings),
                lambda: self.dead_letters.append(
                    decoded.filter(~col("is_good")), batch_id
                ),
            )
            self.receipts.append(decoded, batch_id)
