"""An append-only sink that commits each numbered batch atomically and exactly once."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbflow.folder import Folder
from kerbflow.schemas import conform_to_schema, empty_dataframe
from kerbflow.session import cached

Writer = Callable[[DataFrame, str], None]

_BATCH_PREFIX = "batch-"

_log = logging.getLogger(__name__)


def skip_empty_writes(writer: Writer) -> Writer:
    """Wrap a writer to skip empty DataFrames, for which Spark would write an empty file."""

    def write_if_nonempty(rows: DataFrame, path: str) -> None:
        if not rows.isEmpty():
            writer(rows, path)

    return write_if_nonempty


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new Parquet directory."""
    rows.write.parquet(path)


class BatchDirectories:
    """Directories ``batch-0000000000``, ``batch-0000000001``, ..., each published by one rename."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def numbers(self) -> list[int]:
        """Return the published batch numbers in order."""
        names = self.root.names()
        return [
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]

    def next_number(self) -> int:
        """Return the next batch number, or 0 if nothing has been published."""
        return max(self.numbers(), default=-1) + 1

    def folder(self, number: int) -> Folder:
        """Return a batch's directory, which may not exist yet."""
        return self.root / f"{_BATCH_PREFIX}{number:010d}"

    def newest(self) -> Folder:
        """Return the directory of the latest published batch."""
        if not (batch_numbers := self.numbers()):
            raise FileNotFoundError(f"nothing has been published in {self.root.path}")
        return self.folder(batch_numbers[-1])

    def publish(self, number: int, write_batch: Callable[[Folder], None]) -> None:
        """Stage a batch with ``write_batch`` and publish it, unless it is already published."""
        target_dir = self.folder(number)
        if target_dir.exists():
            return
        staging_dir = self.root.staging()
        write_batch(staging_dir)
        if staging_dir.exists():
            staging_dir.publish_as(target_dir)
            _log.info("published %s", target_dir.path)


class BatchLog(BatchDirectories):
    """A log of batches sharing one schema, giving ``foreachBatch`` exactly-once output."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def append(self, rows: DataFrame, number: int) -> None:
        """Append a batch unless empty. ``rows`` is evaluated twice, so cache it if expensive."""
        self.write(rows, number, skip_empty_writes(write_parquet))

    def write(
        self, rows: DataFrame, number: int, writer: Writer = write_parquet
    ) -> None:
        """Write a batch in a single pass, even if it is empty."""
        self.publish(
            number,
            lambda staging_dir: writer(
                conform_to_schema(rows, self.schema), staging_dir.path
            ),
        )

    def append_unseen(self, rows: DataFrame) -> None:
        """Append distinct rows not already in the log as the next batch. Scans the entire log."""
        with cached(
            conform_to_schema(rows, self.schema).subtract(self.read())
        ) as new_rows:
            self.append(new_rows, self.next_number())

    def read(self) -> DataFrame:
        """Read all published rows."""
        if not self.root.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.root.path, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        """Read the published rows as a stream for downstream stages."""
        self.root.create()
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.root.path, recursiveFileLookup=True)
