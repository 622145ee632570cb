"""A plain Parquet data lake, partitioned by UTC date, with idempotent appends."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, unix_micros

from kerbflow.folder import Folder
from kerbflow.functions.clock import utc_date, is_in_time_range
from kerbflow.schemas import conform_to_schema, empty_dataframe

# Each file name encodes the min and max arrival time, in microseconds, of the batch that wrote it.
_ARRIVAL_RANGE_PATTERN = re.compile(r"part-(-?\d+)_(-?\d+)-")

_log = logging.getLogger(__name__)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "errorifexists",
    gathered: bool = False,
) -> None:
    """Write a small number of evenly sized Parquet files per partition.

    Rebalancing co-locates each partition's rows and splits large partitions across tasks. Set
    ``gathered`` to skip this shuffle if the rows are already distributed that way.
    """
    output_df = df if gathered else df.hint("rebalance", *partition_by)
    output_df.write.parquet(path, mode, list(partition_by), compression="zstd")


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a date."""
    return sorted(value for (value,) in df.select(column).distinct().collect())


class Lake:
    """A table with a unique ``key``, partitioned by ``poll_date`` (the date of ``time_column``).

    Rows with the same key must have the same ``time_column`` and ``arrival_column``, a timestamp
    that roughly follows load order. Deduplication scans only files whose arrival range overlaps
    the batch, and usually there are none. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str | Sequence[str],
        time_column: str,
        arrival_column: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema
        self.key = [key] if isinstance(key, str) else list(key)
        self.time_column = time_column
        self.arrival_column = arrival_column or time_column

    def append(self, df: DataFrame) -> None:
        """Append rows with new keys. ``df`` is evaluated several times, so cache it if expensive.

        Files are staged and moved into place once all are complete, so a failed write leaves
        nothing that a later one could publish. Retrying a batch completes an interrupted move.
        """
        batch_df = conform_to_schema(
            df.withColumn("poll_date", utc_date(self.time_column)), self.schema
        )
        arrival_micros = unix_micros(self.arrival_column)
        dates, min_arrival, max_arrival = batch_df.agg(
            collect_set("poll_date"), F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        if not dates:
            return
        if overlapping_files := self._files(dates, min_arrival, max_arrival):
            existing_df = self._load(overlapping_files).filter(
                is_in_time_range(self.arrival_column, min_arrival, max_arrival)
            )
            # Semi-join first so a small batch is broadcast and existing keys need no shuffle.
            duplicate_keys = existing_df.select(*self.key).join(
                batch_df, self.key, "semi"
            )
            batch_df = batch_df.join(duplicate_keys, self.key, "anti")

        staging_dir = self.root.staging()
        write_partitioned(batch_df, staging_dir.path, ["poll_date"])
        for partition in staging_dir.names():
            source_dir = staging_dir / partition
            target_dir = self.root / partition
            target_dir.create()
            for name in source_dir.names():
                (source_dir / name).publish_as(
                    target_dir / name.replace("-", f"-{min_arrival}_{max_arrival}-", 1)
                )
        staging_dir.remove()
        _log.info("brought %d dates of %s up to date", len(dates), self.root.path)

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._load([self.root.path] if self.root.exists() else [])

    def _files(self, dates: Sequence, min_arrival: int, max_arrival: int) -> list[str]:
        """List files in the given date partitions that may overlap the inclusive arrival range."""

        def may_overlap(name: str) -> bool:
            match = _ARRIVAL_RANGE_PATTERN.match(name)
            return not match or (
                int(match[1]) <= max_arrival and min_arrival <= int(match[2])
            )

        partition_dirs = [self.root / f"poll_date={date}" for date in dates]
        return [
            f"{d.path}/{name}"
            for d in partition_dirs
            for name in d.names()
            if may_overlap(name)
        ]

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.path)
        return conform_to_schema(reader.parquet(*paths), self.schema)
