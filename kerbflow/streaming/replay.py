"""Replay stored tables through a streaming job, to backfill its outputs or test other thresholds.

Rows are written unchanged to the landing zone in a few batches, in their original arrival order.
The job processes each batch and then stops, as it would under a scheduler.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from kerbflow.functions.clock import is_in_time_range
from kerbflow.operators.frames import union_by_name
from kerbflow.session import run_concurrently
from kerbflow.sources.landing import read_files
from kerbflow.streaming.job import StreamJob, get_state_partition_count

# State is evicted between batches, so a batch must fit in the state store.
_BATCH_ROWS_PER_PARTITION = 500_000

_LANDING_OPTIONS = {
    # Spark's JSON writer truncates timestamps to milliseconds by default.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # One task reads each row group, and parsing its strings costs far more than its size suggests.
    "parquet.block.row.count.limit": 20_000,
}
# Compress JSON, which repeats its keys in every row. Gzip is not splittable, so keep files small.
_JSON_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 20_000}


@dataclass(frozen=True)
class Feed:
    """A replay input: a stored table, its arrival time column and its landing file format."""

    rows: DataFrame
    arrival_column: str
    format: str = "parquet"


def split_into_batches(
    feeds: Sequence[Feed], num_batches: int = 2, stateful: bool = True
) -> Iterator[list[DataFrame]]:
    """Split the feeds into equal arrival time intervals and yield every feed's rows for each one.

    There are at least ``num_batches`` intervals. A ``stateful`` job gets more if an interval would
    be too large for one batch.
    """
    arrival_times = union_by_name(
        *[f.rows.select(unix_micros(f.arrival_column).alias("at")) for f in feeds]
    )
    min_time, max_time, row_count = arrival_times.agg(
        F.min("at"), F.max("at"), count("*")
    ).first()
    if row_count == 0:
        return
    if stateful:
        max_batch_rows = (
            get_state_partition_count(arrival_times.sparkSession)
            * _BATCH_ROWS_PER_PARTITION
        )
        num_batches = max(num_batches, math.ceil(row_count / max_batch_rows))
    bounds = [
        min_time + (max_time + 1 - min_time) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for start, end in pairwise(bounds):
        yield [
            feed.rows.filter(is_in_time_range(feed.arrival_column, start, end - 1))
            for feed in feeds
        ]


def land(rows: DataFrame, path: str, format: str) -> None:
    """Append rows to a landing folder, simulating a collector."""
    options = _LANDING_OPTIONS | (_JSON_OPTIONS if format == "json" else {})
    rows.write.save(path, format, "append", **options)


def replay(job: StreamJob, *feeds: Feed, num_batches: int = 2) -> DataFrame:
    """Replay ``feeds`` through ``job`` in at least ``num_batches`` batches and return its result.

    The job's folder must not have been used before.
    """
    paths = [f"{job.folder}/landing/{index}" for index in range(len(feeds))]
    for batch in split_into_batches(feeds, num_batches):
        write_specs = list(
            zip(batch, paths, [feed.format for feed in feeds], strict=True)
        )
        run_concurrently(job.spark, *[partial(land, *spec) for spec in write_specs])
        streams = [
            read_files(job.spark, path, rows.schema, format, streaming=True)
            for rows, path, format in write_specs
        ]
        job.drain(*streams)
    return job.result()
