"""Readers for the telemetry tables in a folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow import schemas
from kerbflow.operators.frames import broadcast_lookup_if_small
from kerbflow.operators.readings import (
    ORDER_BY_LOCATION,
    join_locations,
    deduplicate_history,
)
from kerbflow.session import configure


class Tables:
    """The tables under ``folder``. Accessing readings samples the history to size partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the storage path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    @property
    def locations(self) -> DataFrame:
        """The monitored road locations."""
        return self._read("locations", schemas.LOCATIONS)

    @property
    def location_edits(self) -> DataFrame:
        """The change log of locations: additions, updates and retirements."""
        return self._read("location_edits", schemas.LOCATION_EDITS)

    @property
    def responses(self) -> DataFrame:
        """Raw traffic API responses. Rows that share ``response_id`` are duplicates."""
        return self._read("responses", schemas.RESPONSES)

    @property
    def history(self) -> DataFrame:
        """Stored readings as they were appended. Rows that share ``response_id`` are duplicates."""
        return self._read("reading_history", schemas.READING_HISTORY)

    @property
    def readings(self) -> DataFrame:
        """Deduplicated readings."""
        return deduplicate_history(self.history)

    @property
    def located(self) -> DataFrame:
        """Deduplicated readings of known locations, with the location's name and coordinates."""
        return join_locations(self.readings, self.locations)

    @property
    def readings_by_point(self) -> DataFrame:
        """Deduplicated readings, range-partitioned by location."""
        return deduplicate_history(self.history, ORDER_BY_LOCATION)

    @property
    def located_by_point(self) -> DataFrame:
        """The rows of :attr:`located`, range-partitioned by location."""
        return join_locations(
            self.readings_by_point, broadcast_lookup_if_small(self.locations)
        )

    @property
    def messages(self) -> DataFrame:
        """Readings as JSON messages from the stream buffer."""
        return self._read("messages", schemas.MESSAGES)

    @property
    def csv_lines(self) -> DataFrame:
        """The numbered lines of legacy CSV history files."""
        return self._read("csv_lines", schemas.CSV_LINES)

    @property
    def incidents(self) -> DataFrame:
        """Incident reports from road operators."""
        return self._read("incidents", schemas.INCIDENTS)

    @property
    def poll_loops(self) -> DataFrame:
        """The collectors' polling loops, each with its configured polling interval."""
        return self._read("poll_loops", schemas.POLL_LOOPS)

    @property
    def request_log(self) -> DataFrame:
        """The polling loop of each request. Rows that share ``response_id`` are duplicates."""
        return self._read("request_log", schemas.REQUEST_LOG)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
