"""Maintain the table of monitored road locations by applying edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow import schemas
from kerbflow.operators.locations import locations_as_edits, get_latest_entries
from kerbflow.sinks.versioned import VersionedTable


class LocationList:
    """A table with the latest record for each location.

    Retiring a location is a soft delete that leaves a tombstone in the table. Without it, an
    older, late-arriving edit would restore the location.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, schemas.LOCATION_EDITS)

    def initialise(self, locations: DataFrame) -> None:
        """Seed the table with the initial locations, unless it already exists."""
        if not self.table.exists():
            self.table.replace(locations_as_edits(locations))

    def apply(self, edits: DataFrame) -> None:
        """Insert, update and retire locations. Edits may be replayed or arrive out of order."""
        self.table.merge(
            edits,
            lambda stored, incoming: get_latest_entries(stored.unionByName(incoming)),
        )

    def read(self) -> DataFrame:
        """Return the active locations, each with the ``edit_id`` of its latest edit, if any."""
        active = self.table.read().filter(~col("retired"))
        return active.select("location_id", "location_name", "lat", "lon", "edit_id")
