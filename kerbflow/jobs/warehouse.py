"""Reporting warehouse with an SCD Type 2 location dimension and a readings fact table."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, every

from kerbflow import schemas
from kerbflow.functions.clock import utc_date
from kerbflow.operators.frames import union_by_name
from kerbflow.operators.locations import build_location_versions, with_point_keys
from kerbflow.sinks.lake import distinct_values
from kerbflow.sinks.versioned import VersionedTable

VERSIONS = """
    point_key string, location_id bigint, version_no int, valid_from timestamp, valid_to timestamp,
    listed boolean, location_name string, lat double, lon double
"""
FACTS = f"{schemas.FRACTIONAL_HISTORY}, point_key string, poll_date date"


class WarehouseError(RuntimeError):
    """A fact would not match exactly one dimension version. Both tables are left unchanged."""


class Warehouse:
    """A star schema in which renaming or moving a location never changes historical reports.

    Each load writes a dimension snapshot, with all edits so far, to a new folder under ``points``.
    The fact table commit references that folder, so both tables are updated atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.facts = VersionedTable(spark, f"{folder}/facts", FACTS, ["poll_date"])

    def load(self, history: DataFrame, locations: DataFrame, edits: DataFrame) -> None:
        """Load new or replayed readings and edits, with ``locations`` as the initial location list.

        Only date partitions containing these readings, or facts reassigned by a late-arriving
        edit, are rewritten.
        """
        history = schemas.conform_to_schema(history, schemas.FRACTIONAL_HISTORY)
        edition = uuid.uuid4().hex
        versions = self._write_dimension(edition, history, locations, edits)
        affected_dates = {
            *_collect_poll_dates(history),
            *self._outdated_dates(versions),
        }
        existing_facts = schemas.conform_to_schema(
            self.facts.read(affected_dates), schemas.FRACTIONAL_HISTORY
        )
        facts = with_point_keys(existing_facts.unionByName(history), versions)
        self.facts.replace(
            facts.withColumn("poll_date", utc_date("polled_at")),
            affected_dates,
            progress={"edition": edition},
            check=lambda staged_facts: _check_referential_integrity(
                staged_facts, versions
            ),
        )

    def dimension(self) -> DataFrame:
        """Return the dimension snapshot referenced by the current fact table commit."""
        return self._read(self._edition(), "versions", VERSIONS)

    def version_summary(self) -> DataFrame:
        """Return each location version with its reading count and average speed."""
        aggregations = count("*").alias("n_readings"), avg("speed").alias("avg_speed")
        version_stats = self.facts.read().groupBy("point_key").agg(*aggregations)
        return (
            self.dimension()
            .join(version_stats, "point_key", "left")
            .fillna(0, ["n_readings"])
        )

    def _write_dimension(
        self, edition: str, history: DataFrame, locations: DataFrame, edits: DataFrame
    ) -> DataFrame:
        existing_edits = self._read(self._edition(), "edits", schemas.LOCATION_EDITS)
        edits = existing_edits.union(
            schemas.conform_to_schema(edits, schemas.LOCATION_EDITS)
        )
        edits.distinct().write.parquet(self._path(edition, "edits"))
        edits = self._read(edition, "edits", schemas.LOCATION_EDITS)
        versions = build_location_versions(
            union_by_name(self.dimension(), history), locations, edits
        )
        versions.write.parquet(self._path(edition, "versions"))
        return self._read(edition, "versions", VERSIONS)

    def _outdated_dates(self, versions: DataFrame) -> list[date]:
        """Return the dates of stored facts whose version was removed or no longer covers them."""
        new_versions = versions.select(
            "point_key", "version_no", "valid_from", "valid_to"
        )
        compare_cols = ["point_key", "valid_to"]
        changed_versions = (
            self.dimension()
            .select(*compare_cols)
            .subtract(new_versions.select(*compare_cols))
        )
        if changed_versions.isEmpty():
            return []
        updated_intervals = changed_versions.select("point_key").join(
            new_versions, "point_key", "left"
        )
        affected_facts = self.facts.read().join(updated_intervals, "point_key")
        return _collect_poll_dates(
            affected_facts.filter(~_version_covers_range("polled_at", "polled_at"))
        )

    def _edition(self) -> str | None:
        return self.facts.progress().get("edition")

    def _path(self, edition: str, table: str) -> str:
        return f"{self.folder}/points/{edition}/{table}"

    def _read(self, edition: str | None, table: str, schema: str) -> DataFrame:
        if edition is None:
            return schemas.empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._path(edition, table))


def _collect_poll_dates(readings: DataFrame) -> list[date]:
    return distinct_values(readings.select(utc_date("polled_at").alias("date")), "date")


def _version_covers_range(first: str, last: str) -> Column:
    """Return whether the version exists and is valid from ``first`` to ``last``, inclusive."""
    covers_start = col("valid_from").isNull() | (col("valid_from") <= col(first))
    covers_end = col("valid_to").isNull() | (col(last) < col("valid_to"))
    return col("version_no").isNotNull() & covers_start & covers_end


def _check_referential_integrity(facts: DataFrame, versions: DataFrame) -> None:
    poll_ranges = facts.groupBy("point_key", "location_id").agg(
        F.min("polled_at").alias("first"), F.max("polled_at").alias("last")
    )
    matches = poll_ranges.join(versions, ["point_key", "location_id"], "left").groupBy(
        "point_key"
    )
    is_valid = (count("*") == 1) & every(_version_covers_range("first", "last"))
    if (
        violation := matches.agg(is_valid.alias("is_sound"))
        .filter(~col("is_sound"))
        .first()
    ):
        raise WarehouseError(
            f"the facts with key {violation.point_key} do not have one version each"
        )
