"""Location dimension: edit history, as-of joins, spatial matching and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from kerbflow.functions import geo, json_values
from kerbflow.operators.frames import union_by_name, with_group_totals
from kerbflow.operators.proximity import with_proximity_components, find_nearest_points
from kerbflow.operators.timeline import Timeline, aggregate_as_of
from kerbflow.session import checkpoint

POINT_DETAILS = ("location_name", "lat", "lon")


def locations_as_edits(locations: DataFrame) -> DataFrame:
    """Convert the original locations to the edit schema. Null timestamps and ids sort first."""
    return locations.withColumns(
        {
            "edit_id": lit(None).cast("long"),
            "edited_at": lit(None).cast("timestamp"),
            "retired": lit(False),
        }
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each location's latest entry by ``edited_at``, then ``edit_id``, even if retired."""
    entry = struct("edited_at", "edit_id", "retired", "location_name", "lat", "lon")
    latest = entries.groupBy("location_id").agg(F.max(entry).alias("entry"))
    return latest.select("location_id", "entry.*")


def join_locations_as_of(
    history: DataFrame, locations: DataFrame, edits: DataFrame
) -> DataFrame:
    """Join each reading to its location's name and coordinates as of ``polled_at``."""
    retired = col("retired")
    state = (
        when(retired, "retired")
        .when(col("edit_id").isNull(), "original")
        .otherwise("edited")
    )
    entry = struct(state.alias("state"), *_details_unless_retired())
    entries = union_by_name(locations_as_edits(locations), edits).select(
        "location_id",
        col("edited_at").alias("at"),
        col("edit_id").alias("row_id"),
        entry.alias("entry"),
    )
    polls = history.select(
        "location_id", col("polled_at").alias("at"), col("response_id").alias("row_id")
    )
    # The struct sorts by timestamp, then id, so the running maximum is the entry in effect.
    entries = entries.withColumn("entry", struct("at", "row_id", "entry.*"))
    return aggregate_as_of(
        polls, entries, ["location_id"], earlier={"entry": F.max}
    ).select(
        col("row_id").alias("response_id"),
        "location_id",
        col("at").alias("polled_at"),
        coalesce("earlier_entry.state", lit("unlisted")).alias("entry_state"),
        *[f"earlier_entry.{name}" for name in POINT_DETAILS],
    )


def build_location_versions(
    location_ids: DataFrame, locations: DataFrame, edits: DataFrame
) -> DataFrame:
    """Build SCD Type 2 versions covering all time, merging consecutive identical entries.

    Includes the ids from all three inputs; one missing from ``locations`` starts with ``listed``
    false. ``valid_from`` is inclusive, ``valid_to`` exclusive, and null means unbounded.
    ``point_key`` is derived from a version's start, so a late edit does not change other keys.
    """
    unlisted = (
        union_by_name(location_ids.select("location_id"), edits.select("location_id"))
        .distinct()
        .join(locations, "location_id", "anti")
        .withColumn("retired", lit(True))
    )
    entry = struct((~col("retired")).alias("listed"), *_details_unless_retired())
    entries = checkpoint(
        union_by_name(locations_as_edits(locations), unlisted, edits)
        .groupBy("location_id", col("edited_at").alias("valid_from"))
        .agg(max_by(entry, zeroifnull("edit_id")).alias("entry"))
        .withColumn("is_edit", col("valid_from").isNotNull())
    )

    def build_timeline(df: DataFrame) -> Timeline:
        return Timeline(df, ["location_id"], ["is_edit", "valid_from"], aggregated=True)

    changes = checkpoint(
        build_timeline(entries)
        .with_previous("entry")
        .filter(~col("entry").eqNullSafe(col("prev_entry")))
        .select(
            *entries.columns, lit(1).alias("count"), col("valid_from").alias("start")
        )
    )
    key_suffix = coalesce(unix_micros("valid_from").cast("string"), lit("first"))
    return (
        build_timeline(changes)
        .with_running(earlier={"count": F.sum}, later={"start": F.min})
        .select(
            concat_ws("@", "location_id", key_suffix).alias("point_key"),
            "location_id",
            (zeroifnull("earlier_count") + 1).cast("int").alias("version_no"),
            "valid_from",
            col("later_start").alias("valid_to"),
            "entry.*",
        )
    )


def with_point_keys(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Deduplicate readings and add the ``point_key`` of the version valid at ``polled_at``."""
    version_starts = versions.select(
        "location_id",
        col("valid_from").alias("at"),
        col("version_no").alias("row_id"),
        struct("version_no", "point_key").alias("version"),
    )
    polls = history.withColumnsRenamed({"polled_at": "at", "response_id": "row_id"})
    return (
        aggregate_as_of(
            polls, version_starts, ["location_id"], earlier={"version": F.max}
        )
        .withColumnsRenamed({"at": "polled_at", "row_id": "response_id"})
        .select(*history.columns, "earlier_version.point_key")
    )


def match_message_locations(
    messages: DataFrame, locations: DataFrame, radius_m: float = 100
) -> DataFrame:
    """Match each distinct ``coordinates`` string to the nearest location within ``radius_m``."""
    coordinate_counts = checkpoint(
        json_values.extract_fields(
            messages, "payload", coordinates=json_values.string("coordinates")
        )
        .filter(col("coordinates").isNotNull())
        .groupBy("coordinates")
        .agg(count("*").alias("n_messages"))
        .withColumn("position", geo.parse_coordinates(col("coordinates")))
        .select("coordinates", "n_messages", "position.*")
    )
    nearest = find_nearest_points(
        coordinate_counts.filter(col("lat").isNotNull()), locations, radius_m
    )
    # Join back on the original string: unparseable coordinates all share a null position.
    matched = coordinate_counts.join(nearest, ["lat", "lon"]).drop(
        "lat", "lon", "n_messages"
    )
    return coordinate_counts.join(matched, "coordinates", "left").select(
        "coordinates", "n_messages", "location_id", "distance_m"
    )


def find_duplicate_locations(locations: DataFrame, radius_m: float = 50) -> DataFrame:
    """Group locations within ``radius_m`` transitively, using the smallest id as ``group_id``."""
    components = with_proximity_components(
        locations.select("location_id", "lat", "lon"), radius_m
    )
    aggregates = F.min("location_id").alias("group_id"), count("*").alias("group_size")
    groups = with_group_totals(components, "component", *aggregates)
    return groups.select("location_id", "group_id", "group_size")


def _details_unless_retired() -> list[Column]:
    return [when(~col("retired"), col(name)).alias(name) for name in POINT_DETAILS]
