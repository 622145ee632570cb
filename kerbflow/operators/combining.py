"""Merge and deduplicate readings from four sources: history, responses, messages and CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from kerbflow import schemas
from kerbflow.functions import clock, geo, traffic
from kerbflow.operators import quantiles
from kerbflow.operators.frames import (
    materialize_and_broadcast_if_small,
    broadcast_lookup_if_small,
    union_by_name,
    sum_columns,
)
from kerbflow.operators.readings import join_locations, poll_hour
from kerbflow.operators.spreading import repartition_by_keys
from kerbflow.operators.timeline import Timeline
from kerbflow.session import checkpoint

SERIES_SCHEMA = """
    source string, source_id bigint, location_name string, polled_at timestamp, location_id bigint,
    lat double, lon double, speed double, free_flow_speed double, vehicle_count bigint,
    travel_time bigint, confidence double
"""


@dataclass(frozen=True)
class Candidates:
    """Candidate readings from all sources, with ``n_offered`` per source in ``counts``.

    ``identified`` rows have a location id and may contain duplicates. They are joined to
    ``locations`` for name and coordinates only after their last shuffle. ``named`` holds the
    messages and CSV lines.
    """

    identified: DataFrame
    named: DataFrame
    locations: DataFrame
    counts: DataFrame


def build_candidates(
    history: DataFrame,
    measured_responses: DataFrame,
    messages: DataFrame,
    csv_lines: DataFrame,
    locations: DataFrame,
) -> Candidates:
    """Build the candidate readings from all sources.

    The inputs are stored history, measured responses, first-sent messages and first occurrences
    of CSV lines. The first two are scanned several times; the others are materialised eagerly in
    one scan. A response replaces the stored reading with the same id only if it landed later.
    """
    records = union_by_name(
        _with_source(
            "history", schemas.conform_to_schema(history, schemas.FRACTIONAL_HISTORY)
        ),
        _with_source(
            "response",
            schemas.conform_to_schema(measured_responses, schemas.FRACTIONAL_HISTORY),
        ),
    ).withColumnRenamed("response_id", "source_id")
    id_summary = checkpoint(_summarise_id_conflicts(records))
    conflict_ids = broadcast_lookup_if_small(
        id_summary.filter(isnull("source")).select("source_id")
    )
    reading = struct(*records.drop("source_id").columns)
    resolved = checkpoint(
        union_by_name(
            records.join(conflict_ids, "source_id", "semi"),
            records.filter(isnull("source_id")),
        )
        .groupBy("source_id")
        .agg(
            max_by(reading, struct("landed_at", col("source") == "history")).alias(
                "last"
            )
        )
        .select("source_id", "last.*")
    )
    non_conflicting = records.filter(isnotnull("source_id")).join(
        conflict_ids, "source_id", "anti"
    )

    position = geo.parse_coordinates(col("coordinates"))
    parsed_messages = messages.withColumn("position", position).select(
        "*", "position.*"
    )
    named = checkpoint(
        union_by_name(
            _with_source(
                "message", parsed_messages.withColumnRenamed("message_id", "source_id")
            ),
            _with_source("csv", csv_lines.withColumnRenamed("line_id", "source_id")),
        ).select(
            *(
                "source",
                "source_id",
                "location_name",
                "lat",
                "lon",
                "speed",
                "vehicle_count",
            ),
            col("timestamp").alias("polled_at"),
        )
    )
    unit_counts = union_by_name(resolved, named).select(
        "source", lit(1).alias("n_offered")
    )
    return Candidates(
        union_by_name(non_conflicting, resolved).drop("landed_at"),
        named,
        materialize_and_broadcast_if_small(
            schemas.conform_to_schema(locations, schemas.LOCATIONS).distinct()
        ),
        union_by_name(id_summary.dropna(subset="source"), unit_counts)
        .groupBy("source")
        .agg(*sum_columns("n_offered")),
    )


def deduplicate_candidates(candidates: Candidates) -> DataFrame:
    """Deduplicate the output of :func:`build_candidates` and conform it to ``SERIES_SCHEMA``.

    Messages and CSV lines have no location id, so they are dropped when a higher-priority source
    has the same road and timestamp. The row with the highest ``source_id`` is then kept for each
    location and timestamp. If the locations table is small enough to broadcast, the output stays
    clustered by poll date.
    """
    poll_date = clock.utc_date("polled_at")
    rank = col("rank")
    location_keys = ["poll_date", "location_id", "polled_at"]
    polls = repartition_by_keys(
        candidates.identified.withColumn("poll_date", poll_date), location_keys
    )
    located = join_locations(
        _deduplicate_by_max_id(polls, location_keys), candidates.locations, "left"
    )

    named_hours = materialize_and_broadcast_if_small(
        candidates.named.select(poll_hour()).distinct()
    )
    poll_times = candidates.identified.select("location_id", "polled_at", poll_hour())
    overlapping = join_locations(
        poll_times.join(named_hours, "hour_start", "semi"), candidates.locations
    )
    ranked = union_by_name(
        candidates.named.withColumn(
            "rank", when(col("source") == "csv", 2).otherwise(1)
        ),
        overlapping.select("location_name", "polled_at", lit(0).alias("rank")),
    )
    road_keys = ["poll_date", "location_name", "polled_at"]
    top_ranked = (
        repartition_by_keys(ranked.withColumn("poll_date", poll_date), road_keys)
        .withColumn("best", F.min(rank).over(Window.partitionBy(*road_keys)))
        .filter((rank > 0) & (rank == col("best")))
    )
    deduplicated = union_by_name(
        located, _deduplicate_by_max_id(top_ranked, [*road_keys, "lat", "lon"])
    )
    return schemas.conform_to_schema(deduplicated, SERIES_SCHEMA)


def estimate_free_flow_speed(
    readings: DataFrame, scale: int = traffic.FREE_FLOW_VEHICLES
) -> DataFrame:
    """Estimate each road's free-flow speed from vehicle counts and count readings below half of it.

    A vehicle count is ``free-flow speed / speed * scale``, truncated, plus noise. Adding 0.5
    corrects the truncation bias, and the exact median over readings with a positive speed filters
    out the noise.
    """
    road_key = "location_name"
    speed = col("speed")
    frequency = col("frequency")
    counts = checkpoint(
        quantiles.histogram(readings, [road_key, "speed"], "vehicle_count")
    )
    products = (
        counts.filter(speed > 0)
        .groupBy(road_key, (speed * (col("vehicle_count") + 0.5)).alias("product"))
        .agg(*sum_columns("frequency"))
        .withColumn("others", frequency)
    )
    # Fractional speeds can make all products of a high-volume road distinct, too many for one task.
    cumulative_frequency = zeroifnull("earlier_frequency") + frequency
    medians = (
        Timeline(products, [road_key], ["product"], aggregated=True)
        .with_running(earlier={"frequency": F.sum}, later={"others": F.sum})
        .withColumn("at_or_below", cumulative_frequency)
        .withColumn("group_size", cumulative_frequency + zeroifnull("later_others"))
        .groupBy(road_key)
        .agg((quantiles.median("product") / scale).alias("free_flow_speed"))
    )
    congested_flag = when(traffic.has_free_flow(), traffic.is_congested().cast("int"))
    return (
        counts.join(checkpoint(medians), road_key, "left")
        .groupBy(road_key)
        .agg(
            F.sum(frequency).alias("n_readings"),
            F.sum(frequency * (speed > 0).cast("int")).alias("n_moving"),
            F.min("free_flow_speed").alias("free_flow_speed"),
            F.sum(frequency * congested_flag).alias("n_congested"),
        )
    )


def _with_source(source: str, df: DataFrame) -> DataFrame:
    return df.withColumn("source", lit(source))


def _summarise_id_conflicts(records: DataFrame) -> DataFrame:
    """Return one row per conflicting ``source_id``, plus per-source counts of the other ids.

    Only the id and a fingerprint are shuffled. The fingerprint's lowest bit encodes the source.
    """
    history_bit = (col("source") == "history").cast("int")
    fingerprint = (
        F.hash("location_id", "polled_at", "landed_at").cast("bigint") * 2 + history_bit
    )
    has_conflict = (col("least") != col("greatest")) | isnull("source_id")
    source = when(col("least") % 2 == 0, "response").otherwise("history")
    return (
        repartition_by_keys(
            records.select("source_id", fingerprint.alias("fingerprint")), ["source_id"]
        )
        .groupBy("source_id")
        .agg(
            F.min("fingerprint").alias("least"), F.max("fingerprint").alias("greatest")
        )
        .groupBy(
            when(has_conflict, col("source_id")).alias("source_id"),
            when(~has_conflict, source).alias("source"),
        )
        .agg(count("*").alias("n_offered"))
    )


def _deduplicate_by_max_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc("source_id"))
    )
    return df.withColumn("place", row_number).filter(col("place") == 1)
