"""Baseline profile of an hourly metric by location and time slot (day type and hour of day)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    rint,
    struct,
    try_element_at,
    zeroifnull,
)

from kerbflow.folder import Folder
from kerbflow.functions import clock
from kerbflow.models.fitting import ROUND_DIGITS
from kerbflow.session import checkpoint
from kerbflow.sinks.batch_log import BatchDirectories

NUM_SLOTS = 48

# Weight of the network-wide prior, in equivalent days of a location's observations.
PRIOR_DAYS = 2

_POINTS_SCHEMA = "location_id bigint, level double, slots map<int, struct<total double, days bigint>>"

# Multiples of this step sum exactly in floating point, regardless of order.
_QUANTISATION_STEP = 2.0**-16


@dataclass(frozen=True)
class Profile:
    """Mean per location and slot, shrunk toward the network profile scaled to the location's mean.

    ``shape`` holds, per slot, the network-wide ratio of the metric to its all-day mean.
    """

    points: DataFrame
    shape: list[float]
    network_level: float

    @classmethod
    def learn(cls, hourly: DataFrame, metric: Column) -> "Profile":
        """Fit a profile to a DataFrame with one row per ``location_id`` and ``hour_start``."""
        slot_totals = hourly.groupBy(
            "location_id", _slot_index("hour_start").alias("slot")
        ).agg(
            F.sum(rint(metric / _QUANTISATION_STEP) * _QUANTISATION_STEP).alias(
                "total"
            ),
            count("*").alias("days"),
        )
        entry = struct("slot", struct("total", "days"))
        points = checkpoint(
            slot_totals.groupBy("location_id").agg(
                (F.sum("total") / F.sum("days")).alias("level"),
                map_from_entries(collect_list(entry)).alias("slots"),
            )
        )
        network_totals = (
            points.select("level", explode("slots").alias("slot", "own"))
            .groupBy("slot")
            .agg(
                F.sum("own.total"),
                F.sum("own.days"),
                F.sum(col("own.days") * col("level")),
            )
            .collect()
        )
        shape = [1.0] * NUM_SLOTS
        for slot, total, _, expected_total in network_totals:
            if expected_total > 0:
                shape[slot] = round(total / expected_total, ROUND_DIGITS)
        level = sum(row[1] for row in network_totals) / max(
            1, sum(row[2] for row in network_totals)
        )
        return cls(points, shape, level)

    def with_usual(
        self, df: DataFrame, time_column: str, own: Column | None = None
    ) -> DataFrame:
        """Add the baseline column ``usual``, which is null for locations not seen in training.

        For training rows, pass the observed metric as ``own`` (null for other rows). This gives a
        leave-one-out estimate, so training rows look no more predictable than unseen ones.
        """
        own = lit(None).cast("double") if own is None else own
        slot_stats = try_element_at("slots", _slot_index(time_column))
        prior = col("level") * lit(self.shape)[_slot_index(time_column)]
        total = zeroifnull(slot_stats["total"]) - zeroifnull(own) + PRIOR_DAYS * prior
        n_days = (
            zeroifnull(slot_stats["days"]) - own.isNotNull().cast("int") + PRIOR_DAYS
        )
        joined = df.join(self.points, "location_id", "left")
        return joined.select(*df.columns, (total / n_days).alias("usual"))

    def network_usual(self, time_column: str) -> Column:
        """Return the network-wide baseline, the fallback for unseen locations."""
        return self.network_level * lit(self.shape)[_slot_index(time_column)]


def save_model(spark: SparkSession, path: str, profile: Profile, weights: dict) -> None:
    """Save a profile and the weights fitted on it as the latest model version at ``path``."""

    def write_artifacts(staging_dir: Folder) -> None:
        profile.points.write.parquet((staging_dir / "profile").path)
        parameters = {
            "shape": profile.shape,
            "level": profile.network_level,
            "weights": weights,
        }
        staging_dir.write_json("parameters.json", parameters)

    versions = BatchDirectories(spark, path)
    versions.publish(versions.next_number(), write_artifacts)


def load_model(spark: SparkSession, path: str) -> tuple[Profile, dict]:
    """Load the profile and weights of the latest model version at ``path``."""
    model_dir = BatchDirectories(spark, path).newest()
    parameters = model_dir.read_json("parameters.json")
    points = spark.read.schema(_POINTS_SCHEMA).parquet((model_dir / "profile").path)
    return (
        Profile(points, parameters["shape"], parameters["level"]),
        parameters["weights"],
    )


def _slot_index(time_column: str) -> Column:
    return clock.hour_of_day(time_column) + 24 * clock.is_working_day(time_column).cast(
        "int"
    )
