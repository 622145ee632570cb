"""K-means clustering of daily speed curves, to segment locations and detect anomalous days.

A *curve* is an array of 24 values, one for each hour of the day.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from kerbflow.functions import clock
from kerbflow.operators import quantiles
from kerbflow.operators.readings import (
    flow_totals,
    hourly_speeds,
    poll_hour,
    speed_ratio,
)
from kerbflow.operators.timeline import with_global_row_number
from kerbflow.session import cached, checkpoint

HOURS = range(24)

_CURVES_PER_TASK = 2_000
_MAX_TASKS = 4_000
_ROUND_DIGITS = 10


@dataclass(frozen=True)
class CurveCluster:
    """A cluster's centroid (``centre``) and the ``mean`` and count (``size``) of its curves."""

    centre: list[float]
    mean: list[float]
    size: int


def cluster_curves(
    curves: DataFrame, keys: Sequence[str], k: int, seed: int, tolerance: float = 1e-3
) -> list[CurveCluster]:
    """Cluster complete curves into at most ``k`` non-empty clusters, ordered slowest first.

    K-means converges when no centroid moves by more than ``tolerance``.
    """
    n_curves, min_curve, max_curve = curves.agg(
        count("*"), F.min("curve"), F.max("curve")
    ).first()
    # K-means needs at least two distinct curves.
    if min_curve == max_curve:
        return [CurveCluster(min_curve, min_curve, n_curves)] if n_curves else []
    # Seeded initialisation depends on partitioning and row order, so make both deterministic.
    n_partitions = min(math.ceil(n_curves / _CURVES_PER_TASK), _MAX_TASKS)
    partitioned = curves.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    with cached(
        partitioned.select(array_to_vector(col("curve")).alias("features"))
    ) as features:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=tolerance).fit(features)
    centroids = [
        centroid.round(_ROUND_DIGITS).tolist() for centroid in model.clusterCenters()
    ]

    # K-means can return fewer than k clusters; if so, add the farthest curve as a new centroid.
    for _ in range(k):
        centroids.sort(key=lambda centroid: (sum(centroid), centroid))
        cluster_stats = (
            _with_nearest_centroid(curves, centroids)
            .groupBy("pattern")
            .agg(
                array(
                    *[F.round(avg(col("curve")[h]), _ROUND_DIGITS) for h in HOURS]
                ).alias("mean"),
                count("*").alias("size"),
                F.max(struct("distance", "curve")).alias("misfit"),
            )
            .collect()
        )
        clusters = [
            CurveCluster(centroids[c.pattern], c.mean, c.size)
            for c in sorted(cluster_stats)
        ]
        if len(clusters) == k:
            break
        centroids = [cluster.centre for cluster in clusters] + [
            max(c.misfit for c in cluster_stats).curve
        ]
    return clusters


def cluster_speed_profiles(
    readings: DataFrame, n_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster locations by their median working-day speed ratio for each hour of the day.

    Cluster 0 is the most congested. Locations missing any hour of the day are excluded.
    """
    working_days = readings.filter(clock.is_working_day("polled_at"))
    ratios = flow_totals(working_days, "location_id", poll_hour()).select(
        "location_id",
        clock.hour_of_day("hour_start").alias("hour_of_day"),
        speed_ratio(),
    )
    profiles = checkpoint(
        quantiles.ranked_groups(ratios, ["location_id", "hour_of_day"], "speed_ratio")
        .agg(quantiles.median("speed_ratio").alias("value"))
        .groupBy("location_id")
        .agg(_collect_curve().alias("curve"), count("*").alias("n_hours"))
        .filter(col("n_hours") == len(HOURS))
    )
    clusters = cluster_curves(profiles, ["location_id"], n_clusters, seed)
    cluster_mean = _curves_literal([cluster.mean for cluster in clusters])[
        col("pattern")
    ]
    return _with_nearest_centroid(
        profiles, [cluster.centre for cluster in clusters]
    ).select(
        "location_id",
        _curve_mean().alias("profile_mean"),
        col("pattern").alias("cluster_id"),
        _euclidean_distance(cluster_mean).alias("distance"),
    )


def rank_anomalous_days(
    located_readings: DataFrame,
    n_clusters: int = 8,
    min_cluster_fraction: float = 0.03,
    seed: int = 42,
) -> DataFrame:
    """Rank road-days by distance from the nearest normal cluster over their observed ``n_hours``.

    A cluster is normal if it holds at least ``min_cluster_fraction`` of the days, so a small
    group of similar closures is still anomalous.

    ``untrimmed_score`` is the RMSE against the nearest normal cluster's mean and is sensitive to
    single-hour events. ``score`` excludes ``oddest_hour``, the hour with the largest error, so
    that one glitch does not flag a day; days with only one hour are not trimmed. ``place`` is the
    1-based rank by descending score, and ``is_unusual`` flags scores more than three standard
    deviations above the mean. ``relative_speed`` is the day's mean speed as a fraction of the
    road's estimated free-flow speed.
    """
    keys = ["location_name", "poll_date"]
    daily_curves = checkpoint(_build_daily_curves(located_readings))
    imputed_curve = transform("curve", lambda value: coalesce(value, "relative_speed"))
    complete_curves = daily_curves.withColumn("curve", imputed_curve)
    clusters = cluster_curves(complete_curves, keys, n_clusters, seed, tolerance=0.02)
    min_cluster_size = min_cluster_fraction * sum(cluster.size for cluster in clusters)
    normal_means = [
        cluster.mean for cluster in clusters if cluster.size >= min_cluster_size
    ]

    sse = _array_sum(col("misfits"))
    max_sq_error = array_max("misfits")
    n_hours = col("n_hours")
    scored = checkpoint(
        _with_nearest_centroid(daily_curves, normal_means)
        .withColumn(
            "misfits",
            _squared_differences(_curves_literal(normal_means)[col("pattern")]),
        )
        .select(
            *keys,
            sqrt(coalesce(try_divide(sse - max_sq_error, n_hours - 1), sse)).alias(
                "score"
            ),
            sqrt(sse / n_hours).alias("untrimmed_score"),
            col("pattern").alias("pattern_id"),
            "n_hours",
            "relative_speed",
            _index_of(max_sq_error, "misfits").alias("oddest_hour"),
        )
    )
    threshold = scored.agg(avg("score") + 3 * stddev_pop("score")).scalar()
    ranked = with_global_row_number(
        scored.withColumn("fit", -col("score")), "fit", *keys
    )
    return ranked.select(
        "place", *scored.columns, (col("score") > threshold).alias("is_unusual")
    )


def _build_daily_curves(located_readings: DataFrame) -> DataFrame:
    """Build daily curves of hourly speed divided by the road's 85th percentile, capped at 1.

    Normalising lets slow and fast roads fall into the same clusters.
    """
    free_flow_speed = percentile("speed", 0.85).over(
        Window.partitionBy("location_name")
    )
    normalised_speed = col("speed") / greatest(free_flow_speed, lit(1.0))
    return (
        hourly_speeds(located_readings, "location_name")
        .withColumn("value", least(normalised_speed, lit(1.0)))
        .withColumn("hour_of_day", clock.hour_of_day("hour_start"))
        .groupBy("location_name", clock.utc_date("hour_start").alias("poll_date"))
        .agg(_collect_curve().alias("curve"), count("*").alias("n_hours"))
        .withColumn("relative_speed", _curve_mean())
    )


def _collect_curve() -> Column:
    """Aggregate rows of ``hour_of_day`` and ``value`` into a curve, with null for missing hours."""
    return array(*[F.max(when(col("hour_of_day") == h, col("value"))) for h in HOURS])


def _curves_literal(values: Sequence[Sequence[float]]) -> Column:
    return lit(list(values)).cast("array<array<double>>")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + zeroifnull(x))


def _curve_mean() -> Column:
    return _array_sum(col("curve")) / col("n_hours")


def _squared_differences(other: Column) -> Column:
    return zip_with("curve", other, lambda a, b: (a - b) * (a - b))


def _euclidean_distance(other: Column) -> Column:
    """Return the Euclidean distance between ``curve`` and ``other``, ignoring missing hours."""
    return sqrt(_array_sum(_squared_differences(other)))


def _index_of(value: Column, array_column: str) -> Column:
    return (array_position(array_column, value) - 1).cast("int")


def _with_nearest_centroid(
    curves: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add ``pattern``, the index of the nearest centroid, and the ``distance`` to it."""
    return (
        curves.withColumn(
            "distances", transform(_curves_literal(centroids), _euclidean_distance)
        )
        .withColumn("distance", array_min("distances"))
        .withColumn("pattern", _index_of(col("distance"), "distances"))
        .drop("distances")
    )
