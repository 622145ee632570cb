"""Skew-aware shuffles that keep task size constant as the input grows.

When nearly every key is unique, map-side aggregation saves nothing and holds a task's entire input
in memory. This module uses a small sample to estimate the number of tasks and detect *hot* keys,
and pre-aggregates only those keys. Sampling affects only the partitioning of the work, never the
results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, when, xxhash64

ROWS_PER_TASK_SETTING = "spark.kerbflow.spreading.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Holds the number of identical input rows that each output row represents.
DUPLICATE_COUNT_COLUMN = "_copies"

_SAMPLES_PER_TASK = 64


@dataclass(frozen=True)
class ShuffleEstimate:
    """The estimated size and skew of a shuffle by ``keys``.

    ``tasks`` is None if the input is small enough to let Spark choose the partition count.
    ``is_crowded`` matches hot keys, which would each fill at least half a task, and is None if
    there are none.
    """

    keys: Sequence[str]
    tasks: int | None
    is_crowded: Column | None

    def shuffle(self, df: DataFrame, in_ranges: bool = False) -> DataFrame:
        """Hash-partition ``df`` by key, or range-partition it if ``in_ranges`` is set."""
        repartition = df.repartitionByRange if in_ranges else df.repartition
        return (
            repartition(self.tasks, *self.keys)
            if self.tasks
            else repartition(*self.keys)
        )


def estimate_shuffle(
    df: DataFrame, keys: Sequence[str], fill: float = 1
) -> ShuffleEstimate:
    """Estimate the task count and hot keys from a sample; ``fill`` scales the rows per task."""
    spark = df.sparkSession
    rows_per_task = fill * int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    task_load = col("count") / (fraction * rows_per_task)
    total_load, hot_key_hashes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .count()
        .agg(F.sum(task_load), collect_list(when(task_load >= 0.5, col("key"))))
        .first()
    )
    n_tasks = math.ceil(total_load or 0)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ShuffleEstimate(
        keys,
        (
            n_tasks
            if n_tasks > min(n_partitions, spark.sparkContext.defaultParallelism)
            else None
        ),
        xxhash64(*keys).isin(hot_key_hashes) if hot_key_hashes else None,
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], fill: float = 1, in_ranges: bool = True
) -> DataFrame:
    """Repartition ``df`` so that aggregations and windows by ``keys`` need no further shuffle.

    Identical rows of a hot key are collapsed into one and counted in ``DUPLICATE_COUNT_COLUMN``.
    ``df`` is evaluated several times, so cache it if it is expensive to compute.
    """
    estimate = estimate_shuffle(df, keys, fill)
    counted = df.withColumn(DUPLICATE_COUNT_COLUMN, lit(1).cast("bigint"))
    if estimate.is_crowded is not None:
        aggregated = (
            df.filter(estimate.is_crowded)
            .groupBy(*df.columns)
            .agg(count("*").alias(DUPLICATE_COUNT_COLUMN))
        )
        counted = counted.filter(~estimate.is_crowded).unionByName(aggregated)
    return estimate.shuffle(counted, in_ranges)
