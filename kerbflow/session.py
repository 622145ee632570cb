"""Spark session configuration and the shared directory for checkpoints and intermediate tables."""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Required for correct results.
REQUIRED_SETTINGS = {
    # Timestamp strings have no time zone and are interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Duplicate keys are valid in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These affect performance only and never override values already set on the session.
TUNING_SETTINGS = {
    # Unlike the default INT96, this type has min/max statistics, so time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Minimum input and shuffle partition sizes. A reading compresses to a few bytes, so Spark's
    # defaults would leave cores idle on batches of a million rows.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Maximum input partition size. Spark's default would give one task over ten million readings.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution split and coalesce partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Pre-aggregate messages for high-volume roads into partial session windows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_FINE_PARTITIONS_PER_CORE = 32


def session_builder(app_name: str = "kerbflow") -> SparkSession.Builder:
    """Return a builder with the startup-only settings. The caller configures resources."""
    return (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
        # Recording the call site of every column expression makes building plans slow.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library relies on. Every reader in ``sources`` calls this."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in TUNING_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    # Pickle the few Python helpers by value so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory. Only local sessions may leave both
    unset; they get a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="kerbflow-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's files."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fine_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, start shuffles with many partitions for AQE to coalesce by size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    initial_partitions = max(
        shuffle_partitions,
        _FINE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": initial_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    missing_settings = {
        name: value
        for name, value in settings.items()
        if not spark.conf.get(name, None)
    }
    return overridden(spark, missing_settings)


def set_active_session(spark: SparkSession) -> SparkSession:
    """Set this thread's active session. Without its settings, a new thread misses cached plans."""
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, raising the first failure after all finish."""

    def run_action(action: Callable[[], object]) -> None:
        set_active_session(spark)
        action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
    for future in futures:
        future.result()
