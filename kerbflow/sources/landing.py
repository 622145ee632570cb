"""Readers for landing zone files from collectors and operators: responses, messages, locations."""

from collections.abc import Iterable
from os import PathLike, fspath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, trim, when
from pyspark.sql.types import StructType

from kerbflow import schemas
from kerbflow.operators.frames import with_columns_evaluated_once
from kerbflow.operators.responses import DAMAGED_LINE
from kerbflow.session import configure

# Fail fast on corrupt records in curated tables. Spark's default mode would turn them into all-null
# rows that get silently dropped. Corrupt raw responses are quarantined instead.
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": True, "escape": '"', "multiLine": True},
}
FORMATS = tuple(_READ_OPTIONS)


def read_files(
    spark: SparkSession,
    path: str | PathLike,
    schema: str | StructType,
    format: str = "parquet",
    streaming: bool = False,
    **options: str | int | bool,
) -> DataFrame:
    """Read the files at or under ``path`` as a batch or streaming DataFrame.

    ``options`` are passed to the Spark reader, for example ``maxBytesPerTrigger``.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
    return _load(
        spark, path, schema, format, streaming, _READ_OPTIONS[format] | options
    )


def scan_responses(
    spark: SparkSession,
    path: str | PathLike,
    format: str = "json",
    streaming: bool = False,
) -> DataFrame:
    """Read raw responses from the landing zone, one per location and poll.

    A JSON line that is malformed, or lacks an ID or ``landed_at``, yields a row with only
    ``damaged_line`` set (file name and line text). Load jobs quarantine these rows and continue.
    """
    if format != "json":
        return read_files(spark, path, schemas.RESPONSES, format, streaming)
    lines = _load(spark, path, "value string", "text", streaming, {}).select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )
    record = from_json(
        "line_text",
        f"{schemas.RESPONSES}, damage string",
        {"columnNameOfCorruptRecord": "damage"},
    )
    parsed = with_columns_evaluated_once(
        lines.filter(trim("line_text") != ""), record=record
    )
    is_valid = col("record.damage").isNull()
    for required_field in ("response_id", "location_id", "landed_at"):
        is_valid &= col("record")[required_field].isNotNull()
    return parsed.select(
        when(is_valid, col("record").dropFields("damage")).alias("response"),
        when(~is_valid, struct(*lines.columns)).alias(DAMAGED_LINE),
    ).select("response.*", DAMAGED_LINE)


def scan_history(
    spark: SparkSession,
    path: str | PathLike,
    format: str = "parquet",
    streaming: bool = False,
) -> DataFrame:
    """Read the reading history, preserving stored speeds: integers, or doubles as in a lake."""
    has_int_speeds = format == "parquet" and (
        "speed",
        "double",
    ) not in _read_parquet_dtypes(spark, path)
    schema = schemas.READING_HISTORY if has_int_speeds else schemas.FRACTIONAL_HISTORY
    return read_files(spark, path, schema, format, streaming)


def load_locations(
    spark: SparkSession,
    rows_or_path: Iterable[tuple] | str | PathLike,
    format: str = "parquet",
) -> DataFrame:
    """Load the monitored locations from files or from ``(id, name, lat, lon)`` tuples."""
    if isinstance(rows_or_path, str | PathLike):
        return read_files(spark, rows_or_path, schemas.LOCATIONS, format)
    return configure(spark).createDataFrame(rows_or_path, schemas.LOCATIONS)


def _load(
    spark: SparkSession,
    path: str | PathLike,
    schema: str | StructType,
    format: str,
    streaming: bool,
    options: dict,
) -> DataFrame:
    configure(spark)
    reader = spark.readStream if streaming else spark.read
    return reader.load(
        fspath(path), format, schema, **{"recursiveFileLookup": True, **options}
    )


def _read_parquet_dtypes(
    spark: SparkSession, path: str | PathLike
) -> list[tuple[str, str]]:
    """Return the dtypes of the Parquet files under ``path``, or an empty list if there are none."""
    try:
        return spark.read.parquet(fspath(path), recursiveFileLookup=True).dtypes
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
