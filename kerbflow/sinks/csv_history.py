"""Read and write the CSV history: RFC 4180 files with a header and the five reading columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from kerbflow import schemas
from kerbflow.folder import Folder
from kerbflow.functions.clock import TIMESTAMP_FORMAT
from kerbflow.sinks.batch_log import skip_empty_writes

# Spark's defaults would trim names and escape quotes with a backslash.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def append_csv(readings: DataFrame, path: str) -> None:
    """Append readings to the CSV history, creating it if needed. Empty input is skipped."""
    skip_empty_writes(write_csv)(readings, path)


def write_csv(readings: DataFrame, path: str) -> None:
    """Append readings in a single pass, even if empty. Integer speeds omit the trailing ``.0``."""
    formatted_speed = regexp_replace(col("speed").cast("string"), r"\.0\z", "")
    output_df = readings.withColumn("speed", formatted_speed).select(
        *schemas.READING_COLUMNS
    )
    writer = output_df.write.options(**CSV_OPTIONS)
    writer.csv(path, mode="append", lineSep="\n", timestampFormat=TIMESTAMP_FORMAT)


def read_csv_history(spark: SparkSession, path: str) -> DataFrame:
    """Load all readings from the CSV files under ``path``."""
    if not Folder(spark, path).exists():
        return schemas.empty_dataframe(spark, schemas.READING)
    reader = spark.read.schema(schemas.READING).options(**CSV_OPTIONS)
    df = reader.csv(path, multiLine=True, recursiveFileLookup=True, mode="FAILFAST")
    # Location names are never null, but the CSV reader parses empty strings as null.
    return df.fillna("", ["location_name"])
