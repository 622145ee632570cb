"""Import legacy CSV history files into a typed lake table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    zeroifnull,
)

from kerbflow import schemas
from kerbflow.operators.csv_lines import (
    deduplicate_valid_lines,
    is_blank_or_header,
    parse_csv_lines,
)
from kerbflow.operators.frames import union_by_name
from kerbflow.session import cached, run_concurrently
from kerbflow.sinks.batch_log import BatchLog
from kerbflow.sinks.lake import Lake
from kerbflow.sinks.versioned import VersionedTable
from kerbflow.sources.text_files import TextFolder

READING_FIELDS = """
    poll_date date, timestamp timestamp, location_name string, lat double, lon double,
    speed double, vehicle_count bigint
"""
IMPORTED_SCHEMA = f"line_id bigint, file_name string, {READING_FIELDS}"
LINE_POSITION_FIELDS = "file_name string, line_number bigint"
FILE_LEDGER_SCHEMA = """
    file_name string, file_size bigint, n_lines bigint, n_skipped bigint, n_bad bigint,
    first_bad_line bigint
"""


class CsvFolderImport:
    """Incrementally imports a folder of CSV history files that may still be appended to.

    ``folder`` holds the ``lake``, a ``quarantine`` of invalid lines and a ``ledger`` of processed
    files. Files whose size matches the ledger are skipped. The ledger is committed last, so an
    interrupted run is reprocessed; writes to the lake and quarantine are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        key_columns = ["file_name", "line_number"]
        self.lake = Lake(
            spark,
            f"{folder}/lake",
            f"{LINE_POSITION_FIELDS}, {READING_FIELDS}",
            key_columns,
            "timestamp",
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", f"{LINE_POSITION_FIELDS}, line_text string"
        )
        self.ledger = VersionedTable(spark, f"{folder}/ledger", FILE_LEDGER_SCHEMA)

    def run(self, csv_folder: str) -> None:
        """Import lines added since the last run, searching ``csv_folder`` recursively."""
        source = TextFolder(self.spark, csv_folder)
        ledger_df = self.ledger.read()
        changed_files_df = source.files().join(
            ledger_df, ["file_name", "file_size"], "anti"
        )
        # Safe to collect: one ID per file is smaller than Spark's own file listing.
        if not (
            file_ids := changed_files_df.select("file_id").toArrow()[0].to_pylist()
        ):
            return
        offsets_df = ledger_df.select("file_name", col("n_lines").alias("done"))

        def filter_new_lines(df: DataFrame) -> DataFrame:
            is_new = col("line_number") > zeroifnull("done")
            return df.join(offsets_df, "file_name", "left").filter(is_new)

        # Reread changed files in full, because an appended line may duplicate an earlier one.
        is_invalid = col("kind") == "bad"
        with (
            cached(parse_csv_lines(source.lines(file_ids))) as parsed_df,
            cached(
                filter_new_lines(deduplicate_valid_lines(parsed_df, "line_number"))
            ) as new_valid_df,
        ):
            run_concurrently(
                self.spark,
                lambda: self.lake.append(new_valid_df),
                lambda: self.quarantine.append_unseen(
                    filter_new_lines(parsed_df.filter(is_invalid))
                ),
            )
            file_stats_df = parsed_df.groupBy("file_name", "file_size").agg(
                count("*").alias("n_lines"),
                count_if(col("kind") == "skipped").alias("n_skipped"),
                count_if(is_invalid).alias("n_bad"),
                F.min(when(is_invalid, col("line_number"))).alias("first_bad_line"),
            )
            self.ledger.upsert(file_stats_df, ["file_name"])

    def account(self) -> DataFrame:
        """Return per-file line counts by outcome, with the imported time range and mean speed."""
        import_stats_df = (
            self.lake.read()
            .groupBy("file_name")
            .agg(
                count("*").alias("n_imported"),
                F.min("timestamp").alias("first_timestamp"),
                F.max("timestamp").alias("last_timestamp"),
                avg("speed").alias("avg_speed"),
            )
        )
        file_stats_df = (
            self.ledger.read()
            .join(import_stats_df, "file_name", "left")
            .fillna(0, ["n_imported"])
        )
        return file_stats_df.select(
            *("file_name", "n_lines", "n_skipped", "n_bad"),
            expr("n_lines - n_skipped - n_bad - n_imported").alias("n_repeat"),
            *(
                "n_imported",
                "first_bad_line",
                "first_timestamp",
                "last_timestamp",
                "avg_speed",
            ),
        )


class CsvImport:
    """Imports numbered lines into ``folder/lake``, sending invalid ones to ``folder/quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.lake = Lake(
            spark, f"{folder}/lake", IMPORTED_SCHEMA, "line_id", "timestamp"
        )
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", schemas.CSV_LINES)

    def run(self, lines: DataFrame) -> None:
        """Import complete files, skipping lines already processed by an earlier run."""
        with (
            cached(parse_csv_lines(lines)) as parsed_df,
            cached(deduplicate_valid_lines(parsed_df)) as valid_df,
        ):
            run_concurrently(
                self.spark,
                lambda: self.lake.append(valid_df),
                lambda: self.quarantine.append_unseen(
                    parsed_df.filter(col("kind") == "bad")
                ),
            )

    def outcomes(self, lines: DataFrame) -> DataFrame:
        """Return each line's outcome: skipped, bad, repeat, or imported with its typed fields."""
        stored_df = union_by_name(
            self.lake.read().withColumn("outcome", lit("imported")),
            self.quarantine.read().select("line_id", lit("bad").alias("outcome")),
        )
        fallback_outcome = when(col("filler"), "skipped").otherwise("repeat")
        return (
            lines.select("line_id", is_blank_or_header().alias("filler"))
            .join(stored_df, "line_id", "left")
            .select(
                "line_id",
                coalesce("outcome", fallback_outcome).alias("outcome"),
                *("timestamp", "location_name", "lat", "lon", "speed", "vehicle_count"),
            )
        )
