"""Combine CSV files, stored history, responses and messages into one time series per road."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, unhex, when, zeroifnull

from kerbflow.folder import Folder
from kerbflow.functions.clock import utc_date
from kerbflow.jobs.journal import damaged_line_log, screening
from kerbflow.operators import combining
from kerbflow.operators.csv_lines import deduplicate_valid_lines, parse_csv_lines
from kerbflow.operators.frames import (
    fits_broadcast,
    broadcast_lookup_if_small,
    union_by_name,
)
from kerbflow.operators.messages import decode_messages, first_sent, payload_digest
from kerbflow.operators.responses import with_speed_and_vehicle_count, split_rejects
from kerbflow.session import cached
from kerbflow.sinks.batch_log import BatchDirectories
from kerbflow.sinks.lake import write_partitioned

TABLE_SCHEMAS = {
    "series": f"{combining.SERIES_SCHEMA}, poll_date date",
    "quarantine": "source string, source_id bigint, reason string, text string",
    "account": "source string, n_survived bigint, n_dropped bigint",
}


class CombinedHistory:
    """Builds ``series`` (by poll date), ``quarantine`` and ``account`` (row counts per source).

    Each run atomically publishes all three tables to a numbered folder, and readers use the
    latest one. An interrupted run therefore has no effect, and reruns are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.runs = BatchDirectories(spark, folder)
        self.damaged_lines = damaged_line_log(spark, folder)

    def build(
        self,
        lines: DataFrame,
        history: DataFrame,
        responses: DataFrame,
        messages: DataFrame,
        locations: DataFrame,
    ) -> None:
        """Rebuild the tables from the four sources and publish them as a new run."""
        write_tables = partial(
            self._write, lines, history, responses, messages, locations
        )
        self.runs.publish(self.runs.next_number(), write_tables)

    def read(self, table: str = "series") -> DataFrame:
        """Read a table from the latest run."""
        return self._read(self.runs.newest(), table)

    def _read(self, run_dir: Folder, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            (run_dir / table).path
        )

    def _write(
        self,
        lines: DataFrame,
        history: DataFrame,
        responses: DataFrame,
        messages: DataFrame,
        locations: DataFrame,
        staging_dir: Folder,
    ) -> None:
        with screening(responses, self.damaged_lines) as validated_df:
            valid_df, rejects_df = split_rejects(validated_df)
            with cached(_decode_messages(messages)) as decoded_df, cached(
                _parse_lines(lines)
            ) as parsed_df:
                quarantine_df = _build_quarantine(
                    responses, rejects_df, decoded_df, parsed_df
                )
                quarantine_df.write.parquet((staging_dir / "quarantine").path)
                deduplicated_dfs = first_sent(decoded_df), deduplicate_valid_lines(
                    parsed_df
                )
                candidates = combining.build_candidates(
                    history,
                    with_speed_and_vehicle_count(valid_df),
                    *deduplicated_dfs,
                    locations,
                )
            series_df = combining.deduplicate_candidates(candidates).withColumn(
                "poll_date", utc_date("polled_at")
            )
            by_date = fits_broadcast(locations)
            write_partitioned(
                series_df,
                (staging_dir / "series").path,
                ["poll_date"],
                gathered=by_date,
            )
        retained_counts_df = self._read(staging_dir, "series").groupBy("source").count()
        retained_count = zeroifnull("count")
        summary_df = candidates.counts.join(
            retained_counts_df, "source", "left"
        ).select(
            "source",
            retained_count.alias("n_survived"),
            (col("n_offered") - retained_count).alias("n_dropped"),
        )
        summary_df.write.parquet((staging_dir / "account").path)


def _decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping only a digest of each valid payload to reduce cache size."""
    bad_text = when(~col("is_good"), col("payload"))
    compact_columns = {"bad_text": bad_text, "payload": payload_digest()}
    return decode_messages(messages).withColumns(compact_columns).drop("message_key")


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, keeping only a digest of each valid line's text to reduce cache size."""
    bad_text = when(col("kind") == "bad", col("line_text"))
    compact_columns = {"bad_text": bad_text, "text": unhex(sha2("text", 256))}
    return parse_csv_lines(lines).withColumns(compact_columns).drop("line_text")


def _build_quarantine(
    responses: DataFrame,
    rejects_df: DataFrame,
    decoded_df: DataFrame,
    parsed_df: DataFrame,
) -> DataFrame:
    rejected_responses_df = responses.join(
        broadcast_lookup_if_small(rejects_df.select("response_id")),
        "response_id",
        "semi",
    )
    rejected_bodies_df = rejects_df.join(
        rejected_responses_df.select("response_id", "body"), "response_id"
    ).distinct()
    invalid_messages_df = decoded_df.filter(~col("is_good")).withColumn(
        "reason", lit("bad")
    )
    return union_by_name(
        _to_quarantine_records(
            "response", rejected_bodies_df, "response_id", "reason", "body"
        ),
        _to_quarantine_records(
            "message", invalid_messages_df, "message_id", "reason", "bad_text"
        ),
        _to_quarantine_records(
            "csv", parsed_df.filter("kind = 'bad'"), "line_id", "kind", "bad_text"
        ),
    )


def _to_quarantine_records(source: str, df: DataFrame, *columns: str) -> DataFrame:
    records_df = df.select(*columns).toDF("source_id", "reason", "text")
    return records_df.withColumn("source", lit(source))
