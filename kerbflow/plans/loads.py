"""Load jobs run on the stored tables. Each writes to a new workspace and reads its output back."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.jobs.combined import CombinedHistory
from kerbflow.jobs.csv_import import CsvImport
from kerbflow.jobs.loads import CsvLoad, run_csv_load
from kerbflow.operators.combining import estimate_free_flow_speed
from kerbflow.operators.csv_lines import deduplicate_valid_lines, parse_csv_lines
from kerbflow.operators.frames import union_by_name
from kerbflow.operators.messages import decode_messages, first_sent
from kerbflow.plans import shared_sql as sql
from kerbflow.plans.ingest import PROJECT_READINGS_SQL, project_readings
from kerbflow.plans.shared_sql import WITH_MESSAGES, WITH_RESPONSES
from kerbflow.session import cached, new_workspace_path
from kerbflow.sinks import csv_history
from kerbflow.sources.tables import Tables
from kerbflow.streaming.loads import ConsumeMessages, CsvLoadStream, PublishMessages
from kerbflow.streaming.replay import Feed, split_into_batches, land, replay

APPEND_CSV_SQL = PROJECT_READINGS_SQL


def append_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings to a CSV history and read it back."""
    output_path = new_workspace_path(spark, "csv-export")
    with cached(project_readings(spark, data_dir)) as readings_df:
        csv_history.append_csv(readings_df, output_path)
    return csv_history.read_csv_history(spark, output_path)


ETL_BATCH_CSV_SQL = PROJECT_READINGS_SQL


def etl_batch_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch of JSON Lines responses and return the resulting CSV history."""
    tables = Tables(spark, data_dir)
    workspace_dir = new_workspace_path(spark, "csv-load")
    for batch_id, (responses_df,) in enumerate(
        split_into_batches([Feed(tables.responses, "landed_at")])
    ):
        landing_dir = f"{workspace_dir}/landing/{batch_id}"
        land(responses_df, landing_dir, "json")
        run_csv_load(spark, tables.path("locations"), landing_dir, workspace_dir)
    return CsvLoad(tables.locations, workspace_dir).readings()


ETL_STREAM_SQL = PROJECT_READINGS_SQL


def etl_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming load, restarting it between batches, and return the CSV history."""
    tables = Tables(spark, data_dir)
    job = CsvLoadStream(
        spark, new_workspace_path(spark, "csv-stream"), tables.locations
    )
    return replay(job, Feed(tables.responses, "landed_at"))


PUBLISH_MESSAGES_SQL = f"""{WITH_RESPONSES}
SELECT location_name AS message_key,
    json_object('timestamp', strftime(polled_at, '%Y-%m-%d %H:%M:%S.%f'),
        'location_name', location_name, 'coordinates', coordinates, 'speed', speed,
        'vehicle_count', vehicle_count)::VARCHAR AS payload,
    polled_at AS "timestamp", location_name, coordinates, speed, vehicle_count
FROM exact JOIN labelled USING (location_id)"""


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every reading as a JSON message and return the stream buffer contents."""
    tables = Tables(spark, data_dir)
    job = PublishMessages(spark, new_workspace_path(spark, "publish"), tables.locations)
    return replay(job, Feed(tables.responses, "landed_at"))


CONSUME_MESSAGES_SQL = f"""{WITH_MESSAGES}
SELECT message_id,
    CASE WHEN speed IS NOT NULL THEN 'stored'
        WHEN message_id IN (SELECT message_id FROM good) THEN 'repeat' ELSE 'bad' END AS outcome,
    "timestamp", location_name, coordinates, speed, vehicle_count
FROM messages LEFT JOIN firsts USING (message_id)"""


def consume_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume buffered messages into the data lake and return each message's outcome."""
    job = ConsumeMessages(spark, new_workspace_path(spark, "consume"))
    return replay(job, Feed(Tables(spark, data_dir).messages, "enqueued_at"))


_IMPORTED_LINES_CTES = f"lines AS (FROM csv_lines), {sql.CSV_IMPORT_CTES}"
CSV_HISTORY_IMPORT_SQL = (
    f"WITH {_IMPORTED_LINES_CTES} SELECT * EXCLUDE (file_name) FROM imports"
)


def csv_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy CSV files into the data lake and return each line's outcome."""
    lines_df = Tables(spark, data_dir).csv_lines
    job = CsvImport(spark, new_workspace_path(spark, "csv-import"))
    job.run(lines_df)
    return job.outcomes(lines_df)


COMBINED_HISTORY_SQL = f"""{sql.WITH_MERGED}, {sql.DECODED_MESSAGES_CTES}, {_IMPORTED_LINES_CTES},
placed AS (SELECT *, {sql.position("coordinates")} FROM firsts),
candidates AS (
    SELECT 0 AS rank, if(merge_action = 'kept', 'history', 'response') AS source,
        response_id AS source_id, location_name, polled_at, location_id, lat, lon, speed,
        free_flow_speed, vehicle_count
    FROM merged LEFT JOIN locations USING (location_id)
    UNION ALL SELECT 1, 'message', message_id, location_name, "timestamp", NULL,
        if({sql.HAS_VALID_COORDINATES}, lat, NULL), if({sql.HAS_VALID_COORDINATES}, lon, NULL), speed, NULL, vehicle_count
    FROM placed
    UNION ALL SELECT 2, 'csv', line_id, location_name, "timestamp", NULL, lat, lon, speed, NULL,
        vehicle_count
    FROM imports WHERE outcome = 'imported'),
standing AS (FROM candidates QUALIFY rank = min(rank) OVER (PARTITION BY location_name, polled_at))
SELECT * EXCLUDE (rank) FROM standing QUALIFY row_number() OVER (
    PARTITION BY location_id, location_name, lat, lon, polled_at ORDER BY source_id DESC) = 1"""


def combined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CSV lines, stored history, responses and messages into one deduplicated time series."""
    tables = Tables(spark, data_dir)
    job = CombinedHistory(spark, new_workspace_path(spark, "combined"))
    job.build(
        tables.csv_lines,
        tables.history,
        tables.responses,
        tables.messages,
        tables.locations,
    )
    return job.read().drop("travel_time", "confidence", "poll_date")


FREE_FLOW_RECOVERY_SQL = f"""{WITH_MESSAGES}, {_IMPORTED_LINES_CTES},
pooled AS (
    SELECT location_name, speed, vehicle_count FROM firsts
    UNION ALL SELECT location_name, speed, vehicle_count FROM imports WHERE outcome = 'imported'),
roads AS (
    SELECT location_name, count(*) AS n_readings, count(*) FILTER (speed > 0) AS n_moving,
        median(speed * (vehicle_count + 0.5::DOUBLE)) FILTER (speed > 0) / 20 AS free_flow_speed
    FROM pooled GROUP BY ALL)
SELECT roads.*,
    sum(if(free_flow_speed > 0, (speed < free_flow_speed / 2)::INT, NULL))::BIGINT AS n_congested
FROM roads JOIN pooled USING (location_name) GROUP BY ALL"""


def free_flow_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road's free-flow speed from vehicle counts; CSV lines and messages omit it."""
    tables = Tables(spark, data_dir)
    lines_df = deduplicate_valid_lines(parse_csv_lines(tables.csv_lines))
    return estimate_free_flow_speed(
        union_by_name(lines_df, first_sent(decode_messages(tables.messages)))
    )
