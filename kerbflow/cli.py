"""Road telemetry on Spark: run a ready-made query, a batch job or a streaming job.

Inputs are Parquet, except for responses, which are JSON lines. To read another format, put its
name before the path: --locations csv=points.csv. The folders of other jobs are read with
--history loaded=FOLDER, merged=FOLDER or compacted=FOLDER, and --locations edited=FOLDER.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow import schemas
from kerbflow.jobs import history as upkeep
from kerbflow.jobs.combined import CombinedHistory
from kerbflow.jobs.csv_import import CsvFolderImport, CsvImport
from kerbflow.jobs.daily import DailyStatistics
from kerbflow.jobs.dashboard import Dashboard, write_zoom_tiles
from kerbflow.jobs.loads import CsvLoad, load_lake, load_readings
from kerbflow.jobs.location_list import LocationList
from kerbflow.jobs.warehouse import Warehouse
from kerbflow.operators.frames import broadcast_lookup_if_small
from kerbflow.operators.readings import (
    ORDER_BY_LOCATION,
    deduplicate_readings,
    join_locations,
    deduplicate_history,
)
from kerbflow.plans.catalog import get_all_queries
from kerbflow.session import checkpoint, session_builder
from kerbflow.sinks.sql import SqlTable
from kerbflow.sources.landing import FORMATS, read_files, scan_history, scan_responses
from kerbflow.streaming import loads, point_alerts, response_alerts, windows
from kerbflow.streaming.arrivals import InPieces
from kerbflow.streaming.confirmation import IncidentConfirmationStream
from kerbflow.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob
from kerbflow.streaming.online_anomalies import OnlineAnomalyStream

# Options with these names are paths to tables with these schemas.
INPUT_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "edits": schemas.LOCATION_EDITS,
    "responses": schemas.RESPONSES,
    "history": schemas.FRACTIONAL_HISTORY,
    "messages": schemas.MESSAGES,
    "lines": schemas.CSV_LINES,
    "reports": schemas.INCIDENTS,
}
OPTION_HELP = {
    "folder": "where the job keeps its outputs; use the same folder to resume",
    "files": "the folder of CSV history files",
    "url": "JDBC address of the database",
    "table": "name of the table in the database",
}


def load_csv(responses: DataFrame, locations: DataFrame, folder: str) -> None:
    """Append the readings of new responses, with noise and vehicle counts, to a CSV history."""
    CsvLoad(locations, folder).run(responses)


def load_sql(
    spark: SparkSession,
    responses: DataFrame,
    locations: DataFrame,
    url: str,
    table: str,
) -> None:
    """Add the readings of new responses to a SQL table."""
    load_readings(responses, locations, SqlTable(spark, url, table))


def import_csv(spark: SparkSession, files: str, folder: str) -> None:
    """Move the new lines of a folder of CSV history files into a typed lake."""
    CsvFolderImport(spark, folder).run(files)


def import_lines(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Move a table of numbered CSV lines into a typed lake."""
    CsvImport(spark, folder).run(lines)


def combine(
    lines: DataFrame,
    history: DataFrame,
    responses: DataFrame,
    messages: DataFrame,
    locations: DataFrame,
    folder: str,
) -> None:
    """Join CSV lines, history, responses and messages into one series, each reading once."""
    job = CombinedHistory(locations.sparkSession, folder)
    job.build(lines, history, responses, messages, locations)


def load_warehouse(
    spark: SparkSession,
    history: DataFrame,
    locations: DataFrame,
    edits: DataFrame,
    folder: str,
) -> None:
    """Add readings and edits to a star schema with versions of the road points."""
    Warehouse(spark, folder).load(history, locations, edits)


def report_delays(history: DataFrame, folder: str) -> None:
    """Store the time lost to congestion per road point and day."""
    upkeep.report_delays(checkpoint(deduplicate_readings(history)), folder)


def merge_history(
    spark: SparkSession, history: DataFrame, responses: DataFrame, folder: str
) -> None:
    """Merge new and revised responses into a table that starts as a copy of the history."""
    merged = upkeep.MergedHistory(spark, folder)
    merged.initialise(history)
    merged.merge(responses)


def update_daily(spark: SparkSession, history: DataFrame, folder: str) -> None:
    """Add the readings that have landed since the last run to the daily statistics."""
    DailyStatistics(spark, folder).catch_up(history)


def compact(spark: SparkSession, history: DataFrame, folder: str) -> None:
    """Rewrite history with one reading per point and poll, and show what was removed."""
    account = upkeep.compact(history, upkeep.dated_history_table(spark, folder))
    account.orderBy("poll_date").show(account.count())


def thin_out(history: DataFrame, folder: str) -> None:
    """Store a summary of the history that gets coarser with age."""
    upkeep.downsample(history, folder)


def validate(history: DataFrame, locations: DataFrame, folder: str) -> None:
    """Sort stored readings into a clean table and a quarantine."""
    upkeep.validate(history, locations, folder)


def edit_locations(
    spark: SparkSession, locations: DataFrame, edits: DataFrame, folder: str
) -> None:
    """Apply edits to a stored list of road points that starts as a copy of the given one."""
    points = LocationList(spark, folder)
    points.initialise(locations)
    points.apply(edits)


def refresh_dashboard(
    spark: SparkSession, history: DataFrame, locations: DataFrame, folder: str
) -> None:
    """Rebuild the dashboard's tile, heatmap, alert and reliability tables."""
    Dashboard(spark, folder).refresh(history, locations)


def zoom_tiles(history: DataFrame, locations: DataFrame, folder: str) -> None:
    """Store heatmap tiles by hour of day at several zoom levels."""
    write_zoom_tiles(deduplicate_readings(history), locations, folder)


def learn_usual_speeds(spark: SparkSession, history: DataFrame, folder: str) -> None:
    """Store the usual speeds that stream-baseline-anomalies scores against."""
    response_alerts.BaselineAnomalyStream(spark, folder).learn(
        deduplicate_readings(history)
    )


def learn_road_norms(
    spark: SparkSession, history: DataFrame, locations: DataFrame, folder: str
) -> None:
    """Give stream-online-anomalies a model to start from."""
    located = join_locations(
        deduplicate_history(history, ORDER_BY_LOCATION),
        broadcast_lookup_if_small(locations),
    )
    OnlineAnomalyStream(spark, folder).initialise(located)


BATCH_JOBS = (
    load_csv,
    load_lake,
    load_sql,
    import_csv,
    import_lines,
    combine,
    load_warehouse,
    report_delays,
    merge_history,
    update_daily,
    compact,
    thin_out,
    validate,
    edit_locations,
    refresh_dashboard,
    zoom_tiles,
    learn_usual_speeds,
    learn_road_norms,
)
STREAM_JOBS = {
    "stream-csv": loads.CsvLoadStream,
    "stream-lake": loads.LakeLoadStream,
    "stream-sql": loads.SqlLoadStream,
    "stream-publish": loads.PublishMessages,
    "stream-consume": loads.ConsumeMessages,
    "stream-avg-speed": windows.AverageSpeedStream,
    "stream-heatmap": windows.HeatmapStream,
    "stream-jams": windows.JamSessionStream,
    "stream-live-layer": windows.LiveLayerStream,
    "stream-incident-alerts": point_alerts.IncidentAlertStream,
    "stream-congestion-alarms": point_alerts.CongestionAlarmStream,
    "stream-silent-feeds": point_alerts.SilentFeedStream,
    "stream-confirmations": IncidentConfirmationStream,
    "stream-baseline-anomalies": response_alerts.BaselineAnomalyStream,
    "stream-online-anomalies": OnlineAnomalyStream,
    "stream-all-phases": response_alerts.ResponsesToAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command on the command line."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(options)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job. A job's required parameters are its options."""
    parser = argparse.ArgumentParser(prog="kerbflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, summary: str, run: Callable, required: Sequence[str] = ()):
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=run)
        for option in required:
            if option != "spark":
                meaning = OPTION_HELP.get(option, "[FORMAT=]PATH")
                command.add_argument(f"--{option}", required=True, help=meaning)
        return command

    add("list", _get_doc_summary(_list_queries), _list_queries)
    query = add("query", _get_doc_summary(_run_query), _run_query)
    query.add_argument("name", choices=list(get_all_queries()), metavar="NAME")
    query.add_argument("tables", help="the folder that holds the tables")
    query.add_argument("--output", help="write the result to this new Parquet folder")

    for job in BATCH_JOBS:
        add(
            job.__name__.replace("_", "-"),
            _get_doc_summary(job),
            partial(_call, job),
            _get_required_parameters(job),
        )
    for name, job in STREAM_JOBS.items():
        required = _get_required_parameters(job.stages) + _get_required_parameters(job)
        stream = add(name, _get_doc_summary(job), partial(_run_stream, job), required)
        pace = stream.add_mutually_exclusive_group()
        pace.add_argument(
            "--every", default=DEFAULT_TRIGGER_INTERVAL, help="default: %(default)s"
        )
        pace.add_argument(
            "--drain", action="store_true", help="stop when the input is used up"
        )
        stream.add_argument(
            "--batch-bytes",
            type=int,
            help="cut input by arrival time into batches of this size; use always or never",
        )
    return parser


def _list_queries(_options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30}{_get_doc_summary(query)}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or store all of them."""
    result = get_all_queries()[options.name](
        session_builder().getOrCreate(), options.tables
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _run_stream(job: type[StreamJob], options: argparse.Namespace) -> None:
    arguments = {
        name: _argument(name, options) for name in _get_required_parameters(job)
    }
    if "locations" in arguments:
        # Read anew for each batch, so that edits reach a running job.
        arguments["locations"] = partial(_argument, "locations", options)
    running = job(**arguments)
    if options.batch_bytes:
        running = InPieces(running, options.batch_bytes)
    streams = [
        _argument(name, options, streaming=True)
        for name in _get_required_parameters(job.stages)
    ]
    if options.drain:
        running.drain(*streams)
    else:
        running.run(*streams, every=options.every)


def _call(job: Callable, options: argparse.Namespace) -> None:
    job(**{name: _argument(name, options) for name in _get_required_parameters(job)})


def _argument(name: str, options: argparse.Namespace, streaming: bool = False):
    spark = session_builder().getOrCreate()
    if name == "spark":
        return spark
    value = getattr(options, name)
    if name not in INPUT_SCHEMAS:
        return value
    format, _, path = value.partition("=")
    match name, format:
        case "history", "loaded":
            return read_files(
                spark, f"{path}/lake", INPUT_SCHEMAS[name], streaming=streaming
            )
        case "history", "merged":
            return upkeep.MergedHistory(spark, path).table.read()
        case "history", "compacted":
            return upkeep.dated_history_table(spark, path).read()
        case "locations", "edited":
            return LocationList(spark, path).read().drop("edit_id")
    if not (path and format in FORMATS):
        format = "json" if name == "responses" else "parquet"
        path = value
    if reader := {"responses": scan_responses, "history": scan_history}.get(name):
        return reader(spark, path, format, streaming)
    return read_files(spark, path, INPUT_SCHEMAS[name], format, streaming)


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty and p.name != "self"]


def _get_doc_summary(documented: Callable) -> str:
    return inspect.getdoc(documented).splitlines()[0].replace("``", "")
