"""Scalability tests that simulate large tables using small inputs and a low rows-per-task limit."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from kerbflow.operators.spreading import (
    DUPLICATE_COUNT_COLUMN,
    ROWS_PER_TASK_SETTING,
    repartition_by_keys,
)
from kerbflow.operators.travel_times import delay_report
from kerbflow.plans.catalog import get_all_queries, get_query_sql
from kerbflow.schemas import conform_to_schema, empty_dataframe
from kerbflow.sources.landing import scan_responses
from kerbflow.sources.tables import Tables
from kerbflow.streaming import replay
from kerbflow.streaming.response_alerts import ResponsesToAlerts
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, history, reading, collect_sorted_tuples, values

# The edge-case history contains heavily duplicated rows; only those go through this shuffle.
RESPONSE_ID_SHUFFLE = "hash response_id"


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def extract_shuffles(plan: str) -> list[str]:
    """Return the partitioning type and first key of each shuffle, in reverse execution order."""
    return [
        " ".join(groups)
        for groups in re.findall(r"Exchange (\w+)partitioning\((\w+)", plan)
    ]


def task_sizes(rows) -> list[int]:
    return values(rows.groupBy(spark_partition_id()).count(), "count")


@pytest.fixture
def checked(spark, awkward_dir, settings):
    """Return a runner that checks a query against its SQL, with small tasks and no auto-broadcast."""
    settings(ROWS_PER_TASK_SETTING, 300)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)

    def run_and_compare(name: str):
        query = get_all_queries()[name]
        result_df = query(spark, awkward_dir)
        assert_same_rows(
            result_df.select("*"), run_sql(get_query_sql(query), awkward_dir)
        )
        return result_df

    return run_and_compare


@pytest.fixture
def written(monkeypatch):
    """Capture Parquet write plans and return a function that filters them by path substring."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path, *args, **options):
        plans.append((str(path), get_executed_plan(writer._df)))
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return lambda substring: [plan for path, plan in plans if substring in path]


def test_heavily_duplicated_key_does_not_skew_partitions(spark, settings):
    settings(ROWS_PER_TASK_SETTING, 1000)
    repartitioned_df = repartition_by_keys(
        spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key"), ["key"]
    )
    assert max(task_sizes(repartitioned_df)) < 2000
    assert repartitioned_df.agg(F.sum(DUPLICATE_COUNT_COLUMN), count("*")).first() == (
        30_000,
        20_001,
    )


def test_delay_report_counts_all_equal_delays_in_skewed_hour(spark, settings):
    settings(ROWS_PER_TASK_SETTING, 4)
    rows = [reading(minute, at(8, minute), 30 if minute else 60) for minute in range(5)]
    report_df = delay_report(history(spark, rows))
    assert collect_sorted_tuples(report_df.drop("location_id", "poll_date")) == [
        (5, 5, 1, 36, 1440)
    ]


def test_json_lines_round_trip_with_gzip_compression(spark, awkward_dir, tmp_path):
    responses_df = Tables(spark, awkward_dir).responses
    replay.land(responses_df, str(tmp_path), "json")
    assert {path.suffix for path in tmp_path.glob("part-*")} == {".gz"}
    assert_same_rows(
        scan_responses(spark, tmp_path).select(*responses_df.columns), responses_df
    )


def test_only_one_stage_decodes_the_buffered_messages(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    stages = ResponsesToAlerts(spark, tmp_path, tables.locations).stages(
        tables.responses
    )
    plans = {
        stage.name: stage.rows._jdf.queryExecution().analyzed().toString()
        for stage in stages
    }
    assert [name for name, plan in plans.items() if "payload" in plan] == ["lake"]


def test_deduplication_partition_sizes_stay_bounded(spark, tmp_path, settings):
    settings(ROWS_PER_TASK_SETTING, 500)
    settings("spark.sql.shuffle.partitions", 2)
    rows = [reading(i, at(second=i), 50, point=i % 3) for i in range(8000)]
    history(spark, rows + rows[:1] * 4000).write.parquet(
        f"{tmp_path}/reading_history.parquet"
    )
    tables = Tables(spark, tmp_path)
    for partition_sizes in map(task_sizes, [tables.readings, tables.readings_by_point]):
        assert sum(partition_sizes) == 8000
        assert max(partition_sizes) < 1000
