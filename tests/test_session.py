"""Tests for Spark session configuration and the shared directory."""

from types import SimpleNamespace

import pytest

from kerbflow import session
from kerbflow.operators.responses import deduplicate_and_parse
from tests.rows import body, response, responses


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a stub of a SparkSession running on a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
        chosen=checkpoint_dirs,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_workspace_path_uses_configured_checkpoint_dir():
    spark = make_fake_cluster_session({session.CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert session.new_workspace_path(spark, "lake").startswith("hdfs:///shared/lake-")
    assert spark.sparkContext.chosen == ["hdfs:///shared/"]


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(make_fake_cluster_session({}))


def test_configure_preserves_existing_tuning_but_forces_utc(spark, settings):
    settings("spark.sql.files.openCostInBytes", "9m")
    settings("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.configure(spark)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "9m"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_concurrent_actions_use_the_cache(spark, capsys):
    def explain(df):
        with session.cached(df):
            df.limit(1).explain()

    with session.cached(
        deduplicate_and_parse(responses(spark, [response(1, body(40))]))
    ) as parsed_df:
        session.run_concurrently(spark, lambda: explain(parsed_df.select("reason")))
    assert capsys.readouterr().out.count("InMemoryRelation") == 2


def test_run_concurrently_raises_after_all_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
