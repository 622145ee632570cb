import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest

from kerbflow.session import configure, overridden, session_builder
from tests.awkward import TINY_SLICE_SETTINGS, write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("kerbflow-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=7)
    return str(data_dir)


@pytest.fixture
def database_url(spark) -> str:
    """Return the JDBC URL of a fresh in-memory Derby database (bundled with Spark) in the test JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(overridden(spark, {name: value}))


@pytest.fixture
def tiny_slices(settings):
    for name, value in TINY_SLICE_SETTINGS.items():
        settings(name, value)
