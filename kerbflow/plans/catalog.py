"""Registry of this package's queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingest",
    "loads",
    "upkeep",
    "locations",
    "feed_health",
    "speeds",
    "congestion",
    "maps",
    "anomalies",
    "spatial",
    "live",
    "learning",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of each topic module by name, in definition order."""
    modules = [importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
