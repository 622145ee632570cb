"""Shared helpers for corpus operators: reading tables and passing through input columns.

A document table has ``doc_id`` and ``text``, plus any other columns. Null text is always treated
as an empty string. Operators that pass input columns through pack them into a struct to avoid name
collisions with intermediate columns. A result column replaces an input column of the same name.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kerbflow.session import configure

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session and cap the Arrow batch size to limit Python worker memory."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "2m")
    return configure(spark)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return configure_session(spark).read.parquet(
        f"{str(folder).rstrip('/')}/{name}.parquet"
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return wrap_rows(documents).drop("row")


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, a non-null ``text``, and all input columns in a ``row`` struct."""
    return documents.select(
        col("doc_id").cast("bigint"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        struct("*").alias("row"),
    )


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns of the same name."""
    row_columns = [
        (
            results.pop(name.lower()).alias(name.lower())
            if name.lower() in results
            else col("row")[name].alias(name)
        )
        for name in wrapped.schema["row"].dataType.names
    ]
    return wrapped.select(
        *row_columns, *[column.alias(name) for name, column in results.items()]
    )


def digest(text: Column | str = "text") -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def origin() -> Column:
    """Return the source partition id, used as a salt to spread duplicate rows across tasks."""
    return spark_partition_id().alias("origin")


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Wrap an Arrow array function as a UDF, marked nondeterministic to avoid re-evaluation."""

    def on_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(on_batch, return_type).asNondeterministic()


def elementwise_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a scalar Python function as a UDF applied element-wise to Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batch(*arrays):
        return pa.array(map(func, *[array.to_pylist() for array in arrays]), arrow_type)

    return batch_udf(map_batch, return_type)
