"""Small helpers for combining and aggregating DataFrames."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    inline,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from kerbflow.session import checkpoint

BROADCAST_SETTING = "spark.kerbflow.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def with_group_totals(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join group aggregates onto each row, for groups that may be too large for a window.

    Spark splits a skewed join only if both sides are shuffled for the join itself. The checkpoint
    prevents it from reusing the aggregation's partitioning instead.
    """
    return rows.join(checkpoint(rows.groupBy(key).agg(*aggregates)), key)


def materialize_and_broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` (numeric, string and binary columns) and broadcast it if small enough.

    Adaptive query execution only knows one side's size after it starts shuffling the other side.
    Measuring first avoids that shuffle for a wide table. Larger inputs use a sort-merge join.
    """
    rows = checkpoint(rows)
    return broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def broadcast_lookup_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast ``rows`` if small enough, without checkpointing. Use when it is cheap to reread."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Estimate whether ``rows`` (numeric, string and binary columns) fits the broadcast limit."""
    max_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    byte_lengths = [
        octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(map(zeroifnull, byte_lengths), lit(8 + 8 * len(rows.columns)))
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= max_bytes


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing the optimizer from inlining them at each reference."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*aliased_columns))))
