"""Exact quantiles for groups of any size.

Speeds and travel times are low-cardinality integers. Each group is therefore reduced to a
histogram before the shuffle, so window functions sort distinct values rather than readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each distinct value in each group."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def with_cumulative_frequency(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``at_or_below``, the cumulative frequency, and ``group_size`` to a histogram."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("frequency")
    return counts.withColumns(
        {
            "at_or_below": total.over(running_window),
            "group_size": total.over(full_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the nearest-rank percentile given by ``percent``."""
    meets_threshold = col("at_or_below") * 100 >= col("group_size") * percent
    return F.min(when(meets_threshold, col(value_col)))


def median(value_col: str, window: WindowSpec | None = None) -> Column:
    """Aggregate a cumulative histogram to its median, averaging the middle two for even counts."""
    above_midpoint = col("at_or_below") * 2 > col("group_size")
    bounds = [percentile(value_col, 50), F.min(when(above_midpoint, col(value_col)))]
    lower, upper = (
        bounds if window is None else [bound.over(window) for bound in bounds]
    )
    return lower / 2 + upper / 2


def with_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's median to each histogram row."""
    cumulative = with_cumulative_frequency(counts, keys, value_col)
    return cumulative.withColumn(
        output_col, median(value_col, Window.partitionBy(*keys))
    )


def ranked_groups(df: DataFrame, keys: Sequence[str], value_col: str) -> GroupedData:
    """Add cumulative frequencies and group by ``keys``, for :func:`percentile` and :func:`median`.

    ``df`` should be a histogram or have small groups. ``frequency`` defaults to 1 if absent.
    """
    if "frequency" not in df.columns:
        df = df.withColumn("frequency", lit(1))
    return with_cumulative_frequency(df, keys, value_col).groupBy(*keys)
