"""Deterministic shuffling into shards, using a Feistel permutation of the global row numbers.

A row's position depends only on its row number, the row count and the seed, and the mapping is
invertible. This avoids materializing the permutation or sorting by a random key.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    struct,
    when,
    xxhash64,
)

from kerbflow.llm.corpus import batch_udf, unwrap_rows
from kerbflow.llm.hashing import mix64, random_keys
from kerbflow.session import checkpoint

FEISTEL_STEPS = 8
RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class ShardPermutation:
    """A seeded permutation that maps ``n_rows`` rows to slots in ``n_shards`` shards."""

    n_rows: int
    n_shards: int
    seed: int = 0

    def place(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shards = np.divmod(self._walk(row_numbers, self._keys()), self.n_shards)
        return shards, slots

    def row_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number at each given shard and slot."""
        return self._walk(
            np.asarray(slots) * self.n_shards + shards, self._keys()[::-1]
        )

    def _keys(self) -> np.ndarray:
        return random_keys(FEISTEL_STEPS, self.seed)

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Permute within the next power of four, cycle-walking until all indices are in range."""
        indices = np.array(indices, np.int64, ndmin=1).astype(np.uint64)
        if (indices >= self.n_rows).any():
            raise IndexError(f"there are only {self.n_rows} rows")
        half_bits = max(1, ((self.n_rows - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        pending = np.arange(len(indices))
        while len(pending):
            left = indices[pending] >> half_bits
            right = indices[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            # Swap the halves back so that the same rounds with reversed keys give the inverse.
            indices[pending] = right << half_bits | left
            pending = pending[indices[pending] >= self.n_rows]
        return indices.astype(np.int64)


def assign_shards(
    documents: DataFrame, n_shards: int, seed: int = 0, crowd_rows: int = 10_000
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Shard sizes differ by at most one row.

    Rows are numbered from 0, ordered by ``doc_id`` (nulls first) and then by a hash of ``text``, so
    the result is independent of input partitioning. The input must return the same rows on every
    read. Every row, including duplicates, gets its own slot, and slots are contiguous from 0.
    ``text`` is only used for the hash. Empty input gives empty output. To handle skew, an id or
    duplicate row whose count exceeds both ``crowd_rows`` and the average rows per task is split
    across several tasks, which does not affect the result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = documents.select(
        col("doc_id").cast("bigint"),
        # Quantiles are computed in double precision, so truncate the hash to 53 bits.
        shiftright(xxhash64("text"), 11).alias("content"),
        struct("*").alias("row"),
    )
    bucketed, range_counts = _assign_ranges(keyed, crowd_rows)
    range_offsets = np.fromiter(accumulate(range_counts.values(), initial=0), np.int64)
    range_idx = (
        _range_index(col("range"), np.array(list(range_counts) or [0], np.int64)) - 1
    )
    rank = F.row_number().over(Window.partitionBy("range").orderBy("doc_id", "content"))
    row_number = lit(range_offsets)[range_idx] + rank - 1

    permutation = ShardPermutation(sum(range_counts.values()), n_shards, seed)
    placement_udf = batch_udf(
        lambda row_numbers: pa.StructArray.from_arrays(
            permutation.place(row_numbers), ["shard", "slot"]
        ),
        "struct<shard: bigint, slot: bigint>",
    )
    return unwrap_rows(
        bucketed.withColumn("row_number", row_number).withColumn(
            "place", placement_udf("row_number")
        ),
        row_number=col("row_number"),
        shard=col("place.shard").cast("int"),
        slot=col("place.slot"),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Shards can span tasks; file names preserve slot order."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(str(path))


def _assign_ranges(df: DataFrame, crowd_rows: int) -> tuple[DataFrame, dict[int, int]]:
    """Return the rows with an order-preserving ``range`` id, and each range's row count in order.

    Rows are range-partitioned by id. A range skewed by a single id is split again by content hash,
    and one skewed by duplicates of a single row is split by a generated row id. Each split adds a
    bounded number of ranges.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("range", lit(0).cast("bigint"))
    skewed_ranges, has_single_key = [0], lit(True)
    for key in ("doc_id", "content", "copy"):
        if key == "copy":
            # Checkpoint so the generated ids are stable across passes and task retries.
            df = checkpoint(df.withColumn(key, monotonically_increasing_id()))
        is_skewed = col("range").isin(skewed_ranges)
        bounds = _compute_range_bounds(
            df.filter(is_skewed), key, RANGES_PER_PARTITION * n_partitions
        )
        subrange = when(is_skewed, _range_index(col(key), bounds)).otherwise(0)
        df = df.withColumn("range", col("range") * (len(bounds) + 1) + subrange)
        has_single_key &= F.min(key).eqNullSafe(F.max(key))
        range_stats = sorted(
            df.groupBy("range").agg(count("*"), has_single_key).collect()
        )
        skew_threshold = max(
            crowd_rows, sum(size for _, size, _ in range_stats) / n_partitions
        )
        skewed_ranges = [
            range_id
            for range_id, size, single_key in range_stats
            if single_key and size > skew_threshold
        ]
        if not skewed_ranges:
            break
    return df, {range_id: size for range_id, size, _ in range_stats}


def _compute_range_bounds(df: DataFrame, key: str, n_ranges: int) -> np.ndarray:
    """Compute bounds for roughly equal-sized ranges. Null and each hot key get their own range."""
    quantiles = percentile_approx(
        key, lit(np.arange(n_ranges) / n_ranges), 4 * n_ranges
    )
    quantile_values = np.array(df.agg(quantiles).first()[0] or [], np.int64)
    keys, counts = np.unique(quantile_values, return_counts=True)
    return np.unique(
        np.concatenate([[np.iinfo(np.int64).min], keys, keys[counts > 1] + 1])
    )


def _range_index(key: Column, bounds: np.ndarray) -> Column:
    """Count the sorted ``bounds`` that are at most ``key`` by binary search. Returns 0 for null."""
    steps = [2**bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(lit(bounds), index + step - 1) <= key
        return when(can_advance, index + step).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)
