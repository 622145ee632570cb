"""Tests that the Feistel shuffle used for sharding is a reproducible, invertible permutation."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from kerbflow.llm.sharding import ShardPermutation, assign_shards, write_shards
from tests.llm.samples import documents, make_edge_case_rows
from tests.rows import collect_sorted_tuples


def sort_in_numbering_order(rows: list[tuple]) -> list[tuple]:
    def hash_text(text: str | None) -> int:
        # Match Spark's xxhash64: the seed is 42, the result sorts as signed, and null returns the seed.
        return (
            42 if text is None else xxhash.xxh64_intdigest(text.encode(), 42)
        ) ^ 2**63

    return sorted(rows, key=lambda row: (row[0] is not None, row[0], hash_text(row[1])))


@settings(deadline=None)
@given(st.integers(1, 1100), st.integers(1, 30), st.integers(-(2**63), 2**64))
def test_permutation_fills_each_slot_once_and_is_invertible(n_rows, n_shards, seed):
    permutation = ShardPermutation(n_rows, n_shards, seed)
    row_numbers = np.arange(n_rows)
    shards, slots = permutation.place(row_numbers)
    assert sorted(slots * n_shards + shards) == row_numbers.tolist()
    assert permutation.row_at(shards, slots).tolist() == row_numbers.tolist()


def test_permutation_scales_to_a_trillion_rows():
    permutation = ShardPermutation(10**12, 4096, 7)
    row_numbers = np.array([0, 1, 10**12 - 1])
    assert (
        permutation.row_at(*permutation.place(row_numbers)).tolist()
        == row_numbers.tolist()
    )
    with pytest.raises(IndexError):
        permutation.place(10**12)


def test_assignments_are_uncorrelated_across_rows_and_seeds():
    row_numbers = np.arange(20_000)
    (shards, slots), (other_shards, _) = (
        ShardPermutation(20_000, 10, seed).place(row_numbers) for seed in (0, 1)
    )
    assert abs(np.corrcoef(row_numbers, slots)[0, 1]) < 0.03
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(0.1, abs=0.01)
    assert (shards == other_shards).mean() == pytest.approx(0.1, abs=0.01)


@pytest.mark.parametrize("partitions", [1, 13])
def test_assignments_match_permutation_for_edge_case_rows(spark, settings, partitions):
    settings("spark.sql.shuffle.partitions", partitions)
    rows = sort_in_numbering_order(
        make_edge_case_rows() + [(n**3, "same") for n in range(10, 300)]
    )
    shards, slots = ShardPermutation(len(rows), 7, seed=3).place(np.arange(len(rows)))
    assigned_df = assign_shards(
        documents(spark, rows[::-1], "range", "place", "slot"), 7, seed=3
    )
    assert collect_sorted_tuples(
        assigned_df, "row_number", "doc_id", "text", "shard", "slot", "place"
    ) == [(i, *row, shards[i], slots[i], "place") for i, row in enumerate(rows)]
    assert np.ptp(list(Counter(shards).values())) <= 1


def test_skewed_ids_and_duplicate_rows_are_spread_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        row
        for n in range(600)
        for row in [(n, "same"), (None, f"text {n}"), (77, "copy")]
    ]
    assigned_df = assign_shards(documents(spark, rows), 5, crowd_rows=10)
    actual = collect_sorted_tuples(
        assigned_df.select("row_number", "doc_id", "text", spark_partition_id())
    )
    assert [row[:3] for row in actual] == [
        (i, *row) for i, row in enumerate(sort_in_numbering_order(rows))
    ]
    assert (
        max(
            Counter(
                (doc_id, partition_id) for _, doc_id, _, partition_id in actual
            ).values()
        )
        < 200
    )


def test_shards_are_written_in_slot_order(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(101)])
    write_shards(assign_shards(docs_df, 2), tmp_path / "shards")
    for shard, size in enumerate([51, 50]):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(size))


def test_empty_input_and_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(documents(spark, []), 0)
