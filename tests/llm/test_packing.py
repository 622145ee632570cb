"""Tests for sequence packing: validity, lower bounds and the sequences saved by exchanges."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import packing
from tests.llm.brute_force import count_sequences
from tests.llm.samples import as_ids, documents, sort_rows, make_edge_case_rows, prose
from tests.rows import make_df, collect_sorted_tuples

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"

small_lengths = st.lists(st.integers(1, 30), min_size=1, max_size=8)


def find_min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the optimal number of bins, found by exhaustive search."""
    if not lengths:
        return len(loads)
    length, *remaining = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + length <= capacity
    }
    return min(
        find_min_bin_count(remaining, capacity, candidate) for candidate in candidates
    )


@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_best_fit_decreasing_matches_reference(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= 30]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    bins = packing.best_fit_decreasing(np.array(lengths), 30)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)


@settings(deadline=None, max_examples=300)
@given(small_lengths, st.sampled_from([30, 31, 36]))
def test_lower_bound_is_between_volume_bound_and_optimum(lengths, capacity):
    bound = packing.lower_bound(np.array(lengths), capacity)
    assert sum(lengths) / capacity <= bound <= find_min_bin_count(lengths, capacity)


@pytest.mark.parametrize(
    "lengths, bins", [([51] * 9, 9), ([34] * 12, 6), ([75] * 4 + [26] * 6, 6)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bins):
    assert packing.lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)


def test_exchanges_reduce_sequence_count_and_partition_stats_are_correct(spark):
    rng = random.Random(5)
    rows = [(doc_id, 0, rng.randint(180, 520)) for doc_id in range(1200)]
    pieces_df = make_df(spark, rows, PIECE_SCHEMA)
    baseline_df = packing.pack(pieces_df, 1000, partition_pieces=100, exchanges=0)
    packed_df = packing.pack(pieces_df, 1000, partition_pieces=100, exchanges=2)
    assert count_sequences(packed_df, 1000) < count_sequences(baseline_df, 1000)
    assert collect_sorted_tuples(packed_df, *pieces_df.columns) == rows

    for _, partition in packed_df.toPandas().groupby("part"):
        assert set(partition.part_sequences) == {partition.sequence_id.nunique()}
        assert set(partition.part_bound) == {
            packing.lower_bound(partition.length.to_numpy(), 1000)
        }


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = make_df(
        spark, [(doc_id, 0, 1 + doc_id % 7) for doc_id in range(200)], PIECE_SCHEMA
    )
    first_df, second_df = (
        packing.pack(pieces_df.repartition(n), 10, partition_pieces=70) for n in (1, 5)
    )
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)


def test_duplicate_rows_are_spread_across_partitions_deterministically(spark):
    rows = [(doc_id, 0, 1 + doc_id % 7) for doc_id in range(600)] + [(7, 0, 3)] * 400
    pieces_df = make_df(spark, rows, PIECE_SCHEMA)
    first_df, second_df = (
        packing.pack(pieces_df.repartition(n), 10, partition_pieces=100, exchanges=0)
        for n in (1, 5)
    )
    count_sequences(first_df, 10)
    assert collect_sorted_tuples(first_df, *pieces_df.columns) == sorted(rows)
    assert (
        max(size for _, size in collect_sorted_tuples(first_df.groupBy("part").count()))
        < 150
    )
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)


def test_chunks_and_packs_edge_case_rows(spark, word_bpe):
    docs_df = documents(spark, make_edge_case_rows(), "piece", "length", "ids")
    pieces_df = packing.chunk_documents(docs_df, word_bpe.path, capacity=512)
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "7 AS bin", "8 AS lot", "9 AS offset"), 512
    )
    count_sequences(packed_df, 512)

    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = word_bpe.ids(text) + [1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            piece_ids = ids[start : start + 512]
            expected.append((doc_id, piece, start, len(piece_ids), 7, 8, piece_ids))
    actual = collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "bin", "lot", "ids"
    )
    assert sort_rows((*row, as_ids(ids)) for *row, ids in actual) == sort_rows(expected)


def test_documents_round_trip_through_packed_sequences(spark, word_bpe):
    rows = [(doc_id, prose(3 * doc_id, doc_id)) for doc_id in range(30)]
    sequences_df = packing.pack_documents(
        documents(spark, rows), word_bpe.path, capacity=100
    )
    restored = defaultdict(list)
    for (doc_id, _), ids in sorted(
        (
            (piece.doc_id, piece.piece),
            as_ids(sequence.ids)[piece.offset :][: piece.length],
        )
        for sequence in sequences_df.collect()
        for piece in sequence.pieces
    ):
        restored[doc_id] += ids
    assert restored == {doc_id: word_bpe.ids(text) + [1] for doc_id, text in rows}


@pytest.mark.parametrize("length", [None, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        packing.pack(make_df(spark, [(1, 0, length)], PIECE_SCHEMA), 10)


def test_empty_input(spark, word_bpe):
    assert packing.pack_documents(documents(spark, []), word_bpe.path).isEmpty()
