"""Tests that token ids round-trip losslessly through Simple-8b encoding and token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import simple8b
from kerbflow.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.samples import as_ids, documents, sort_rows, make_edge_case_rows, prose
from tests.rows import collect_sorted_tuples

near_powers_of_two = st.sampled_from(
    [max(0, 2**bits - delta) for bits in range(33) for delta in (1, 2, 3)]
)
runs = st.lists(
    st.tuples(near_powers_of_two, st.sampled_from([1, 1, 2, 7, 130, 500])), min_size=1
)


@settings(deadline=None)
@given(runs)
def test_simple8b_round_trip(id_runs):
    ids = np.repeat(*zip(*id_runs, strict=True)).astype(np.uint32)
    encoded = simple8b.encode(ids)
    assert simple8b.decode(encoded.words, encoded.escapes).tolist() == ids.tolist()
    assert encoded.blocks.sum(axis=0).tolist() == [
        len(ids),
        len(encoded.words),
        len(encoded.escapes),
    ]


@pytest.mark.parametrize(
    "ids, word",
    [
        ([0] * 240, 0),
        ([1, 2, 3], 13 << 60 | 3 << 40 | 2 << 20 | 1),
        ([7, 32_766, 9, 9], 12 << 60 | 9 << 45 | 9 << 30 | 32_766 << 15 | 7),
        ([2**32 - 1], 15 << 60 | 2**32 - 1),
    ],
)
def test_word_bit_layout(ids, word):
    assert (
        simple8b.decode(np.array([word], np.uint64), np.empty(0, np.uint32)).tolist()
        == ids
    )


def test_outlier_is_escaped_to_keep_bit_width_small():
    encoded = simple8b.encode(np.array([5] * 10 + [4_000_000_000] + [5] * 9, np.uint32))
    assert (len(encoded.words), encoded.escapes.tolist()) == (1, [4_000_000_000])


def test_blocks_decode_independently():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 5000), 2**32 - 1).astype(
        np.uint32
    )
    encoded = simple8b.encode(ids)
    end_offsets = encoded.blocks.cumsum(axis=0)
    assert len(end_offsets) == 5 and len(encoded.escapes) > 0
    for start, end in zip(end_offsets - encoded.blocks, end_offsets, strict=True):
        id_slice, word_slice, escape_slice = map(slice, start, end)
        assert (
            simple8b.decode(encoded.words[word_slice], encoded.escapes[escape_slice])
            == ids[id_slice]
        ).all()


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, word_bpe, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = make_edge_case_rows() + [(100 - n, prose(n, n)) for n in range(40)]
    docs_df = documents(spark, rows, "start", "ids", "part", "file")
    write_token_files(docs_df, tmp_path, word_bpe.path, ids_per_file=100)
    assert len(list(tmp_path.glob("*.s8b"))) > 8

    actual = collect_sorted_tuples(
        read_token_files(spark, tmp_path), "start", "doc_id", "n_tokens", "ids"
    )
    offsets, doc_ids, token_counts, token_ids = zip(*actual, strict=True)
    assert list(doc_ids) == [doc_id for doc_id, _ in sort_rows(rows)]
    assert list(offsets) == list(accumulate(token_counts, initial=0))[:-1]
    assert sort_rows(zip(doc_ids, map(as_ids, token_ids), strict=True)) == sort_rows(
        (doc_id, word_bpe.ids(text) + [1]) for doc_id, text in rows
    )


def test_duplicate_rows_are_written_by_multiple_tasks(
    spark, tmp_path, word_bpe, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_files(documents(spark, [(7, "one")] * 90), tmp_path, word_bpe.path)
    assert len(list(tmp_path.glob("*.s8b"))) == 3
    assert collect_sorted_tuples(read_token_files(spark, tmp_path), "start") == [
        (2 * n,) for n in range(90)
    ]


def test_supports_random_access_and_ignores_orphan_files(spark, tmp_path, word_bpe):
    docs_df = documents(spark, [(1, prose(3000, 1))])
    ids = word_bpe.ids(prose(3000, 1)) + [1]
    write_token_files(docs_df, tmp_path, word_bpe.path)
    (path,) = tmp_path.glob("*.s8b")
    assert path.stat().st_size < 3 * len(ids)
    token_file = TokenFile(pa.BufferReader(path.read_bytes()))
    for start, stop in [(0, 1), (1000, 1024), (1023, 3100), (len(ids) - 5, len(ids))]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop]

    # Simulate a partial file left behind by a failed task.
    truncated = path.read_bytes()[:-9]
    (tmp_path / "tokens-lost.s8b").write_bytes(truncated)
    assert collect_sorted_tuples(
        read_token_files(spark, tmp_path), "doc_id", "n_tokens"
    ) == [(1, len(ids))]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(truncated))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, tmp_path, word_bpe.path)


def test_empty_input(spark, tmp_path, word_bpe):
    write_token_files(documents(spark, []), tmp_path, word_bpe.path)
    assert read_token_files(spark, tmp_path).isEmpty()
