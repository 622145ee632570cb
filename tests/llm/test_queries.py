"""Tests for the predefined queries on stored tables, against brute-force references and labels."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbflow.llm import quality, queries
from tests.compare import assert_same_rows, run_sql
from tests.llm.brute_force import (
    compute_base_findings,
    brute_force_classes,
    count_sequences,
    find_reference_identifiers,
)
from tests.rows import collect_sorted_tuples


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def ids(texts, word_bpe) -> dict[int, np.ndarray]:
    return {
        doc_id: np.array(word_bpe.ids(text) + [1], "<u4")
        for doc_id, text in texts.items()
    }


def sha256(content: bytes | np.ndarray) -> str:
    return hashlib.sha256(content).hexdigest()


def test_packed_pieces(spark, folder, ids):
    packed_df = queries.packed_pieces(spark, folder)
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (
            doc_id,
            start // 4096,
            start,
            len(token_ids[start:][:4096]),
            zlib.crc32(token_ids[start:][:4096]),
        )
        for doc_id, token_ids in ids.items()
        for start in range(0, len(token_ids), 4096)
    ]
    assert (
        count_sequences(packed_df, 4096)
        < 1.002 * sum(map(len, ids.values())) / 4096 + 2
    )


def test_token_file_contents(spark, folder, ids):
    offsets = accumulate(map(len, ids.values()), initial=0)
    assert collect_sorted_tuples(queries.token_file_contents(spark, folder)) == [
        (doc_id, next(offsets), len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in ids.items()
    ]


def test_near_duplicate_classes(spark, folder, texts):
    doc_ids = list(texts)
    expected = [
        (doc_ids[a], doc_ids[b]) for a, b in brute_force_classes(list(texts.values()))
    ]
    assert (
        collect_sorted_tuples(
            queries.near_duplicate_classes(spark, folder), "doc_id", "class_id"
        )
        == expected
    )


def test_quality_verdicts(spark, folder):
    expected = run_sql(queries.QUALITY_VERDICTS_SQL, folder, ["documents"])
    assert_same_rows(queries.quality_verdicts(spark, folder), expected)


def test_quality_verdicts_agree_with_labels(spark, data_root):
    folder = data_root / "sf0.1"
    verdicts = queries.quality_verdicts(spark, str(folder)).toPandas()
    labelled = verdicts.merge(
        pq.read_table(folder / "labels.parquet").to_pandas(), on="doc_id"
    )
    assert (
        labelled.kept[
            (labelled.quality == 1) & (labelled.toxic == 0) & ~labelled.base_failed
        ].mean()
        > 0.99
    )
    assert labelled.kept[labelled.quality == 0].mean() < 0.02
    # The insult list is English-only, so it flags only some of the toxic documents.
    flagged = labelled[(labelled.failures & quality.rule_mask("insults")) > 0]
    assert flagged.toxic.all() and not flagged.kept.any()
    assert len(flagged) > labelled.toxic.sum() / 2


def test_nearest_neighbours(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    vec_ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    exact_pairs = set()
    for query_idx in np.flatnonzero(vec_ids % 20 == 0):
        ranked = np.argsort(-(vectors * vectors[query_idx]).sum(axis=1), kind="stable")
        exact_pairs.update(
            (vec_ids[query_idx], neighbour_id)
            for neighbour_id in vec_ids[ranked[ranked != query_idx][:20]]
        )
    actual_pairs = set(
        collect_sorted_tuples(
            queries.nearest_neighbours(spark, folder), "query_id", "vec_id"
        )
    )
    assert len(actual_pairs) == len(exact_pairs)
    assert len(actual_pairs & exact_pairs) >= 0.9 * len(exact_pairs)


def test_personal_data_spans(spark, folder, texts):
    actual = collect_sorted_tuples(queries.personal_data_spans(spark, folder))
    for (doc_id, *counts, digest, spans), text in zip(
        actual, texts.values(), strict=True
    ):
        identifiers = find_reference_identifiers(text)
        kind_counts = Counter(kind for kind, _, _ in identifiers)
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in identifiers
        )
        assert counts == [
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        ], doc_id
        assert digest == sha256(expected_spans.encode()) and spans.startswith(
            expected_spans
        ), doc_id


def test_bpe_digests(spark, folder, texts, ids, word_bpe):
    assert collect_sorted_tuples(queries.bpe_digests(spark, folder)) == [
        (
            doc_id,
            len(token_ids) - 1,
            sha256(token_ids[:-1]),
            sha256(word_bpe.decoded(texts[doc_id]).encode()),
        )
        for doc_id, token_ids in ids.items()
    ]


def test_shard_assignment(spark, folder, texts):
    assigned_df = queries.shard_assignment(spark, folder)
    assert collect_sorted_tuples(
        assigned_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(assigned_df, "slot", "shard") == [
        divmod(position, 24) for position in range(len(texts))
    ]


def test_license_findings(spark, folder, texts):
    actual = collect_sorted_tuples(queries.license_findings(spark, folder))
    for (doc_id, *positions, base_labels, labels, score), text in zip(
        actual, texts.values(), strict=True
    ):
        *expected_positions, expected_labels = compute_base_findings(text)
        assert (positions, base_labels) == (
            expected_positions,
            ",".join(expected_labels),
        ), doc_id
        assert (
            set(expected_labels) <= set(labels.split(",")) and 0 <= score <= 1
        ), doc_id
