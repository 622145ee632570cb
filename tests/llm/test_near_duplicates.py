"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import near_duplicates, order_minhash
from kerbflow.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from kerbflow.operators.frames import BROADCAST_SETTING
from tests.llm.brute_force import brute_force_classes, edit_distance
from tests.llm.samples import documents, edited, sort_rows, make_edge_case_rows, prose
from tests.rows import collect_sorted_tuples, values

sequences = st.lists(st.integers(0, 3), max_size=25)


def buckets(text: str, n_permutations: int = 400) -> np.ndarray:
    shingles = order_minhash.hash_shingles(order_minhash.hash_words(text), 5)
    return order_minhash.compute_sketch(
        shingles, order_minhash.generate_permutations(n_permutations, 0), 3
    )


@settings(deadline=None, max_examples=400)
@given(sequences, sequences, st.integers(0, 12))
def test_banded_edit_distance_matches_brute_force(a, b, max_distance):
    distance = edit_distance(a, b)
    actual = order_minhash.banded_edit_distance(
        np.array(a, np.uint32), np.array(b, np.uint32), max_distance
    )
    assert actual == (distance if distance <= max_distance else None)


def test_repeated_shingles_get_distinct_hashes():
    short_hashes, long_hashes = (
        order_minhash.hash_shingles(np.ones(n, np.uint32), 5) for n in (14, 104)
    )
    assert (
        len(set(short_hashes)),
        len(set(long_hashes)),
        len(set(short_hashes) & set(long_hashes)),
    ) == (10, 100, 10)


def test_sketches_are_sensitive_to_passage_order():
    passages = [prose(300, seed) for seed in range(6)]
    original = buckets(" ".join(passages))
    assert (
        buckets(edited(" ".join(passages), 100, 700, 1300, 1700)) == original
    ).mean() > 0.85
    assert (buckets(" ".join(reversed(passages))) == original).mean() < 0.1


@pytest.mark.parametrize("small_bucket", [2, 6])
def test_clusters_match_brute_force(spark, small_bucket):
    rng, texts = random.Random(3), []
    for seed in range(8):
        original = prose(rng.choice([60, 120, 240]), seed)
        positions = range(len(original.split()))
        texts += [
            edited(
                original, *rng.sample(positions, rng.randint(0, 4)), mark=f"v{variant}x"
            )
            for variant in range(rng.choice([2, 5, 14]))
        ]
    chain_base = prose(100, 50)
    texts += [edited(chain_base, *range(7, 7 + 20 * step, 10)) for step in range(5)]
    texts += [
        f"{prose(200, 60)} {prose(rng.choice([10, 24, 60]), 70 + n)}" for n in range(20)
    ]
    rng.shuffle(texts)

    expected = brute_force_classes(texts)
    config = OrderMinHash(small_bucket=small_bucket)
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)), config)
    assert 10 < len({cluster_id for _, cluster_id in expected}) < len(texts) - 20
    assert collect_sorted_tuples(clusters_df, "doc_id", "class_id") == expected


def test_threshold_is_inclusive_and_matching_is_order_sensitive(spark):
    words = prose(104, 1).split()
    halves = [prose(200, 2), prose(200, 3)]
    texts = [
        " ".join(words),
        " ".join(words[:84]).upper(),
        " ".join(words[21:]),
        " ".join(halves),
        " ".join(reversed(halves)),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(clusters_df) == [
        (0, 0, 2),
        (1, 0, 2),
        (2, 2, 1),
        (3, 3, 1),
        (4, 4, 1),
    ]


def test_finds_all_near_duplicate_pairs_among_short_texts(spark):
    sizes = (
        [(8, 9)] * 20 + [(9, 10)] * 300 + [(4 * n + 4, 5 * n + 4) for n in range(2, 26)]
    )
    texts = []
    for seed, (short_len, long_len) in enumerate(sizes):
        words = prose(long_len, seed).split()
        texts += [
            " ".join(words),
            " ".join(words[:short_len] if seed % 2 else words[-short_len:]),
        ]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(clusters_df) == [
        (doc_id, doc_id - doc_id % 2, 2) for doc_id in range(len(texts))
    ]


def test_avoids_all_pairs_comparison_for_large_groups(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    exact_dups = [prose(50, 1)] * 300
    near_dups = [f"{prose(150, 2)} visitor{i}" for i in range(300)]
    boilerplate = [f"{prose(150, 3)} {prose(40, 10 + i)}" for i in range(300)]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(exact_dups + near_dups + boilerplate))
    )
    assert values(clusters_df, "class_id") == [0] * 300 + [300] * 300 + list(
        range(600, 900)
    )
    assert sum(pair_counts) < 3000


def test_handles_edge_case_rows_with_broadcast_disabled(spark, settings):
    settings(BROADCAST_SETTING, -1)
    rows = [*make_edge_case_rows(), (30, edited(prose(30_000, 1), 5, 29_999))]
    docs = documents(spark, rows, "digest", "class_id", "leads", "row")
    duplicate_clusters = {0: (0, 3), 1: (0, 3), 20: (20, 2), 21: (21, 2), 30: (20, 2)}
    expected = [
        (doc_id, *duplicate_clusters.get(doc_id, (doc_id, 1)))
        for doc_id, text in rows
        if text
    ]
    expected += [(0, 0, 3), (1, 0, 3), (None, 0, 3)]
    assert collect_sorted_tuples(cluster_near_duplicates(docs)) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "leads"
    ) == sort_rows(
        (*row, "leads") for row in set(rows) - {(1, ""), (None, None), rows[-1]}
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), OrderMinHash(threshold=0))
