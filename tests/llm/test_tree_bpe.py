"""Tests that per-word and tree-based BPE encoding exactly match the reference tokenizer's ids."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import tokens
from kerbflow.llm.tree_bpe import (
    EncodedText,
    decode_documents,
    encode_documents,
    split_into_leaves,
    merge_leaf_encodings,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    as_ids,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
)
from tests.rows import collect_sorted_tuples

FRAGMENTS = [*"aeTÉßΣ.,!'#1 \n\t́交", "'ll", "the", "<|endoftext|>", "  "]
tricky_texts = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()
)

LONG_TEXTS = {
    "prose": prose(600, 1),
    "one word": "".join(prose(600, 2).split()),
    "one letter": "a" * 3001,
    "periodic": "ab" * 900 + "a" * 777,
    "blanks": "start" + " " * 2500 + "end\n\n\n" * 50,
    "digits and marks": "1234.!?" * 400,
    "special tokens": "it's<|endoftext|>" * 150,
    "combining marks": "e" + "̣́" * 700 + " \U0001f6a6交" * 200,
}


@pytest.fixture(scope="module")
def vocabulary(spark, any_bpe):
    return tokens.Vocabulary(spark, any_bpe.path)


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=5))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, any_bpe, texts):
    encoded = vocabulary.encode(pa.array(texts), end_id=1).to_pylist()
    assert list(map(as_ids, encoded)) == [any_bpe.ids(text) + [1] for text in texts]


def test_word_cache_eviction_does_not_change_encoding(vocabulary, any_bpe, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 10)
    for seed in range(3):
        text = prose(50, seed)
        assert as_ids(vocabulary.encode(pa.array([text]))[0].as_py()) == any_bpe.ids(
            text
        )


@pytest.mark.parametrize("kind", LONG_TEXTS)
@pytest.mark.parametrize("leaf_chars", [97, 700])
def test_merged_leaves_match_full_text_encoding(vocabulary, any_bpe, kind, leaf_chars):
    text = LONG_TEXTS[kind]
    leaves = [
        EncodedText(leaf, vocabulary.encode_one(leaf))
        for leaf in split_into_leaves(text, leaf_chars)
    ]
    merged = merge_leaf_encodings(leaves, vocabulary.encode_one)
    assert len(leaves) > 1
    assert (merged.text, merged.ids.tolist()) == (text, any_bpe.ids(text))


def test_merge_reencodes_only_small_windows(vocabulary):
    text = "".join(prose(8000, 3).split())
    window_sizes = []

    def encode_spy(window: str) -> np.ndarray:
        window_sizes.append(len(window))
        return vocabulary.encode_one(window)

    merge_leaf_encodings(
        [
            EncodedText(leaf, vocabulary.encode_one(leaf))
            for leaf in split_into_leaves(text, 10_000)
        ],
        encode_spy,
    )
    assert sum(window_sizes) < len(text) / 10


def test_encodes_and_decodes_edge_case_rows(spark, any_bpe):
    rows = [*make_edge_case_rows(), *[(None, LONG_TEXTS["one word"])] * 2]
    docs_df = documents(spark, rows, "ids", "leaf", "count", "digest")
    actual = collect_sorted_tuples(
        encode_documents(docs_df, any_bpe.path, leaf_chars=2000, decode=True)
    )
    assert sort_rows(
        (doc_id, as_ids(ids), text) for doc_id, ids, text in actual
    ) == sort_rows(
        (doc_id, any_bpe.ids(text), any_bpe.decoded(text)) for doc_id, text in rows
    )


def test_decodes_documents_from_token_ids(spark, word_bpe):
    encoded_df = encode_documents(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), word_bpe.path
    )
    with_null_df = encoded_df.selectExpr("doc_id", "if(doc_id = 0, null, ids) AS ids")
    assert collect_sorted_tuples(decode_documents(with_null_df, word_bpe.path)) == list(
        enumerate(map(word_bpe.decoded, EDGE_CASE_TEXTS))
    )


def test_empty_input(spark, word_bpe):
    assert encode_documents(documents(spark, []), word_bpe.path, decode=True).isEmpty()
