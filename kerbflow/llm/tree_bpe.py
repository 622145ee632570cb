"""Distributed BPE encoding that splits long texts across tasks.

A long text is recursively split at its midpoint, so no whitespace is required. The leaves are
encoded in parallel across the cluster, then merged bottom-up: a window around each boundary is
re-encoded, doubling in size until its tokens align with both sides.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from kerbflow.llm.corpus import batch_udf, digest, elementwise_udf, origin, select_texts
from kerbflow.llm.tokens import ID_TYPE, Vocabulary

INITIAL_RADIUS = 128
# BPE merges agree once two encodings share one token. Pre-tokenisation rules and special tokens
# need a few more characters of context, which this many tokens cover.
MIN_MATCHING_TOKENS = 16

EncodeFunction = Callable[[str], np.ndarray]


class EncodedText(NamedTuple):
    """A text and the exact token ids produced by encoding it in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 32_768,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, plus the ``decoded`` text if ``decode`` is set.

    The result does not depend on ``leaf_chars``. Texts up to that length are encoded without a
    shuffle. A null or empty text yields no tokens. Null document ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result.
    """
    vocabulary = Vocabulary(documents.sparkSession, tokenizer_path)
    schema = "doc_id bigint, ids binary" + ", decoded string" * decode

    def encode_rows(df: DataFrame, encode: Callable[[pa.Array], pa.Array]) -> DataFrame:
        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decoder = None
            for batch in batches:
                columns = {"doc_id": batch["doc_id"], "ids": encode(batch.column(1))}
                if decode:
                    decoder = decoder or vocabulary.decoder()
                    columns["decoded"] = decoder(columns["ids"])
                yield pa.record_batch(columns)

        return df.mapInArrow(encode_partition, schema)

    def merge_trees(trees: pa.Array) -> pa.Array:
        merged = [
            merge_leaf_encodings(
                [
                    EncodedText(leaf["text"], np.frombuffer(leaf["ids"], ID_TYPE))
                    for leaf in leaves
                ],
                vocabulary.encode_one,
            )
            for leaves in trees.to_pylist()
        ]
        return pa.array([encoding.ids.tobytes() for encoding in merged], pa.binary())

    texts = select_texts(documents)
    is_long = length("text") > leaf_chars
    split_udf = elementwise_udf(
        lambda text: split_into_leaves(text, leaf_chars), "array<string>"
    )
    encode_udf = batch_udf(lambda leaves: vocabulary.encode(leaves), "binary")
    trees = (
        texts.filter(is_long)
        .select(
            "doc_id",
            digest().alias("digest"),
            origin(),
            split_udf("text").alias("leaves"),
        )
        .select(
            "doc_id", "digest", "origin", posexplode("leaves").alias("leaf", "text")
        )
        .groupBy("doc_id", "digest", "origin", "leaf", "text")
        .count()
        .withColumn("ids", encode_udf("text"))
        .groupBy("doc_id", "digest", "origin", "count")
        .agg(sort_array(collect_list(struct("leaf", "text", "ids"))).alias("leaves"))
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .select("doc_id", "leaves")
    )
    return encode_rows(texts.filter(~is_long), vocabulary.encode).union(
        encode_rows(trees, merge_trees)
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``decoded``. Null ``ids`` are treated as empty."""
    vocabulary = Vocabulary(encoded.sparkSession, tokenizer_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = vocabulary.decoder()
        for batch in batches:
            decoded = decoder(batch["ids"].fill_null(b""))
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    return encoded.select("doc_id", "ids").mapInArrow(
        decode_partition, "doc_id bigint, decoded string"
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text until each leaf has at most ``leaf_chars`` characters.

    Normalisation may reorder a run of combining marks of any length, so such a run is never split.
    """
    if len(text) <= max(leaf_chars, 1):
        return [text]
    for middle in range(len(text) // 2, len(text)):
        if unicodedata.category(text[middle]) not in ("Mn", "Mc", "Me", "Cn"):
            return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
                text[middle:], leaf_chars
            )
    return [text]


def merge_leaf_encodings(
    leaves: Sequence[EncodedText], encode: EncodeFunction
) -> EncodedText:
    """Merge leaf encodings into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_leaf_encodings(leaves[:middle], encode)
    right = merge_leaf_encodings(leaves[middle:], encode)
    radius = INITIAL_RADIUS
    while True:
        left_context = left.text[-radius:]
        right_context = right.text[:radius]
        window = encode(left_context + right_context)
        # If the window covers an entire side, it replaces that side's ids.
        head = tail = (0, 0)
        if len(left_context) < len(left.text):
            head = _find_token_alignment(left.ids, encode(left_context), window)
        if len(right_context) < len(right.text):
            tail = _find_token_alignment(
                right.ids[::-1], encode(right_context)[::-1], window[::-1]
            )
        if head and tail:
            parts = (
                left.ids[: head[0]],
                window[head[1] : len(window) - tail[1]],
                right.ids[len(right.ids) - tail[0] :],
            )
            return EncodedText(left.text + right.text, np.concatenate(parts))
        radius *= 2


def _find_token_alignment(
    side: np.ndarray, overlap: np.ndarray, window: np.ndarray
) -> tuple[int, int] | None:
    """Return the start indices in ``side`` and ``window`` of a long enough token match, or None.

    ``overlap`` encodes the text that they have in common. It starts where the window starts and
    ends where the side ends, so it aligns the two without character offsets.
    """
    suffix_len = _common_prefix_length(overlap[::-1], side[::-1])
    prefix_len = _common_prefix_length(overlap, window)
    if suffix_len + prefix_len - len(overlap) < MIN_MATCHING_TOKENS:
        return None
    return len(side) - suffix_len, len(overlap) - suffix_len


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_len = min(len(a), len(b))
    return int(np.append(a[:min_len] != b[:min_len], True).argmax())
