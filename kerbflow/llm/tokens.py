"""Token ids of texts, exactly as a ``tokenizers`` file gives them without special tokens.

A column of ids is binary: little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import length
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
END_ID = 1
CACHED_WORDS = 600_000

_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION = "[.,;:!?#$%&*]"
_PROBE = "The\tÉté,\nof\vWORDS!!\fends\rhere.  Yes#$%&*;:?"
_LIBRARY_BATCH = 1024
_KNOWN_WORDS = pa.schema({"word": pa.string(), "ids": pa.binary()})


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_ids(ids: Column | str = "ids") -> Column:
    """Return the number of token ids in each value of a binary column."""
    return (length(ids) / ID_TYPE.itemsize).cast("bigint")


class Vocabulary:
    """A broadcast tokenizer for use in Spark tasks. Only the driver needs the tokenizer file.

    If the tokenizer is insensitive to whitespace and case, each distinct word is encoded only
    once: batches are dictionary-encoded, and each worker caches up to ``CACHED_WORDS`` results.
    Otherwise, texts are encoded whole.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Each worker deserialises a broadcast once, so the cache list persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, []))
        probe_words = " ".join(
            _normalise_words(pa.array(_PROBE.split())).to_pylist()
        ).split()
        text_ids, *word_ids = _encode_texts(tokenizer, [_PROBE, *probe_words])
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        markup_only = all(
            token[0] in "<[" and token.split() == [token] for token in added_tokens
        )
        self._by_word = text_ids == b"".join(word_ids) and markup_only

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Encode each text as token ids, appending ``end_id`` if given."""
        if self._by_word:
            ids = _encode_by_distinct_word(
                texts,
                lambda words: _encode_by_distinct_word(
                    _normalise_words(words), self._look_up
                ),
            )
        else:
            ids = pa.array(
                _encode_texts(self._shared.value[0], texts.to_pylist()), pa.binary()
            )
        if end_id is None:
            return ids
        return pc.binary_join_element_wise(
            ids, np.array([end_id], ID_TYPE).tobytes(), b""
        )

    def encode_one(self, text: str) -> np.ndarray:
        """Encode a single text as token ids."""
        return np.frombuffer(_encode_texts(self._shared.value[0], [text])[0], ID_TYPE)

    def decoder(self) -> Callable[[pa.Array], pa.Array]:
        """A function from ids to the texts that they decode to, special tokens included."""
        tokenizer = self._shared.value[0]
        if tokenizer.decoder is not None:
            return lambda ids: pa.array(
                tokenizer.decode_batch(
                    _to_list_array(ids).to_pylist(), skip_special_tokens=False
                ),
                pa.string(),
            )
        tokens_by_id = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )

        def join_tokens(ids: pa.Array) -> pa.Array:
            id_lists = _to_list_array(ids)
            tokens = pa.ListArray.from_arrays(
                id_lists.offsets, tokens_by_id.take(id_lists.values)
            )
            return pc.binary_join(tokens, " ")

        return join_tokens

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Encode distinct words using a cache of Arrow batches, a fifth the size of a dict."""
        tokenizer, cache = self._shared.value
        cached = pa.Table.from_batches(cache, _KNOWN_WORDS)
        hits = cached.filter(pc.is_in(cached["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"].combine_chunks())))
        new_entries = pa.record_batch(
            [misses, _encode_texts(tokenizer, misses.to_pylist())], schema=_KNOWN_WORDS
        )
        if len(cached) > CACHED_WORDS:
            # Evict the newer half: common words are cached first, so later entries are rarer.
            cache[:] = cached[: CACHED_WORDS // 2].combine_chunks().to_batches()
        if len(misses):
            cache.append(new_entries)
        lookup = pa.concat_batches([*hits.to_batches(), new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"]))


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    # A task has one core, but by default the library starts a thread with its own heap per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        np.array(encoding.ids, ID_TYPE).tobytes()
        for start in range(0, len(texts), _LIBRARY_BATCH)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _LIBRARY_BATCH], add_special_tokens=False
        )
    ]


def _encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``encode`` to the distinct words of ``texts`` and concatenate the ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    distinct = words.values.dictionary_encode()
    ids = encode(distinct.dictionary).take(distinct.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _normalise_words(words: pa.Array) -> pa.Array:
    """Normalise ``Word,`` to ``word ,``. Only letters with optional trailing punctuation qualify."""
    is_simple = pc.match_substring_regex(words, f"^{_LETTERS}{_PUNCTUATION}*$")
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words), f"{_PUNCTUATION}+$", r" \0"
    )
    return pc.if_else(is_simple, normalised, words)


def _to_list_array(ids: pa.Array) -> pa.ListArray:
    counts = pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize
    values = np.frombuffer(b"".join(ids.to_pylist()), ID_TYPE)
    return pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()).astype(np.int32), values
    )
