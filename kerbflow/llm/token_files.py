"""Store a tokenised corpus as binary files of Simple-8b words, in ascending ``doc_id`` order.

Each file contains these little-endian sections, in order:

==========  ================================================================================
words       uint64: the encoded ids of all its documents, as one stream
escapes     uint32: the escaped ids
offsets     3 x int64 per block and for the end: the id, word and escape offsets
documents   3 x int64 per document: its id, a null flag (1 if null), and its token count
trailer     4 x int64, the row counts of the sections above, followed by ``MAGIC``
==========  ================================================================================

Every task attempt writes to unique file names. A file belongs to the corpus only if it is listed
in the folder's Parquet manifest, which is committed last, so failed and retried tasks are safe.
"""

import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from kerbflow.folder import Folder
from kerbflow.llm.corpus import origin, select_texts
from kerbflow.llm.simple8b import decode, encode
from kerbflow.llm.tokens import END_ID, ID_TYPE, Vocabulary
from kerbflow.session import checkpoint

MAGIC = b"S8BTOK01"
MANIFEST = "manifest"

_TRAILER_BYTES = 4 * 8 + len(MAGIC)
_CHUNK_IDS = 2**19


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    ids_per_file: int = 2**26,
) -> None:
    """Tokenise each text, append ``end_id`` and write the ids to ``folder``, sorted by ``doc_id``.

    A null or empty text yields only ``end_id``. Every row is written: null ids sort first, and
    duplicate ids are ordered by text hash. Other columns are ignored. Empty input produces an
    empty manifest. A document is never split across files. The folder must not already contain a
    corpus, and must be on a shared file system that Arrow can open, such as HDFS, S3 or a mount.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path)
    corpus_dir = Folder(spark, folder)
    if (corpus_dir / MANIFEST).exists():
        raise FileExistsError(f"{corpus_dir.path} already holds a tokenised corpus")
    corpus_dir.create()
    uri = corpus_dir.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        encoded = (
            (batch["doc_id"], vocabulary.encode(batch["text"], end_id))
            for batch in batches
        )
        for file_index, first_batch in enumerate(encoded):
            name = f"tokens-{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}.s8b"
            with fs.open_output_stream(f"{root}/{name}") as stream:
                n_tokens = _write_token_file(
                    stream, chain([first_batch], encoded), ids_per_file
                )
            entry = {
                "file": name,
                "part": partition_id,
                "start": tokens_written,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])
            tokens_written += n_tokens

    texts = select_texts(documents).select("*", origin())
    sort_keys = ("doc_id", xxhash64("text"), "origin")
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    file_entries = checkpoint(
        sorted_df.mapInArrow(
            write_partition, "file string, part bigint, start bigint, n_tokens bigint"
        )
    )
    # Collects only one token count per partition to the driver.
    totals = dict(file_entries.groupBy("part").sum("n_tokens").collect())
    offsets = accumulate(
        (totals.get(part, 0) for part in range(max(totals, default=0))), initial=0
    )
    global_start = (
        col("start") + lit(np.fromiter(offsets, np.int64))[col("part").cast("int")]
    )
    staging_dir = corpus_dir.staging()
    manifest = file_entries.select("file", global_start.alias("start"), "n_tokens")
    manifest.hint("rebalance").write.parquet(staging_dir.path)
    staging_dir.publish_as(corpus_dir / MANIFEST)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of each stored document.

    ``start`` is the document's token offset in the corpus. Each file is decoded in its own task.
    """
    corpus_dir = Folder(spark, folder)
    manifest = spark.read.parquet((corpus_dir / MANIFEST).path)
    uri = corpus_dir.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                yield from TokenFile(stream).documents(entry["start"])

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file, for Spark tasks and training data loaders."""

    def __init__(self, stream: pa.NativeFile):
        trailer = stream.read_at(_TRAILER_BYTES, max(0, stream.size() - _TRAILER_BYTES))
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_words, n_escapes, n_offsets, n_documents = np.frombuffer(
            trailer, "<i8", 4
        ).tolist()
        self._stream = stream
        self._escapes_at = 8 * n_words
        tables = self._section(
            8 * n_words + 4 * n_escapes, "<i8", 0, 3 * (n_offsets + n_documents)
        )
        self._offsets, self._documents = np.split(tables.reshape(-1, 3), [n_offsets])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, reading only the blocks that contain them."""
        lower = self._offsets[self._offsets[:, 0].searchsorted(start, "right") - 1]
        upper = self._offsets[self._offsets[:, 0].searchsorted(stop)]
        words = self._section(0, "<u8", lower[1], upper[1])
        escapes = self._section(self._escapes_at, "<u4", lower[2], upper[2])
        return decode(words, escapes)[start - lower[0] : stop - lower[0]]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the file's documents in order, in batches of bounded size."""
        doc_ids, is_null, counts = self._documents.T
        starts = counts.cumsum() - counts
        split_indices = np.flatnonzero(np.diff(starts // _CHUNK_IDS)) + 1
        for rows in np.split(np.arange(len(counts)), split_indices):
            start = starts[rows[0]]
            ends = starts[rows] + counts[rows]
            ids = np.split(
                self.ids(start, ends[-1]).astype(ID_TYPE, copy=False), ends[:-1] - start
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[rows], mask=is_null[rows] == 1),
                    "start": base_offset + starts[rows],
                    "n_tokens": counts[rows],
                    "ids": pa.array(
                        [token_ids.tobytes() for token_ids in ids], pa.binary()
                    ),
                }
            )

    def _section(self, offset: int, dtype: str, start: int, stop: int) -> np.ndarray:
        size = np.dtype(dtype).itemsize
        return np.frombuffer(
            self._stream.read_at(size * (stop - start), offset + size * start), dtype
        )


def _write_token_file(
    stream: pa.NativeFile,
    batches: Iterator[tuple[pa.Array, pa.Array]],
    target_tokens: int,
) -> int:
    """Write (doc ids, token ids) batches until reaching ``target_tokens``; return the token count."""
    escapes = []
    blocks = [np.zeros((1, 3), np.int64)]
    documents = []
    n_tokens = 0
    for doc_ids, encoded in batches:
        ids = np.frombuffer(b"".join(encoded.to_pylist()), ID_TYPE)
        for start in range(0, len(ids), _CHUNK_IDS):
            packed = encode(ids[start : start + _CHUNK_IDS])
            stream.write(packed.words.astype("<u8").tobytes())
            escapes.append(packed.escapes)
            blocks.append(packed.blocks)
        counts = pc.binary_length(encoded).to_numpy() // ID_TYPE.itemsize
        documents.append(
            np.column_stack([doc_ids.fill_null(0), doc_ids.is_null(), counts])
        )
        n_tokens += len(ids)
        if n_tokens >= target_tokens:
            break

    offsets = np.concatenate(blocks).cumsum(axis=0)
    documents = np.concatenate(documents)
    stream.write(np.concatenate(escapes).astype("<u4").tobytes())
    for section in (
        offsets,
        documents,
        [*offsets[-1, 1:], len(offsets), len(documents)],
    ):
        stream.write(np.asarray(section, "<i8").tobytes())
    stream.write(MAGIC)
    return n_tokens
