"""Read numbered lines from text files that may be larger than memory or still being written."""

from collections.abc import Collection
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)

from kerbflow.folder import Folder
from kerbflow.operators.frames import materialize_and_broadcast_if_small
from kerbflow.session import checkpoint, configure

# The reader strips the byte order mark, so line lengths may sum to this much below the file size.
_BYTE_ORDER_MARK_BYTES = 3
_COMPRESSED_FILE_PATTERN = r"\.(?:gz|bz2|zstd?|lz4|snappy|deflate)$"


class TextFolder:
    """Reads the text files currently under a folder. As usual in Spark, hidden files are skipped.

    ``file_name`` is the path relative to the folder, and ``file_id`` is a hash of the full path.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.root = Folder(spark, path)

    def files(self) -> DataFrame:
        """List each file's ``file_name``, ``file_size`` and ``file_id`` without reading it."""
        return self._load("binaryFile").select(
            *self._file(), _file_id().alias("file_id")
        )

    def lines(self, file_ids: Collection[int]) -> DataFrame:
        """Read the given files as ``file_name``, ``file_size``, ``line_number`` and ``line_text``.

        Only a line feed terminates a line, so an unterminated last line is left for a later call.
        Large files are read in blocks, and the 1-based line numbers come from per-block counts.
        """
        # A path-only filter is pushed down to the file listing, so other files are never opened.
        file_filter = expr(f"file_id IN ({', '.join(map(str, [*file_ids, 'NULL']))})")
        # Checkpoint the rows, because the ordering IDs within a block are only valid for this scan.
        lines = checkpoint(
            self._load("text", lineSep="\n")
            .select(
                *self._file(),
                _file_id().alias("file_id"),
                col("_metadata.file_block_start").alias("block"),
                col("value").alias("line_text"),
            )
            .filter(file_filter)
            .withColumn("order", monotonically_increasing_id())
        )
        file_window = Window.partitionBy("file_name")
        unread_bytes = col("file_size") - F.sum("bytes").over(file_window)
        is_complete = unread_bytes.isin(0, _BYTE_ORDER_MARK_BYTES) | col(
            "file_name"
        ).rlike(_COMPRESSED_FILE_PATTERN)
        block_offsets = (
            lines.groupBy("file_name", "file_size", "block")
            .agg(
                count("*").alias("lines"),
                F.max("order").alias("last"),
                F.sum(octet_length("line_text") + 1).alias("bytes"),
            )
            .select(
                "file_name",
                "block",
                (F.sum("lines").over(file_window.orderBy("block")) - col("last")).alias(
                    "shift"
                ),
                (F.sum("lines").over(file_window) - (~is_complete).cast("int")).alias(
                    "whole_lines"
                ),
            )
        )
        return (
            lines.join(
                materialize_and_broadcast_if_small(block_offsets),
                ["file_name", "block"],
            )
            .withColumn("line_number", col("order") + col("shift"))
            .filter(col("line_number") <= col("whole_lines"))
            .select("file_name", "file_size", "line_number", "line_text")
        )

    def _load(self, format: str, **options: str) -> DataFrame:
        return self.spark.read.load(
            self.root.path, format, recursiveFileLookup=True, **options
        )

    def _file(self) -> list[Column]:
        depth = urlsplit(self.root.uri).path.rstrip("/").count("/")
        root_prefix_pattern = f"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/"
        encoded_path = regexp_replace("_metadata.file_path", root_prefix_pattern, "")
        # Escape "+", which is literal in a path but which url_decode would turn into a space.
        file_name = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return [
            file_name.alias("file_name"),
            col("_metadata.file_size").alias("file_size"),
        ]


def _file_id() -> Column:
    return xxhash64("_metadata.file_path")
