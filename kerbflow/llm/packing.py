"""Best-fit packing of documents into training sequences, with a lower bound for each partition.

Each partition is packed with best-fit decreasing, and dual feasible functions give a lower bound
on the number of sequences it needs. A partition that meets its bound is optimal and is left as is.
Partitions with an optimality gap are paired, and their partially filled sequences are repacked.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    row_number,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbflow.llm.corpus import batch_udf, origin, select_texts, unwrap_rows
from kerbflow.llm.tokens import END_ID, ID_TYPE, Vocabulary, count_ids
from kerbflow.operators.frames import materialize_and_broadcast_if_small
from kerbflow.session import checkpoint

CAPACITY = 4096
# Largest parameter k to try for the Fekete-Schepers rounding functions.
ROUNDING_STEPS = 20
# Partitions are paired within buckets of this size, so no single task has to rank them all.
PAIRING_RANGE = 1024

_PLACEMENT_COLUMNS = ("part", "bin", "offset", "n_bins", "bound")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Chunk, pack and assemble documents into training sequences of at most ``capacity`` tokens.

    Packing and repacking only need the lengths, so the token ids are joined back afterwards.
    """
    pieces = chunk_documents(documents, tokenizer_path, capacity, end_id)
    pieces = checkpoint(pieces.withColumn("number", monotonically_increasing_id()))
    placements = pack(pieces.drop("ids"), capacity).select(
        "number", "sequence_id", "offset"
    )
    return assemble_sequences(
        pieces.join(materialize_and_broadcast_if_small(placements), "number")
    )


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. ``end_id`` is appended to each
    document, so a null or empty text yields a single one-token piece. Only documents longer than
    ``capacity`` are split, into full pieces and a remainder. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    vocabulary = Vocabulary(documents.sparkSession, tokenizer_path)
    stride = capacity * ID_TYPE.itemsize

    def encode_and_chunk(batch):
        encoded = vocabulary.encode(batch, end_id).to_pylist()
        pieces = [
            [ids[i : i + stride] for i in range(0, len(ids), stride)] for ids in encoded
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    return (
        select_texts(documents)
        .select(
            "doc_id",
            batch_udf(encode_and_chunk, "array<binary>")("text").alias("pieces"),
        )
        .select("doc_id", posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("bigint") * capacity).alias("start"),
            count_ids().alias("length"),
            "ids",
        )
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_pieces: int = 25_000,
    exchanges: int = 4,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Also adds ``part``, ``part_sequences`` and ``part_bound``: the piece's partition, its sequence
    count and the lower bound on that count. Each task processes about ``partition_pieces`` rows,
    or twice that when repacking a pair. Up to ``exchanges`` repacking rounds are run, and they
    never increase the sequence count. Every row is packed, including duplicates and rows with null
    ids; empty input gives empty output. Fails if a length is null or outside 1 to ``capacity``.
    """
    length = col("length").cast("bigint")
    keyed = checkpoint(
        pieces.select(
            struct("*").alias("row"),
            when(length.between(1, capacity), length)
            .otherwise(
                raise_error(f"the length of a piece must be from 1 to {capacity}")
            )
            .alias("length"),
            xxhash64(coalesce("doc_id", monotonically_increasing_id()), "piece").alias(
                "lot"
            ),
            origin(),
        )
    )
    n_parts = max(1, math.ceil(keyed.count() / partition_pieces))
    keyed = _salt_duplicate_ids(keyed)
    bucketed = keyed.withColumns(
        {name: pmod("lot", lit(n_parts)) for name in _PLACEMENT_COLUMNS}
    )
    packed = checkpoint(
        bucketed.groupBy("part").applyInArrow(
            lambda part: _pack_partition(part, capacity), bucketed.schema
        )
    )

    finished_dfs = []
    for _ in range(min(exchanges, n_parts - 1)):
        pairs = checkpoint(_pair_partitions(packed))
        if pairs.isEmpty():
            break
        finished_dfs.append(packed.join(pairs, "part", "left_anti"))
        by_pair = packed.join(pairs, "part").groupBy("pair")
        packed = checkpoint(
            by_pair.applyInArrow(
                lambda pair: _repack_partition_pair(pair, capacity), bucketed.schema
            )
        )

    return unwrap_rows(
        reduce(DataFrame.unionByName, finished_dfs, packed),
        sequence_id=shiftleft("part", 32) + col("bin"),
        offset=col("offset"),
        part=col("part"),
        part_sequences=col("n_bins"),
        part_bound=col("bound"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, recording each document's position in ``pieces``."""
    pieces = collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    grouped = packed.groupBy("sequence_id").agg(sort_array(pieces).alias("all"))
    return grouped.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        transform("all", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the tightest bin that fits."""
    bins, n_bins = np.empty(len(lengths), np.int64), 0
    residuals = []
    bins_by_residual = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            bin_id = n_bins
            residual = capacity
            n_bins = n_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        bins[item] = bin_id
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual feasible function transforms lengths so that items that fit in a bin still do, so the
    transformed total also gives a bound. This takes the maximum over every combination of rounding
    function and threshold t, ignoring items under t and counting each item over ``capacity - t``
    as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    low = np.arange(capacity // 2 + 1)
    high = capacity + 1 - low
    dedicated_bins = len(lengths) - np.append(0, counts.cumsum())[high]
    dual_functions = [sizes] + [
        np.where(
            sizes * (k + 1) % capacity == 0,
            sizes * k,
            sizes * (k + 1) // capacity * capacity,
        )
        for k in range(1, ROUNDING_STEPS + 1)
    ]
    best_bound = 0
    for values in dual_functions:
        prefix_sums = np.append(0, (values * counts).cumsum())
        shared_bins = -((prefix_sums[low] - prefix_sums[high]) // values[capacity])
        best_bound = max(best_bound, int((dedicated_bins + shared_bins).max()))
    return best_bound


def _salt_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return ``row``, ``length`` and a unique hash key ``lot`` per piece, salting duplicate keys.

    Duplicates are numbered within their input partition, offset by the count in earlier partitions.
    This avoids ranking them all in one task and keeps the keys independent of input partitioning.
    """
    duplicate_keys = materialize_and_broadcast_if_small(
        df.groupBy("lot").count().filter("count > 1").select("lot")
    )
    if duplicate_keys.isEmpty():
        return df.drop("origin")
    duplicates = df.join(duplicate_keys, "lot", "left_semi")
    key_cols = ["lot", "length", "origin"]
    running_count = F.sum("count").over(
        Window.partitionBy("lot", "length").orderBy("origin")
    )
    offsets = (
        duplicates.groupBy(key_cols)
        .count()
        .select(*key_cols, (running_count - col("count")).alias("before"))
    )
    salt = col("before") + row_number().over(
        Window.partitionBy(key_cols).orderBy("origin")
    )
    salted = duplicates.join(offsets, key_cols).withColumn(
        "lot", xxhash64("lot", "length", salt)
    )
    unsalted = df.join(duplicate_keys, "lot", "left_anti")
    return unsalted.unionByName(salted.drop("before")).select("row", "length", "lot")


def _pair_partitions(packed: DataFrame) -> DataFrame:
    """Pair partitions above their lower bound, returning ``part`` and ``pair`` for those paired."""
    above_bound = packed.filter(col("n_bins") > col("bound")).select("part").distinct()
    pairing_window = Window.partitionBy(floor(col("part") / PAIRING_RANGE)).orderBy(
        "part"
    )
    ranked = above_bound.select(
        col("part").alias("pair"),
        lead("part").over(pairing_window).alias("partner"),
        row_number().over(pairing_window).alias("rank"),
    )
    pairs = ranked.filter((col("rank") % 2 == 1) & col("partner").isNotNull())
    return pairs.select(explode(array("pair", "partner")).alias("part"), "pair")


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by("lot")
    bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _build_placement_table(pieces, pieces["part"][0].as_py(), bins, capacity)


def _repack_partition_pair(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack the partially filled bins of two partitions together, then redistribute all bins.

    The fuller half goes to one partition, which is then usually optimal. This concentrates the free
    capacity in the other, where the next round can consolidate it and eliminate bins.
    """
    pieces = pieces.sort_by("lot")
    lengths = pieces["length"].to_numpy()
    parts = pieces["part"].to_numpy()
    bins = pieces["bin"].to_numpy() * 2 + (parts == parts.max())
    in_partial_bin = np.bincount(bins, lengths)[bins] < capacity
    repacked = best_fit_decreasing(lengths[in_partial_bin], capacity)
    if len(np.unique(repacked)) <= len(np.unique(bins[in_partial_bin])):
        bins[in_partial_bin] = bins.max() + 1 + repacked

    bins_by_fill = np.argsort(-np.bincount(bins, lengths), kind="stable")
    in_first_half = np.bincount(bins)[bins_by_fill].cumsum() <= len(bins) // 2
    in_fuller_bin = np.isin(bins, bins_by_fill[in_first_half])
    return pa.concat_tables(
        _build_placement_table(pieces.filter(mask), part, bins[mask], capacity)
        for part, mask in ((parts.min(), in_fuller_bin), (parts.max(), ~in_fuller_bin))
    )


def _build_placement_table(
    pieces: pa.Table, part: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Return a partition's pieces with bins and offsets, plus its bin count and lower bound."""
    used_bins, bins = np.unique(bins, return_inverse=True)
    order = np.argsort(bins, kind="stable")
    placements = pieces.select(["row", "length", "lot"]).take(order)
    bins = bins[order]
    lengths = placements["length"].to_numpy()
    prefix_sums = lengths.cumsum() - lengths
    offsets = prefix_sums - prefix_sums[np.searchsorted(bins, bins)]
    columns = (part, bins, offsets, len(used_bins), lower_bound(lengths, capacity))
    for name, values in zip(_PLACEMENT_COLUMNS, columns, strict=True):
        placements = placements.append_column(
            name, pa.array(np.zeros(len(bins), np.int64) + values)
        )
    return placements
