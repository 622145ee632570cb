"""Maximum inner product search (MIPS) with an LSH forest.

Each tree is a sorted array of long random-hyperplane hashes, so the vectors that share a prefix
with a query form a contiguous range. A search starts at the query's longest prefix match, then
ascends all trees in sync, shortening the prefix one bit at a time and scoring each new candidate.
It stops, possibly partway through a level, once a vector better than the current k-th result would
have been found with probability ``recall``. Easy queries therefore terminate early, and the recall
target holds regardless of data size or distribution.

Vectors are hash-partitioned by id into shards, each with its own forest. Queries are split into
blocks, and each block is searched against every shard. A task holds one shard and one block,
however similar the vectors are.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from kerbflow.session import checkpoint

HASH_BITS = 32

_CACHED_VALUES = 2**16
_SINGLE_EPSILON = 2.0**-23

# A search function takes the shard vectors, the query vectors, each query's own row index in the
# shard (or -1) and k. For each query it yields the candidate row indices and their inner products,
# accurate to single precision.
ScoredCandidates = tuple[np.ndarray, np.ndarray]
SearchFunction = Callable[
    [np.ndarray, np.ndarray, np.ndarray, int], Iterator[ScoredCandidates]
]


@dataclass(frozen=True)
class Tiling:
    """Approximate task sizes: indexed rows per shard, and maximum and minimum queries per block."""

    shard_rows: int = 65_536
    block_queries: int = 32_768
    least_block_queries: int = 1024

    def cut(self, n_rows: int, n_queries: int, cores: int) -> tuple[int, int]:
        """Return the number of shards and the number of query blocks.

        Every shard is replicated per block, so use only as many blocks as are needed to fit in
        memory or occupy idle cores. The block count does not affect the results.
        """
        n_shards = max(1, math.ceil(n_rows / self.shard_rows))
        n_parallel_blocks = math.ceil(
            min(cores / n_shards, n_queries / self.least_block_queries)
        )
        return n_shards, max(
            1, n_parallel_blocks, math.ceil(n_queries / self.block_queries)
        )


DEFAULT_TILING = Tiling()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    trees: int = 64,
    seed: int = 0,
    tiling: Tiling = DEFAULT_TILING,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has
    ``query_id``, ``rank``, ``vec_id`` and ``score``, the double-precision inner product. Ties are
    broken by the smaller id, and a query never matches its own id.

    Rows are dropped if the id is null, or the vector is null, all zeros, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Only vectors of the same dimension are compared. An empty input gives an empty result.
    """

    def search(shard: np.ndarray, block: np.ndarray, self_indices: np.ndarray, k: int):
        forest = LSHForest(shard, trees, seed)
        for query, query_keys, self_index in zip(
            block, forest.hash_queries(block), self_indices, strict=True
        ):
            yield forest.search(query, query_keys, self_index, k, recall)

    return _search_tiles(vectors, queries, k, tiling, search)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Return the exact top ``k`` by brute force, as ground truth for :func:`nearest_neighbours`."""

    def search(shard: np.ndarray, block: np.ndarray, self_indices: np.ndarray, k: int):
        indices = np.arange(len(shard))
        for query, self_index in zip(block, self_indices, strict=True):
            yield indices[indices != self_index], (shard @ query)[indices != self_index]

    return _search_tiles(vectors, queries, k, tiling, search)


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


class LSHForest:
    """An LSH forest for one shard, stored as a sorted array of packed (tree index, hash) keys."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        norms = np.linalg.norm(vectors, axis=1)
        self.longest = norms.max()
        self.scaled = (vectors / self.longest).astype(np.float32)
        shape = (trees, vectors.shape[1] + 1, HASH_BITS)
        self.planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        # An extra coordinate gives every vector unit norm, reducing MIPS to cosine similarity.
        keys = self._keys(self.scaled, np.sqrt(1 - (norms / self.longest) ** 2))
        order = np.argsort(keys, axis=1)
        self.keys = np.take_along_axis(keys, order, axis=1).ravel()
        self.rows = order.astype(np.int32).ravel()

    def hash_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's hash key for each tree."""
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return self._keys(unit_queries, np.zeros(len(queries))).T

    def search(
        self,
        query: np.ndarray,
        query_keys: np.ndarray,
        self_index: int,
        k: int,
        recall: float,
    ) -> ScoredCandidates:
        """Return candidate row indices and their single-precision inner products with ``query``."""
        low = high = self.keys.searchsorted(query_keys)
        adjacent_keys = self.keys.take([low - 1, low], mode="clip")
        min_suffix_bits = min(
            int((adjacent_keys ^ query_keys).min()).bit_length(), HASH_BITS
        )
        visited, scored = np.zeros((2, len(self.scaled) + 1), bool)
        visited[self_index] = scored[self_index] = True
        candidates = np.empty(0, np.int64)
        scores = np.empty(0)
        query_norm = np.linalg.norm(query)
        unit_query = (query / query_norm).astype(np.float32)
        for suffix_bits in range(min_suffix_bits, HASH_BITS + 1):
            n_active_trees = len(query_keys)
            if len(candidates) >= k:
                kth_cosine = float(np.partition(scores, -k)[-k])
                n_active_trees = _trees_to_ascend(
                    len(query_keys), HASH_BITS - suffix_bits, kth_cosine, recall
                )
            prefixes = query_keys >> suffix_bits << suffix_bits
            next_low, next_high = self.keys.searchsorted(
                [prefixes, prefixes + (1 << suffix_bits)]
            )
            next_low[n_active_trees:], next_high[n_active_trees:] = (
                low[n_active_trees:],
                high[n_active_trees:],
            )
            positions = _concat_ranges(
                np.append(next_low, high), np.append(low, next_high)
            )
            visited[self.rows.take(positions).astype(np.intp)] = True
            low, high = next_low, next_high
            new_candidates = np.flatnonzero(visited != scored)
            scored[:] = visited
            candidates = np.append(candidates, new_candidates)
            scores = np.append(scores, self._cosines(new_candidates, unit_query))
            if n_active_trees < len(query_keys):
                break
        return candidates, scores * (self.longest * query_norm)

    def _cosines(self, indices: np.ndarray, unit_query: np.ndarray) -> np.ndarray:
        """Compute cosine similarities in chunks small enough to fit in the CPU cache."""
        cosines = np.empty(len(indices), np.float32)
        chunk_size = max(1, _CACHED_VALUES // len(unit_query))
        for start in range(0, len(indices), chunk_size):
            cosines[start : start + chunk_size] = (
                self.scaled.take(indices[start : start + chunk_size], axis=0)
                @ unit_query
            )
        return cosines

    def _keys(self, vectors: np.ndarray, extra_coordinate: np.ndarray) -> np.ndarray:
        augmented = np.column_stack(
            [vectors.astype(np.float32), extra_coordinate.astype(np.float32)]
        )
        hashes = [
            np.packbits(augmented @ planes > 0).view(">u4") for planes in self.planes
        ]
        return (
            np.stack(hashes, dtype=np.int64)
            | np.arange(len(hashes))[:, None] << HASH_BITS
        )


def _trees_to_ascend(trees: int, depth: int, cosine: float, recall: float) -> int:
    """Return how many trees to probe at prefix length ``depth``, with the rest at ``depth + 1``.

    This is the smallest count that finds a vector of similarity ``cosine`` with probability
    ``recall``, or all trees if no count is sufficient.
    """
    p_bit_match = 1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi
    p_miss_short = 1 - p_bit_match**depth
    p_miss_long = 1 - p_bit_match ** (depth + 1)
    return bisect_left(
        range(trees),
        recall,
        key=lambda n: 1 - p_miss_short**n * p_miss_long ** (trees - n),
    )


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    lengths = stops - starts
    end_offsets = lengths.cumsum()
    return np.arange(end_offsets[-1]) + np.repeat(stops - end_offsets, lengths)


def _search_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tiling: Tiling,
    search: SearchFunction,
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = checkpoint(_prepare_vectors(vectors))
    queries = checkpoint(_prepare_vectors(queries))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards, n_blocks = tiling.cut(vectors.count(), queries.count(), cores)

    def hash_to_bucket(n_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        tiled = df.select("*", shard.alias("shard"), block.alias("block"))
        return tiled.withColumn("width", size("embedding")).groupBy(
            "shard", "block", "width"
        )

    candidates = (
        group_by_tile(vectors, hash_to_bucket(n_shards), explode_buckets(n_blocks))
        .cogroup(
            group_by_tile(queries, explode_buckets(n_shards), hash_to_bucket(n_blocks))
        )
        .applyInArrow(
            lambda shard, block: _search_tile(shard, block, k, search),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    df = df.select(col("vec_id").cast("bigint"), "embedding").filter(is_valid)
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, search: SearchFunction
) -> pa.Table:
    """Return the top ``k`` matches in one shard for each query in one block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        (ids, vectors), (query_ids, queries) = _to_ids_and_matrix(
            shard.sort_by("vec_id")
        ), _to_ids_and_matrix(block)
        self_indices = ids.searchsorted(query_ids)
        self_indices[ids.take(self_indices, mode="clip") != query_ids] = -1
        # Rescore in float64 every candidate that could be in the top k given float32 rounding.
        tolerance = 2 * (vectors.shape[1] + 2) * _SINGLE_EPSILON * np.abs(vectors).max()
        scored_candidates = search(vectors, queries, self_indices, k)
        for query_id, query, (indices, scores) in zip(
            query_ids, queries, scored_candidates, strict=True
        ):
            if len(indices) > k:
                indices = indices[
                    scores
                    >= np.partition(scores, -k)[-k] - tolerance * np.abs(query).sum()
                ]
            # Matmul rounding varies by position; a sequential sum gives equal vectors equal scores.
            scores = (vectors[indices] * query).cumsum(axis=1)[:, -1]
            top_k = np.lexsort((indices, -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
            )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)
