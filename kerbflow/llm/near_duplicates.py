"""Near-duplicate detection using Order MinHash, verified by banded alignment.

Two texts *match* if both the Jaccard similarity of their occurrence-labelled word shingles and
their word-level edit similarity meet the threshold. A text with reordered passages passes the
first check but not the second. A *cluster* is a connected component of the match graph.

Identical texts are treated as one node. Texts that share a sketch bucket are candidates. These
steps connect every matching candidate pair without an all-pairs comparison of each bucket:

1. Verify each bucket member against the bucket's most central text.
2. If a small bucket still spans multiple clusters, verify its cross-cluster pairs.
3. If a large bucket still spans multiple clusters, select pairs with an exact prefix filter.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from kerbflow.llm.corpus import (
    digest,
    elementwise_udf,
    select_texts,
    unwrap_rows,
    wrap_rows,
)
from kerbflow.llm.order_minhash import (
    WORD_TYPE,
    banded_edit_distance,
    hash_words,
    hash_shingles,
    generate_permutations,
    compute_sketch,
)
from kerbflow.operators.components import connected_components, with_components
from kerbflow.operators.frames import materialize_and_broadcast_if_small
from kerbflow.session import checkpoint


@dataclass(frozen=True)
class OrderMinHash:
    """Match criteria and candidate generation settings for near-duplicate detection.

    Long texts with similarity s and the same ordering share a given bucket with probability
    ``s ** minima``. Shorter texts collide less often, so they get extra buckets that guarantee full
    recall. The defaults find every match among texts of up to 123 words. For pairs exactly at the
    threshold, the false negative rate is 1 in 10,000 just above that length and 1 in 14,000 for
    long texts. ``small_bucket`` only selects between two exact strategies for resolving a bucket.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 5
    buckets: int = 24
    seed: int = 0
    small_bucket: int = 6

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def shingles(self, words: bytes) -> np.ndarray:
        """Compute occurrence-labelled shingle hashes from serialised word hashes."""
        return hash_shingles(np.frombuffer(words, WORD_TYPE), self.shingle_words)

    def keys(self, text: str, permutations: np.ndarray) -> np.ndarray:
        """Return a text's bucket keys: its sketch, plus its smallest shingle hashes if it is short.

        At most ``max_unshared`` of a text's shingles are missing from a matching text, so their
        smallest shared shingle is among the ``max_unshared + 1`` smallest of each. A text is short
        if adding those keys at most doubles its bucket count.
        """
        shingles = self.shingles(hash_words(text).tobytes())
        keys = compute_sketch(shingles, permutations, self.minima)
        max_unshared = int((1 - self.ratio) * len(shingles))
        if max_unshared >= self.buckets:
            return keys
        return np.append(keys, np.sort(shingles)[: max_unshared + 1].view(np.int64))

    def links(self, words_a: bytes, words_b: bytes) -> bool:
        """Return whether two texts, given as serialised word hashes, are near-duplicates."""
        a = self.shingles(words_a)
        b = self.shingles(words_b)
        ratio = self.ratio
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        if not overlap or overlap < ratio * (len(a) + len(b) - overlap):
            return False
        a = np.frombuffer(words_a, WORD_TYPE)
        b = np.frombuffer(words_b, WORD_TYPE)
        return (
            banded_edit_distance(a, b, int((1 - ratio) * max(len(a), len(b))))
            is not None
        )


DEFAULT_METHOD = OrderMinHash()


def cluster_near_duplicates(
    documents: DataFrame, method: OrderMinHash = DEFAULT_METHOD
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` for each row.

    Null and empty texts are treated as identical; a text without words matches only its exact
    duplicates. Texts are compared in full regardless of length. Duplicate rows and rows with null
    ids are all counted; a cluster with only null ids has a null ``class_id``. Other columns are
    ignored, and empty input gives an empty result.
    """
    sketches = _compute_sketches(documents, method)
    clustered = sketches.join(
        _cluster_texts(documents, sketches, method), "digest", "left"
    )
    return clustered.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = DEFAULT_METHOD
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, unchanged and once even if duplicated.

    Edge cases are handled as in :func:`cluster_near_duplicates`.
    """
    sketches = _compute_sketches(documents, method)
    clusters = checkpoint(
        _cluster_texts(documents, sketches, method).drop("class_size")
    )
    is_representative = col("leads") & col("doc_id").eqNullSafe(col("class_id"))
    duplicate_keys = (
        sketches.groupBy("digest", "doc_id").count().filter(col("count") > 1)
    )
    ties = checkpoint(
        duplicate_keys.join(clusters, "digest")
        .filter(is_representative)
        .select(*clusters.columns)
    )

    rows = wrap_rows(documents).select("doc_id", "row", digest().alias("digest"))
    cluster_lookup = clusters.join(
        ties.select("digest", lit(True).alias("tied")), "digest", "left"
    )
    retained_rows = rows.join(
        materialize_and_broadcast_if_small(cluster_lookup), "digest", "left"
    ).filter(col("leads").isNull() | (is_representative & col("tied").isNull()))
    if ties.isEmpty():
        return unwrap_rows(retained_rows)
    # Only duplicated representative rows need to be shuffled for deduplication.
    tied_rows = rows.join(materialize_and_broadcast_if_small(ties), "digest").filter(
        is_representative
    )
    return unwrap_rows(retained_rows).union(
        unwrap_rows(tied_rows.dropDuplicates(["digest"]))
    )


def _compute_sketches(documents: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``buckets`` for each row."""
    if not 0 < method.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    permutations = generate_permutations(method.buckets, method.seed)
    bucket_keys_udf = elementwise_udf(
        lambda text: method.keys(text, permutations), "array<bigint>"
    )
    sketches = select_texts(documents).withColumns(
        {"digest": digest(), "buckets": bucket_keys_udf("text")}
    )
    return checkpoint(sketches.drop("text"))


def _cluster_texts(
    documents: DataFrame, sketches: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``digest``, ``class_id``, ``class_size`` and ``leads`` for multi-row clusters."""
    # Node ids are only read from the checkpoint, so task retries cannot change them.
    nodes = checkpoint(
        sketches.groupBy("digest", "buckets")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = _find_shared_buckets(nodes)
    candidates = nodes.select("node", "digest").join(members, "node", "left_semi")
    hash_words_udf = elementwise_udf(lambda text: hash_words(text).tobytes(), "binary")
    words = checkpoint(
        select_texts(documents)
        .withColumn("digest", digest())
        .join(materialize_and_broadcast_if_small(candidates), "digest")
        .select("node", hash_words_udf("text").alias("words"))
        .distinct()
    )
    edges = _verified(_generate_star_pairs(members), words, method)
    unresolved_members = _find_unresolved_buckets(with_components(members, edges))
    is_small = col("size") <= method.small_bucket
    large_bucket_nodes = (
        unresolved_members.filter(~is_small).select("node", "component").distinct()
    )
    remaining_pairs = _generate_cross_cluster_pairs(
        unresolved_members.filter(is_small)
    ).union(
        _generate_prefix_filter_pairs(large_bucket_nodes.join(words, "node"), method)
    )
    edges = edges.union(_verified(remaining_pairs.distinct(), words, method))

    node_components = nodes.drop("buckets").join(
        connected_components(edges), "node", "left"
    )
    clustered_nodes = checkpoint(
        node_components.filter(
            col("component").isNotNull() | (col("copies") > 1)
        ).withColumn("component", coalesce("component", "node"))
    )
    sort_key = struct(col("first_id").isNull(), "first_id", "digest")
    clusters = clustered_nodes.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        min_by("node", sort_key).alias("leader"),
    )
    is_representative = (col("node") == col("leader")).alias("leads")
    return clustered_nodes.join(checkpoint(clusters), "component").select(
        "digest", "class_id", "class_size", is_representative
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``size``, ``node`` and ``first_id`` for buckets with multiple texts."""
    members = nodes.select("node", "first_id", explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return checkpoint(
        members.join(materialize_and_broadcast_if_small(bucket_sizes), "bucket")
    )


def _generate_star_pairs(members: DataFrame) -> DataFrame:
    """Pair each member ``a`` with its bucket's centre ``b``.

    The text with the largest total bucket size is closest to its group's original, so it matches
    the most members. It is also the centre of most of the group's buckets, so many pairs repeat.
    """
    centrality = checkpoint(members.groupBy("node").agg(F.sum("size").alias("company")))
    centre = min_by("node", struct(-col("company"), "first_id", "node"))
    centres = members.join(centrality, "node").groupBy("bucket").agg(centre.alias("b"))
    pairs = members.join(checkpoint(centres), "bucket").select(
        col("node").alias("a"), "b"
    )
    return pairs.filter(col("a") != col("b")).distinct()


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters and contain unverified pairs."""
    members = checkpoint(members.filter(col("size") > 2).drop("first_id"))
    bucket_status = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("open")
    )
    return checkpoint(
        members.join(checkpoint(bucket_status.filter("open")), "bucket", "left_semi")
    )


def _generate_cross_cluster_pairs(members: DataFrame) -> DataFrame:
    left = members.select(
        "bucket", col("node").alias("a"), col("component").alias("class_a")
    )
    right = members.select(
        "bucket", col("node").alias("b"), col("component").alias("class_b")
    )
    return (
        left.join(right, "bucket")
        .filter(col("class_a") < col("class_b"))
        .select("a", "b")
    )


def _generate_prefix_filter_pairs(
    large_bucket_nodes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return all cross-cluster pairs whose Jaccard similarity could meet the threshold.

    Each text's shingles are ordered by ascending frequency. The overlap of two texts cannot exceed
    either one's suffix starting at their first shared shingle. This gives ``reach``, the maximum
    size of a matching text for which a given shingle is the first shared one. Common boilerplate
    sorts last and is pruned.
    """
    numerator, denominator = method.ratio.as_integer_ratio()
    shingles_udf = elementwise_udf(
        lambda words: method.shingles(words).view(np.int64), "array<bigint>"
    )
    shingles = large_bucket_nodes.withColumn("all", shingles_udf("words")).select(
        "node",
        "component",
        size("all").cast("bigint").alias("n"),
        explode("all").alias("shingle"),
    )
    shared_shingles = materialize_and_broadcast_if_small(
        shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    suffix_length = row_number().over(frequency_window).cast("bigint")
    prefixes = checkpoint(
        shingles.join(shared_shingles, "shingle")
        .withColumn(
            "reach",
            floor(suffix_length * (denominator + numerator) / numerator) - col("n"),
        )
        .filter(col("reach") * denominator >= col("n") * numerator)
        .drop("count")
    )

    def rename_for_join(df: DataFrame, side: str) -> DataFrame:
        renames = {column: f"{column}_{side}" for column in ("component", "n", "reach")}
        return df.withColumnsRenamed({"node": side, **renames})

    # Aggregate by cluster and text size before the self-join to avoid pairing within large clusters.
    prefix_groups = checkpoint(
        prefixes.groupBy("shingle", "component", "n").agg(F.max("reach").alias("reach"))
    )
    group_pairs = (
        rename_for_join(prefix_groups.filter(col("reach") >= col("n")), "a")
        .join(rename_for_join(prefix_groups, "b"), "shingle")
        .filter("component_a != component_b and n_b <= reach_a and n_a <= reach_b")
        .filter("n_a < n_b or (n_a = n_b and component_a < component_b)")
        .drop("reach_a", "reach_b")
    )
    return (
        group_pairs.join(
            rename_for_join(prefixes, "a"), ["shingle", "component_a", "n_a"]
        )
        .join(rename_for_join(prefixes, "b"), ["shingle", "component_b", "n_b"])
        .filter("n_b <= reach_a and n_a <= reach_b")
        .select("a", "b")
    )


def _verified(pairs: DataFrame, words: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the matching pairs. Centres join last so AQE can detect and split skew by byte size."""
    pairs_with_words = pairs.join(words.toDF("a", "words_a"), "a").join(
        words.toDF("b", "words_b"), "b"
    )
    checked_pairs = pairs_with_words.withColumn(
        "linked", elementwise_udf(method.links, "boolean")("words_a", "words_b")
    )
    return checkpoint(checked_pairs.filter("linked").select("a", "b"))
