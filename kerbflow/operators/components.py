"""Connected components of a graph given as a DataFrame of edges."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from kerbflow.session import checkpoint

TASK_EDGES_SETTING = "spark.kerbflow.components.edgesPerTask"
DEFAULT_TASK_EDGES = 250_000

_LABELS_SCHEMA = "node bigint, component bigint"


def assign_node_ids(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``node``, a stable id that increases monotonically with ``order_by``.

    Spatial ordering gives neighbours close ids, improving locality in :func:`connected_components`.
    """
    # Checkpoint because sorting scans its input twice and the ids must be stable across task retries.
    numbered = (
        checkpoint(df)
        .orderBy(*order_by)
        .withColumn("node", monotonically_increasing_id())
    )
    return checkpoint(numbered)


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label for each ``node``. Isolated nodes are labelled with their own id."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges`` (``a``, ``b``), ignoring self-loops.

    A component is labelled with its minimum node id. Edges are range-partitioned by node, with a
    fixed number per task, and each task contracts its subgraph. Nodes that appear in multiple
    partitions link the local components into a much smaller graph, which is solved recursively.
    Paths of any length take a few such rounds rather than one per edge.
    """
    spark = edges.sparkSession
    edges_per_task = int(spark.conf.get(TASK_EDGES_SETTING, str(DEFAULT_TASK_EDGES)))
    edges = checkpoint(edges.select("a", "b").filter(col("a") != col("b")))
    n_partitions = math.ceil(edges.count() / edges_per_task)
    if n_partitions <= 1:
        return checkpoint(edges.coalesce(1).mapInArrow(_contract_edges, _LABELS_SCHEMA))

    reversed_edges = edges.select(col("b").alias("a"), col("a").alias("b"))
    partitioned_edges = edges.union(reversed_edges).repartitionByRange(
        n_partitions, "a", "b"
    )
    local_labels = checkpoint(
        partitioned_edges.mapInArrow(_contract_edges, _LABELS_SCHEMA)
    )
    min_labels = checkpoint(
        local_labels.groupBy("node").agg(F.min("component").alias("home"))
    )
    contracted_edges = (
        local_labels.join(min_labels, "node")
        .select("component", "home")
        .distinct()
        .toDF("a", "b")
    )
    members = min_labels.select(col("node").alias("member"), col("home").alias("node"))
    labelled = with_components(members, contracted_edges).select(
        col("member").alias("node"), "component"
    )
    return checkpoint(labelled)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the minimum node id of its local connected component."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, indexes = np.unique(np.hstack(endpoints), return_inverse=True)
    a, b = indexes.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
