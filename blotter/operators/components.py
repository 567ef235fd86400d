"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from blotter.sources.workspace import materialize_to_parquet


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return a `component` label for each `node` connected to another by an undirected edge (`a`, `b`).

    The label is one of the component's nodes. Each iteration contracts the graph twice. First, each task contracts its
    local edges into stars, `edges_per_task` at a time. Then each node merges into its star centre with the lowest hash
    across all tasks. This shrinks the graph by a constant factor regardless of topology, so long chains need few
    iterations, and a high-degree node's neighbours are reduced before the shuffle rather than collected. Iterates
    until no edges remain.
    """
    edges, merge_history = _distinct_edges(edges), []
    while True:
        stars = materialize_to_parquet(
            _contract_within_partitions(edges, len(merge_history), edges_per_task)
        )
        leader = min_by(
            "centre", struct(_priority("centre", len(merge_history)), "centre")
        )
        leaders = materialize_to_parquet(
            stars.groupBy("node").agg(leader.alias("leader"))
        )
        contracted_edges = stars.join(leaders.toDF("node", "a"), "node").join(
            leaders.toDF("centre", "b"), "centre"
        )
        edges = materialize_to_parquet(_distinct_edges(contracted_edges))
        num_edges = edges.count()
        if not num_edges:
            break
        merge_history.append(leaders)
        edges = edges.repartition(math.ceil(num_edges / edges_per_task))

    labels = leaders.toDF("node", "component")
    for leaders in reversed(merge_history):
        labelled_df = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labelled_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _priority(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _contract_within_partitions(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranked_df = edges.select(
        "a",
        "b",
        _priority("a", seed).alias("priority_a"),
        _priority("b", seed).alias("priority_b"),
    )
    return ranked_df.mapInArrow(
        partial(_contract_batches, at_once=edges_per_task),
        f"node {node_type}, centre {node_type}",
    )


def _contract_batches(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= at_once:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find: link each root to its lowest adjacent root and compress paths until no edge spans two trees."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    node_idx = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[node_idx] = np.concatenate([edges["priority_a"], edges["priority_b"]])
    priority_order = np.argsort(priority)
    nodes = endpoints.dictionary.take(priority_order)
    a, b = np.argsort(priority_order)[node_idx].reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        spans_trees = root[a] != root[b]
        a, b = root[a[spans_trees]], root[b[spans_trees]]
    return pa.record_batch({"node": nodes, "centre": nodes.take(root)})
