"""Distributed connected components using iterative, partition-local graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.llm.distributed import block_count, look_up
from ripplefeed.workspace import materialize

EDGES_PER_BLOCK = 500_000


def connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` of the undirected `edges` (`node`, `other`) with `component`, its smallest reachable node.

    Each iteration range-partitions the edges evenly, which splits high-degree nodes across partitions, and contracts
    each partition into star graphs. When a node has different roots in different partitions, those roots are connected
    to form the next iteration's graph. Path lengths shrink geometrically, and every iteration is materialized.
    """
    label_stack = []
    edges = materialize(edges)
    while (edge_count := edges.count()) or not label_stack:
        symmetric_edges = edges.select("node", "other").union(
            edges.select("other", "node")
        )
        n_blocks = block_count(2 * edge_count, links_per_block)
        partitioned = (
            symmetric_edges.repartitionByRange(n_blocks, "node", "other")
            if n_blocks > 1
            else symmetric_edges.coalesce(1)
        )
        star_edges = materialize(
            partitioned.mapInArrow(_contract_to_star_edges, "node long, component long")
        )
        if n_blocks == 1:
            label_stack.append(star_edges)
            break
        label_stack.append(
            materialize(
                star_edges.groupBy("node").agg(F.min("component").alias("component"))
            )
        )
        root_edges = (
            star_edges.withColumnRenamed("component", "other")
            .join(label_stack[-1], "node")
            .filter("other != component")
        )
        edges = materialize(
            root_edges.select(F.col("component").alias("node"), "other").distinct()
        )

    components = label_stack.pop()
    for labels in reversed(label_stack):
        joined = look_up(
            labels,
            components.toDF("component", "centre"),
            ["component"],
            "node",
            "left",
        )
        components = joined.select(
            "node", F.coalesce("centre", "component").alias("component")
        )
    return components


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. On entry and exit, `roots` maps each index to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.array([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
