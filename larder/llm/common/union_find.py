"""Distributed union-find.

Each task runs a local union-find on its edges to build a forest of stars. The forests are then
merged iteratively: edges are partitioned by node so that one task unions all of a node's parents,
and a join repoints every node to its grandparent (pointer jumping). Only that join has a hot key,
the root of a large component, and Spark's skew join handling splits it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common.batches import columns_to_numpy, rebatch_by_key
from larder.toolkit.relational import skew_join
from larder.toolkit.scratch import IterationCheckpointer


def union_find(input_edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Map each ``node`` to its component's ``root`` (minimum id), given edges ``a`` to ``b``.

    Root nodes are omitted. Each task holds about ``edges_per_task`` edges in memory at a time.
    """

    def find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "node", 2 * edges_per_task):
            yield pa.record_batch(
                [*find_local_roots(*columns_to_numpy(table, "node", "root"))],
                ["node", "root"],
            )

    def find_partition_roots(df: DataFrame) -> DataFrame:
        return df.select("node", "root").mapInArrow(
            find_batch_roots, "node long, root long"
        )

    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(input_edges.selectExpr("a AS node", "b AS root"))
    num_edges = edges.count()
    while (num_tasks := math.ceil(num_edges / edges_per_task)) > 1:
        by_node = (
            find_partition_roots(edges)
            .repartition(num_tasks, "node")
            .sortWithinPartitions("node")
        )
        forests = checkpointer.advance(find_partition_roots(by_node))
        parents = forests.groupBy("node").agg(F.min("root")).toDF("root", "above")
        with_grandparents = skew_join(forests, parents, ["root"], "left")
        edges = checkpointer.advance(
            with_grandparents.selectExpr(
                "node", "coalesce(above, root) AS root", "above"
            )
        )
        num_edges, num_nodes, num_updated = edges.selectExpr(
            "count(*)", "count(DISTINCT node)", "count(above)"
        ).first()
        if num_edges == num_nodes and not num_updated:
            return edges.drop("above")
    return checkpointer.advance(find_partition_roots(edges.coalesce(1)))


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on in-memory edges and return the non-root nodes and their roots."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent, (left, right) = np.arange(len(nodes)), np.split(endpoints, 2)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[children], nodes[parent[children]]
