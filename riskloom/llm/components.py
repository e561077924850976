"""Distributed connected components for graphs with 64-bit node ids that do not fit on one machine.

Each iteration points every node at its smallest neighbour, compresses paths and rewires the remaining edges to their
endpoints' parents (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019).
The edge count never grows. Tasks also run union-find within their partition to reduce the number of iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.lookup import join_many_to_one
from riskloom.runtime import workspace
from riskloom.runtime.measured import SizedTable

EDGE_SCHEMA = "node long, parent long"
_BATCHES_PER_MERGE = 100


class UnionFind:
    """Vectorised union-find over the distinct values of an array; the root of a set is its smallest value."""

    def __init__(self, values: np.ndarray):
        self._nodes, self._node_at = np.unique(values, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of values at indices ``left`` and ``right`` of the input array."""
        left = self._root[self._node_at[left]]
        right = self._root[self._node_at[right]]
        while (left != right).any():
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def links(self) -> pa.RecordBatch:
        """Return one edge from each non-root node to its root."""
        non_roots = np.flatnonzero(self._root != np.arange(len(self._root)))
        return pa.record_batch(
            {
                "node": self._nodes[non_roots],
                "parent": self._nodes[self._root[non_roots]],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` holds undirected edges in the columns ``node`` and ``parent``. Self-loops and duplicates are allowed.
    """
    while True:
        edges = workspace.materialize(
            edges.distinct().mapInArrow(_merge_locally, EDGE_SCHEMA), "links"
        )
        min_parents = SizedTable.materialize(
            edges.groupBy("node").agg(F.min("parent").alias("lowest")), "lowest"
        )
        child_edges = join_many_to_one(
            edges, min_parents, ["node"], spread_by="parent"
        ).selectExpr("node AS child", "lowest AS child_lowest", "parent AS node")
        rewired_edges = join_many_to_one(
            child_edges, min_parents, ["node"], spread_by="child"
        ).selectExpr(
            "if(node = child_lowest, child, child_lowest) AS one_end",
            "coalesce(lowest, node) AS other_end",
            "node != child_lowest OR lowest IS NOT NULL AS moved",
        )
        if not rewired_edges.filter("moved").count():
            return min_parents.rows.withColumnRenamed("lowest", "root")
        edges = rewired_edges.selectExpr(
            "greatest(one_end, other_end) AS node",
            "least(one_end, other_end) AS parent",
        )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered_batches := list(islice(batches, _BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(buffered_batches)
        union_find = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        )
        union_find.unite(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
        yield union_find.links()
