"""Group near-duplicates into connected components without enumerating all pairs in a component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from shelfmill.operators.components import connected_components
from shelfmill.operators.skew import skew_join
from shelfmill.sources.scratch import materialize

_MAX_LINKS_IN_MEMORY = 1 << 20


class UnionFind:
    """Vectorized union-find over ``range(size)``. ``root`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while (unmerged := self.root[a] != self.root[b]).any():
            a = self.root[a[unmerged]]
            b = self.root[b[unmerged]]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(compressed := self.root[self.root], self.root):
                self.root = compressed

    def links(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return a spanning forest of ``(a, b)`` edges from each node to its root. ``nodes`` maps indices to ids."""
        roots = nodes[self.root]
        return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def assign_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group``, the smallest ``node`` in each node's connected component under the ``(a, b)`` edges."""
    # Sort so that a retried task emits the same edges, as downstream tasks may already have read its first attempt.
    reduced = (
        edges.distinct()
        .sortWithinPartitions(*edges.columns)
        .mapInArrow(_spanning_links, "a bigint, b bigint")
    )
    grouped = skew_join(
        nodes, connected_components(reduced).toDF("node", "group"), ["node"], "left"
    )
    return materialize(grouped.withColumn("group", coalesce("group", "node")))


def assign_component_ids(grouped: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's ``group``."""
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(grouped, component_ids, ["group"])


def _spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress paths within a partition so that distributed connected components needs fewer iterations."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        num_edges = num_edges + len(batch)
        if num_edges >= _MAX_LINKS_IN_MEMORY:
            yield _build_star_links(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_links(pa.Table.from_batches(buffer))


def _build_star_links(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    uf = UnionFind(len(nodes))
    uf.unite(endpoints[: len(edges)], endpoints[len(edges) :])
    return uf.links(nodes)
