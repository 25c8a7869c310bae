"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its local edges, each node is assigned the
minimum-rank root that any task found for it, and the edges are relabelled with those roots. Ranks are
hashes reseeded on each iteration, so even a long sorted chain shrinks by a constant factor: the number
of iterations is logarithmic and each is cheaper than the last.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import pickle_module_by_value
from starloom.storage.folders import materialize

pickle_module_by_value(__name__)

# Number of Arrow batches of edges merged at a time, which bounds memory use per task.
BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` and its ``component``, given edges in the bigint columns ``a`` and ``b``.

    A component's id is the id of one of its nodes. Edges are never grouped by node, so high-degree
    nodes don't become a bottleneck.
    """
    root_mappings: list[DataFrame] = []
    remaining = materialize(_canonicalize_edges(edges, "a", "b"), "edges")
    while not root_mappings or not remaining.isEmpty():
        merge = partial(
            _merge_edges, seed=len(root_mappings), batches_per_merge=BATCHES_PER_MERGE
        )
        local_roots = remaining.mapInArrow(
            merge, "node bigint, root bigint, rank bigint"
        )
        roots = materialize(
            local_roots.groupBy("node").agg(
                F.min_by("root", "rank").alias("component")
            ),
            "roots",
        )
        root_mappings.append(roots)
        contracted = remaining.join(roots.toDF("a", "root_a"), "a").join(
            roots.toDF("b", "root_b"), "b"
        )
        remaining = materialize(
            _canonicalize_edges(contracted, "root_a", "root_b"), "edges"
        )

    components = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = mapping.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops, order the endpoints so that ``a < b`` and deduplicate the edges."""
    endpoints = F.least(src_col, dst_col).alias("a"), F.greatest(
        src_col, dst_col
    ).alias("b")
    return edges.where(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _merge_edges(
    batches: Iterator[pa.RecordBatch], seed: int, batches_per_merge: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum-rank node of its component within each chunk of edges."""
    for chunk in batched(batches, batches_per_merge):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        ranks, first_indices, node_indices = np.unique(
            _ranks(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = _min_component_labels(*np.split(node_indices, 2), len(nodes))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _ranks(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit ids without collisions, using the SplitMix64 constants."""
    mixed = nodes.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))).astype(np.int64)


def _min_component_labels(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Label each node in ``range(count)`` with the smallest node in its component, given the edges ``a``-``b``."""
    parents = np.arange(count)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[a] != parents[b]
        a, b = parents[a[unmerged]], parents[b[unmerged]]
    return parents
