"""Find connected components by iterative graph contraction.

Each iteration ranks the nodes by a newly seeded hash, merges each node into its lowest-ranked
candidate, and continues on the contracted graph. Using only neighbours as candidates would shrink
any graph, including long chains, by a constant fraction per iteration (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Here a node's candidates are all nodes
reachable from it within one chunk of a task's edges, which shrinks the graph even faster.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from roadtoll.operators.skew import find_hot_keys, salted_join
from roadtoll.storage import release, stash

# Number of edges a task holds in memory at a time (about 200 MB including working arrays).
CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Return each ``node`` with its component's smallest node (``component``) and ``size``."""
    labels = find_component_representatives(edges, chunk_size)
    component_stats = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(labels, component_stats, ["leader"]).drop("leader")


def find_component_representatives(
    edges: DataFrame, chunk_size: int = CHUNK_EDGES
) -> DataFrame:
    """Map each ``node`` to the representative (``leader``) of its connected component.

    ``edges`` must have two non-null bigint columns. Direction, duplicates and self-loops don't
    matter. Each iteration is materialized to shared storage, so losing an executor requires
    recomputing at most one iteration.
    """
    edges = stash(edges.toDF("a", "b"), "edges")
    mappings = []
    while True:
        mapping = stash(
            _choose_representatives(edges, len(mappings), chunk_size), "merged_nodes"
        )
        mappings.append(mapping)
        if mapping.where("disputed").isEmpty():
            break
        contracted = stash(_contract(edges, mapping.select("node", "leader")), "edges")
        release(edges)
        edges = contracted
    release(edges)

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        final_leaders = labels.selectExpr("node AS leader", "leader AS last")
        resolved = salted_join(previous_mapping, final_leaders, ["leader"], "left")
        resolved = stash(
            resolved.selectExpr("node", "coalesce(last, leader) AS leader"), "labels"
        )
        release(previous_mapping, labels)
        labels = resolved
    return labels.select("node", "leader")


def _choose_representatives(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Choose each node's ``leader`` and flag conflicts between chunks as ``disputed``.

    The algorithm has converged when there are no conflicts.
    """
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        # Repartition round-robin to avoid skew from high-degree nodes or duplicate edges.
        ranked_edges.repartition(max(n_partitions, edges.count() // chunk_size + 1))
        .mapInArrow(
            _make_representative_finder(chunk_size), "node bigint, leader bigint"
        )
        .groupBy("node")
        .agg(
            expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"),
            expr("min(leader) < max(leader) AS disputed"),
        )
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace edge endpoints with their representatives, dropping self-loops and duplicates."""
    hot_keys = {endpoint: find_hot_keys(edges, [endpoint]) for endpoint in ("a", "b")}
    for endpoint in ("a", "b"):
        edges = salted_join(
            edges,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            [endpoint],
            hot=hot_keys[endpoint],
        )
    return (
        edges.where("leader_a != leader_b")
        .selectExpr(
            "greatest(leader_a, leader_b) AS a", "least(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def _make_representative_finder(chunk_size: int) -> Callable[[Iterator], Iterator]:
    """Build a self-contained ``mapInArrow`` function, so executors don't need this package."""

    def find_representatives(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        nodes, first_indices, endpoint_indices = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.r_[rank_a, rank_b][first_indices], kind="stable")
        nodes = nodes[rank_order]
        left, right = np.split(np.argsort(rank_order)[endpoint_indices], 2)
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        return pa.record_batch({"node": nodes, "leader": nodes[parent]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                chunk.append(batch.slice(offset, chunk_size))
                if sum(map(len, chunk)) >= chunk_size:
                    yield find_representatives(chunk)
                    chunk = []
        if chunk:
            yield find_representatives(chunk)

    return process_partition
