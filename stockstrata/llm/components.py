"""Connected components by randomised contraction, after Bögeholz, Brand and Todor (2020).

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. The hash is reseeded per iteration, so the graph shrinks by a constant fraction
regardless of its topology, and even a long chain converges in O(log n) iterations.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstrata.operators.lookup import lookup
from stockstrata.storage.staging import materialize, staged

_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, labelled by a representative node.

    ``edges`` has the long columns ``a`` and ``b`` and is treated as undirected. Duplicate edges,
    self-loops and edges with a null endpoint are ignored. Each iteration is staged in the shared
    directory.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(staged(deduplicate_edges(edges)))
        labels = edges.select(
            F.col("a").alias("node"), F.col("b").alias("component")
        ).limit(0)
        parent_maps = []
        while n_edges := edges.count():
            n_partitions = n_edges // _EDGES_PER_TASK + 1
            parents = stack.enter_context(
                staged(_select_parents(edges, len(parent_maps)).coalesce(n_partitions))
            )
            edges = stack.enter_context(
                staged(_contract_edges(edges, parents).coalesce(n_partitions))
            )
            parent_maps.append(parents)
        for parents in reversed(parent_maps):
            joined = lookup(
                parents, labels.withColumnRenamed("node", "parent"), ["parent"]
            )
            labels = joined.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        return materialize(labels)


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges, excluding self-loops, with the smaller node as ``a``."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("parent"),
        F.least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(F.min_by("parent", "draw").alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup(edges, parents.withColumnRenamed("node", endpoint), [endpoint])
        edges = edges.drop(endpoint).withColumnRenamed("parent", endpoint)
    return deduplicate_edges(edges)
