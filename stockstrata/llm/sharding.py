"""Co-locate linked documents in equal-sized shards using balanced label propagation.

The method follows Ugander and Backstrom (2013). Linked documents are initially assigned
round-robin. In each round, a document requests the shard with its highest total link weight, and
quotas grant as many requests as shard capacity allows. If one document would leave the shard that
its neighbour is moving to, one of the two moves is deferred, so every move reduces the edge cut
weight. Unlinked documents then fill the remaining capacity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.llm import corpus
from stockstrata.llm.shuffling import with_position
from stockstrata.operators.lookup import lookup
from stockstrata.storage.staging import materialize, staged

SHARDS = 16
MAX_ROUNDS = 10

_GAIN_TIERS = 32


class Move(NamedTuple):
    """A move type: from ``shard`` to ``target``, with a gain of roughly ``2**tier``."""

    tier: int
    shard: int
    target: int


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int = SHARDS,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Shard row counts differ by at most one, so a group larger than a shard is split. Every row is
    assigned regardless of its text. Rows with null or duplicate ids are treated as unlinked. Ties
    are broken deterministically by hash.

    Each round is staged in the shared directory. Only the request count per move type is collected
    to the driver: at most 65 rows for each pair of shards.

    Args:
        docs: DataFrame with a ``doc_id`` column.
        links: Edges with document ids ``a`` and ``b`` and a ``weight``. Weights of duplicate links
            are summed. Self-links, links to unknown ids and links without a positive weight are
            ignored.
        n_shards: Number of output shards.
        max_rounds: Maximum number of label propagation rounds.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    capacities = _compute_shard_capacities(docs.count(), n_shards)
    with ExitStack() as stack:
        edges = stack.enter_context(staged(_build_edges(docs, links)))
        nodes = with_position(edges.select("node").distinct(), [], ["node"])
        initial_shard = (F.col("position") % n_shards).alias("shard")
        labels = stack.enter_context(staged(nodes.select("node", initial_shard)))
        loads = _compute_shard_capacities(labels.count(), n_shards)
        for round_index in range(max_rounds):
            proposals = stack.enter_context(
                staged(_propose_moves(edges, labels, round_index))
            )
            if proposals.isEmpty():
                break
            requests = stack.enter_context(
                staged(_drop_conflicting_moves(proposals, edges))
            )
            counts = requests.groupBy(*Move._fields).count().collect()
            quotas, loads = grant_moves(
                {Move(*move_fields): n for *move_fields, n in counts}, loads, capacities
            )
            if not quotas:
                break
            labels = stack.enter_context(staged(_apply_moves(labels, requests, quotas)))
        return _assign_slots(docs, materialize(labels), loads, capacities)


def grant_moves(
    request_counts: Mapping[Move, int], loads: Sequence[int], capacities: Sequence[int]
) -> tuple[dict[Move, int], list[int]]:
    """Return the quota for each move type and the resulting shard loads.

    Shard pairs first swap equal numbers of documents, which needs no spare capacity. Remaining
    requests are granted until the target is full. Both passes prioritize the highest gains.
    """
    flows = Counter()
    quotas = Counter()
    loads = list(loads)
    for move, count in request_counts.items():
        flows[move.shard, move.target] += count
    swaps = {pair: min(count, flows[pair[::-1]]) for pair, count in flows.items()}
    moves_by_gain = sorted(request_counts, reverse=True)
    for move in moves_by_gain:
        quotas[move] = min(request_counts[move], swaps[move.shard, move.target])
        swaps[move.shard, move.target] -= quotas[move]
    for move in moves_by_gain:
        extra_quota = min(
            request_counts[move] - quotas[move],
            capacities[move.target] - loads[move.target],
        )
        quotas[move] += extra_quota
        loads[move.shard] -= extra_quota
        loads[move.target] += extra_quota
    return dict(+quotas), loads


def build_group_links(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the lowest ``doc_id`` with the same non-null ``group_col`` value.

    Link weights sum to 1 per group, so large groups cannot dominate small ones.
    """
    members = docs.select(F.col("doc_id").alias("a"), F.col(group_col).alias("group"))
    groups = members.groupBy("group").agg(
        F.min("a").alias("b"), F.count("a").alias("members")
    )
    links = lookup(members, groups.where(F.col("members") > 1), ["group"], how="inner")
    weight = (1 / (F.col("members") - 1)).alias("weight")
    return links.where(F.col("a") != F.col("b")).select("a", "b", weight)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report shard assignments that balance row counts and co-locate identical texts."""
    content = corpus.or_empty("text").cast("binary")
    docs = materialize(
        corpus.read_table(spark, corpus_dir, "documents").select(
            "doc_id",
            (F.octet_length(content).cast("long") + 1).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.unhex(F.sha2(content, 256)).alias("text_sha256"),
        )
    )
    return assign_shards(docs, build_group_links(docs, "text_sha256")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _node_column() -> Column:
    return F.col("doc_id").cast("long").alias("node")


def _compute_shard_capacities(n_rows: int, n_shards: int) -> list[int]:
    return [len(range(shard, n_rows, n_shards)) for shard in range(n_shards)]


def _build_edges(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Return valid links in both directions, with decimal weights so sums are order-independent."""
    unique_nodes = (
        docs.groupBy(_node_column()).count().where(F.col("count") == 1).select("node")
    )
    column_types = {"a": "long", "b": "long", "weight": "decimal(28, 15)"}
    links = links.select(
        *(F.col(name).cast(dtype) for name, dtype in column_types.items())
    )
    links = links.where((F.col("a") != F.col("b")) & (F.col("weight") > 0))
    for endpoint in "ab":
        links = lookup(links, unique_nodes.toDF(endpoint), [endpoint], how="inner")
    directed_edges = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return links.select(F.inline(F.array(*directed_edges)), "weight")


def _propose_moves(edges: DataFrame, labels: DataFrame, round_index: int) -> DataFrame:
    """Propose a move for each node with more edge weight to another shard than to its own.

    ``urge`` is the move's priority: highest gain relative to total weight, then lowest degree.
    """
    labelled_edges = lookup(edges, labels.toDF("neighbour", "target"), ["neighbour"])
    by_target = labelled_edges.groupBy("node", "target")
    target_weights = by_target.agg(
        F.sum("weight").alias("pull"), F.count("*").alias("n")
    )
    target_weight = F.col("pull")
    tiebreaker = F.xxhash64(F.lit(round_index), "node", "target")
    internal_weight = F.when(
        F.col("target") == F.col("shard"), target_weight
    ).otherwise(0)
    by_node = lookup(target_weights, labels, ["node"]).groupBy("node", "shard")
    best_targets = by_node.agg(
        F.max_by("target", F.struct(target_weight, tiebreaker)).alias("target"),
        (F.max(target_weight) - F.max(internal_weight)).alias("gain"),
        F.sum(target_weight).alias("weight"),
        F.sum("n").alias("degree"),
    )
    gain = F.col("gain").cast("double")
    tier = F.least(
        F.greatest(F.floor(F.log2(gain)), F.lit(-_GAIN_TIERS)), F.lit(_GAIN_TIERS)
    )
    priority = F.struct(gain / F.col("weight"), -F.col("degree"), tiebreaker)
    proposals = best_targets.where(gain > 0)
    return proposals.select(
        "node", "shard", "target", tier.alias("tier"), priority.alias("urge")
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop the lower-priority move when a node would leave the shard its neighbour is moving to."""
    for endpoint, alias in (("node", "own"), ("neighbour", "other")):
        endpoint_moves = proposals.select(
            F.col("node").alias(endpoint), F.struct("*").alias(alias)
        )
        edges = lookup(edges, endpoint_moves, [endpoint], how="inner")
    node_move = F.col("own")
    neighbour_move = F.col("other")
    is_conflict = (node_move["target"] == neighbour_move["shard"]) | (
        node_move["shard"] == neighbour_move["target"]
    )
    deferred_nodes = (
        edges.where(is_conflict & (node_move["urge"] < neighbour_move["urge"]))
        .select("node")
        .distinct()
    )
    return proposals.join(deferred_nodes, "node", "left_anti").drop("urge")


def _apply_moves(
    labels: DataFrame, requests: DataFrame, quotas: Mapping[Move, int]
) -> DataFrame:
    quota_table = pa.Table.from_pylist(
        [move._asdict() | {"quota": n} for move, n in quotas.items()]
    )
    requests_with_quota = lookup(
        requests,
        labels.sparkSession.createDataFrame(quota_table),
        Move._fields,
        how="inner",
    )
    granted = with_position(requests_with_quota, Move._fields, ["node"]).where(
        "position < quota"
    )
    moves = labels.join(granted.select("node", "target"), "node", "left")
    return moves.select("node", F.coalesce("target", "shard").alias("shard"))


def _assign_slots(
    docs: DataFrame, labels: DataFrame, loads: Sequence[int], capacities: Sequence[int]
) -> DataFrame:
    """Number linked rows within each shard, then fill the remaining slots with unlinked rows."""
    rows = docs.select(F.struct("*").alias("row"), _node_column())
    rows = lookup(rows, labels, ["node"]).fillna(-1, "shard")
    rows = rows.withColumn("content", F.xxhash64(F.to_json("row")))
    rows = with_position(rows, ["shard"], ["node", "content"])

    cumulative_free_slots = list(
        accumulate(capacity - load for capacity, load in zip(capacities, loads))
    )
    position = F.col("position")
    is_linked = F.col("shard") >= 0
    fallback_shard = F.size(
        F.filter(F.lit(cumulative_free_slots), lambda bound: bound <= position)
    )
    slot_offsets = F.lit(
        [capacity - bound for capacity, bound in zip(capacities, cumulative_free_slots)]
    )
    return corpus.unpack_rows(
        rows,
        shard=F.when(is_linked, F.col("shard").cast("int")).otherwise(fallback_shard),
        slot=F.when(is_linked, position).otherwise(
            position + slot_offsets[fallback_shard]
        ),
    )
