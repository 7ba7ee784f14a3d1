"""Find links by pairwise comparison within groups of any size, and compute their connected components."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrays import offsets_to_segment_ids, run_offsets, rebatch_by_key
from churnlens.llm.corpus import materialize_for_join
from churnlens.session import get_parallelism
from churnlens.sources.scratch import materialize_with_stats

# Takes a batch of node payloads and returns a predicate that tests which pairs of row indices are linked.
LinkPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]
# Maps nodes to new ``(group, node, active)`` rows. Any two that must be linked share a group in which one is active.
RegroupFn = Callable[[DataFrame], DataFrame]

# A group is considered skewed if it has more than this many blocks outside its largest component.
SKEWED_GROUP_BLOCKS = 8

_EDGES_SCHEMA = "node long, parent long"


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: LinkPredicateFactory,
    block_load: int,
    regroup: RegroupFn,
) -> DataFrame:
    """Return ``(node, component)`` for each node that the predicate links to another member of one of its groups.

    ``members(group, node, load)`` and ``payloads(node, ...)`` must be materialized. Each group is split into blocks of
    about ``block_load``. A task compares two blocks at a time and emits a spanning forest instead of all linked pairs.

    The first pass compares every block with the group's first block, which is enough to connect a large cluster of
    near-duplicates. The second pass compares nodes outside the group's largest component with all remaining nodes, so
    no link between components is missed. That is quadratic for skewed groups, so their nodes are compared within the
    groups returned by ``regroup`` instead.
    """
    n_blocks = F.ceil(F.sum("load") / block_load).alias("blocks")
    large_groups = materialize_for_join(
        members.groupBy("group").agg(n_blocks).filter("blocks > 1")
    )
    assignments = members.join(large_groups, "group", "left").fillna({"blocks": 1})
    assignments = assignments.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    first_pass = assignments.withColumns({"leading": F.lit(1), "known": F.col("node")})
    components = connected_components(
        _compare_blocks(first_pass, payloads, make_predicate)
    )
    if large_groups.isEmpty():
        return components

    remaining = assignments.filter("block > 0").join(components, "node", "left")
    remaining = materialize_with_stats(
        remaining.select(
            "group", "node", "load", F.coalesce("component", "node").alias("known")
        )
    )
    remaining, block_plan = _regroup_skewed_groups(
        remaining.withColumn("party", F.col("known")), block_load, regroup
    )
    member_hash = F.xxhash64("node", "group")
    core_block = F.when(
        F.col("party").eqNullSafe(F.col("core")),
        F.col("leading") + F.pmod(member_hash, "core_blocks"),
    )
    second_pass = remaining.join(block_plan, "group").withColumns(
        {
            "block": core_block.otherwise(F.pmod(member_hash, "leading")),
            "blocks": F.col("leading") + F.col("core_blocks"),
        }
    )
    return connected_components(
        _compare_blocks(second_pass, payloads, make_predicate).union(components)
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges(node, parent)``. A component's ID is its smallest node.

    The large-star/small-star algorithm (Kiveris et al., 2014) takes logarithmically many rounds and never collects a
    high-degree node's edges in one task. Before each round, the edges are split into partitions of about
    ``edges_per_task`` and contracted locally, which saves many rounds.
    """
    while True:
        edges = materialize_with_stats(edges)
        n_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        rebalanced = edges.hint("rebalance", "parent").coalesce(n_partitions)
        edges = materialize_with_stats(
            rebalanced.mapInArrow(
                partial(_contract_edges, limit=2 * edges_per_task), _EDGES_SCHEMA
            )
        )
        by_node = edges.union(edges.select("parent", "parent")).groupBy("node")
        nodes = materialize_with_stats(
            by_node.agg(
                F.min("parent").alias("component"), F.max("parent").alias("rival")
            ).coalesce(n_partitions)
        )
        if nodes.filter("component != rival").isEmpty():
            return nodes.drop("rival")
        grandparents = nodes.select(F.col("node").alias("parent"), "component")
        reparented = materialize_with_stats(
            edges.join(grandparents, "parent").select(
                "node", F.col("component").alias("parent")
            )
        )
        min_parents = materialize_with_stats(
            reparented.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        edges = (
            reparented.join(min_parents, "node")
            .select("parent", "lowest")
            .union(min_parents)
            .toDF("node", "parent")
        )
        edges = edges.filter("node != parent").distinct()


def _plan_group_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Plan the blocks of each group that has more than one ``party`` value.

    The largest party is the ``core`` and gets ``core_blocks`` blocks; the others share ``leading`` blocks. Members with
    the same ``party`` need no comparison because they are either already connected or all inactive.
    """
    party_loads = members.groupBy("group", "party").agg(F.sum("load").alias("load"))
    block_plan = party_loads.groupBy("group").agg(
        F.max(F.struct("load", "party")).getField("party").alias("core"),
        F.ceil(F.max("load") / block_load).alias("core_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_load).alias("leading"),
        F.sum("load").alias("group_load"),
    )
    return materialize_for_join(block_plan.filter("leading > 0"))


def _estimate_shuffle_load(block_plan: DataFrame) -> float:
    """Estimate the load shuffled when every member is compared with each of its group's leading blocks."""
    return block_plan.agg(
        F.zeroifnull(F.sum(F.col("group_load").cast("double") * F.col("leading")))
    ).first()[0]


def _regroup_skewed_groups(
    members: DataFrame, block_load: int, regroup: RegroupFn
) -> tuple[DataFrame, DataFrame]:
    """Regroup skewed groups if that reduces shuffle load, and return the members with their `_plan_group_blocks` plan."""
    block_plan = _plan_group_blocks(members, block_load)
    skewed_groups = block_plan.filter(F.col("leading") > SKEWED_GROUP_BLOCKS)
    if skewed_groups.isEmpty():
        return members, block_plan
    skewed_nodes = materialize_with_stats(
        members.join(skewed_groups, "group", "left_semi").drop("group").distinct()
    )
    regrouped = regroup(skewed_nodes.select("node")).join(skewed_nodes, "node")
    regrouped = materialize_with_stats(
        regrouped.withColumn("party", F.when(F.col("active"), F.col("known"))).drop(
            "active"
        )
    )
    if _estimate_shuffle_load(
        _plan_group_blocks(regrouped, block_load)
    ) >= _estimate_shuffle_load(skewed_groups):
        return members, block_plan
    members = members.join(skewed_groups, "group", "left_anti").unionByName(regrouped)
    return members, _plan_group_blocks(members, block_load)


def _compare_blocks(
    assignments: DataFrame, payloads: DataFrame, make_predicate: LinkPredicateFactory
) -> DataFrame:
    """Compare each group's first ``leading`` blocks with all its ``blocks`` and return spanning edges for the links."""
    block = F.col("block")
    other_block = F.col("other")
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(block < F.col("leading"), F.col("blocks")).otherwise(F.col("leading"))
        - 1,
    )
    replicated = assignments.join(payloads, "node").withColumn(
        "other", F.explode(paired_blocks)
    )
    tile = F.xxhash64(
        "group", F.least(block, other_block), F.greatest(block, other_block)
    ).alias("tile")
    tiles = replicated.select(
        tile,
        F.signum(block - other_block).cast("byte").alias("side"),
        "known",
        *payloads.columns,
    )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield _spanning_edges(batch, make_predicate(batch))

    return (
        tiles.repartition(get_parallelism(tiles), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_partition, _EDGES_SCHEMA)
    )


def _spanning_edges(
    batch: pa.RecordBatch, are_linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    """Build a spanning forest by comparing rows 1, 2, 3, ... apart in all tiles at once, skipping connected pairs."""
    nodes, node_indices = np.unique(batch["known"].to_numpy(), return_inverse=True)
    offsets = run_offsets(batch["tile"].to_numpy())
    side = batch["side"].to_numpy()
    rows_to_tile_end = offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(
        len(batch)
    )
    roots = np.arange(len(nodes))
    left = np.arange(len(batch))
    for distance in range(1, rows_to_tile_end.max()):
        left = left[rows_to_tile_end[left] > distance]
        right = left + distance
        pair_starts = left[
            (roots[node_indices[left]] != roots[node_indices[right]])
            & (side[left] * side[right] <= 0)
        ]
        pair_starts = (
            pair_starts[are_linked(pair_starts, pair_starts + distance)]
            if len(pair_starts)
            else pair_starts
        )
        roots = _union_trees(
            roots, node_indices[pair_starts], node_indices[pair_starts + distance]
        )
    return _forest_edges(nodes, roots)


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    def build_forest(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.stack(pa.concat_batches(buffered).columns), return_inverse=True
        )
        return _forest_edges(
            nodes, _union_trees(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= limit:
            yield build_forest(buffered)
            buffered = []
    if buffered:
        yield build_forest(buffered)


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs of trees in a fully path-compressed union-find forest. Each tree's root is its smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _forest_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    children = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"node": nodes[children], "parent": nodes[roots[children]]})
