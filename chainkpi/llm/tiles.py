"""Pairwise comparison within arbitrarily large groups, with bounded task size and without shuffling pairs.

A large group is split into blocks. A tile is either one block compared with itself, or two blocks compared
with each other. Members are shuffled to their tiles, and pairs are generated only in task memory.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.llm.batches import offsets_to_parent_indices, rebatch_by_group
from chainkpi.operators.joins import salted_join
from chainkpi.session import StageFn

WITHIN, LEFT, RIGHT = range(3)

# Takes a batch of complete tiles and their offsets; returns the first row index of each row's connected component.
Linker = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

# The second pass replicates members once per block of their group, so its blocks are larger by this factor.
_SECOND_PASS_FACTOR = 16


def assign_tile(group: Column, block: Column, other_block: Column) -> list[Column]:
    """Return the ``tile`` and ``role`` columns for comparing a member of `block` with `other_block`."""
    tile = F.xxhash64(
        group, F.least(block, other_block), F.greatest(block, other_block)
    )
    role = (
        F.when(block == other_block, WITHIN)
        .when(block < other_block, LEFT)
        .otherwise(RIGHT)
    )
    return [tile.alias("tile"), role.alias("role")]


def map_tiles(
    tiled: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete tiles, with each tile's rows sorted by role."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            func(batch, offsets)
            for batch, offsets in rebatch_by_group(batches, ["tile"])
        )

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "role")
        .mapInArrow(process_partition, schema)
    )


def pairs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's pairs exactly once, in chunks with at most one pair per left row."""
    roles = batch["role"].to_numpy()
    tile_indices = offsets_to_parent_indices(offsets)
    left_indices = np.arange(len(roles))
    right_counts = np.add.reduceat(roles == RIGHT, offsets[:-1])
    pair_counts = np.select(
        [roles == WITHIN, roles == LEFT],
        [offsets[tile_indices + 1] - left_indices - 1, right_counts[tile_indices]],
    )
    right_starts = offsets[tile_indices + 1] - pair_counts
    for step in range(pair_counts.max()):
        left_indices = left_indices[pair_counts[left_indices] > step]
        yield left_indices, right_starts[left_indices] + (
            left_indices + step
        ) % pair_counts[left_indices]


def find_spanning_edges(
    members: DataFrame,
    join_features: Callable[[DataFrame], DataFrame],
    linker: Linker,
    block_weight: int,
    stage: StageFn,
) -> DataFrame:
    """Return edges ``a, b`` that give the same connected components as running `linker` on each full group.

    `members` has ``group``, ``node``, a ``weight`` of at least 1, and a ``rank``; the lowest-ranked member is
    the group's hub. `join_features` joins the columns that the linker needs onto rows with a ``node`` column.

    The first pass compares each block with itself and with the hub. This takes linear time and resolves all
    single-block groups and all groups of exact duplicates, however large. Members connected to their hub need
    no further comparison with each other, so a second pass compares only the unlinked members (``is_stray``)
    with their entire group.
    """
    hub = F.min(F.struct("rank", "node"))["node"].alias("hub")
    size_aggs = _block_count(F.lit(True), block_weight).alias("blocks"), F.count(
        "*"
    ).alias("size")
    group_stats = members.groupBy("group").agg(hub, *size_aggs)
    members = _join_group_stats(
        members, group_stats.filter("size > 1").drop("size"), stage
    )
    block_ids = F.expr(
        "IF(node = hub, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    assignments = members.withColumn("block", F.explode(block_ids))
    assignments = assignments.select(
        "group",
        "node",
        "hub",
        "weight",
        (F.col("blocks") > 1).alias("is_cut"),
        *_tile_columns("block")
    )

    def link_to_hubs(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        roots = linker(batch, offsets)
        nodes = batch["node"].to_numpy()
        is_unlinked = ~np.isin(roots, roots[nodes == batch["hub"].to_numpy()])
        flagged = batch.select(["group", "node", "weight", "is_cut"]).append_column(
            "is_stray", pa.array(is_unlinked)
        )
        keep_mask = (nodes != nodes[roots]) | batch["is_cut"].to_numpy(
            zero_copy_only=False
        )
        return flagged.append_column("leader", pa.array(nodes[roots])).filter(keep_mask)

    def build_edges(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        roots = linker(batch, offsets)
        nodes = batch["node"].to_numpy()
        return pa.record_batch({"a": nodes, "b": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    schema = "group bigint, node bigint, weight double, is_cut boolean, is_stray boolean, leader bigint"
    first_pass = stage(map_tiles(join_features(assignments), link_to_hubs, schema))
    edges = first_pass.filter("node <> leader").selectExpr("node AS a", "leader AS b")
    if not first_pass.filter("is_cut AND is_stray").isEmpty():
        assignments = _assign_unlinked_to_tiles(
            first_pass.filter("is_cut"), block_weight * _SECOND_PASS_FACTOR, stage
        )
        edges = edges.union(
            map_tiles(join_features(assignments), build_edges, "a bigint, b bigint")
        )
    return edges.distinct()


def _assign_unlinked_to_tiles(
    first_pass: DataFrame, block_weight: int, stage: StageFn
) -> DataFrame:
    """Put unlinked members in their group's first blocks, and create tiles only for pairs involving those blocks."""
    members = first_pass.select("group", "node", "weight", "is_stray").distinct()
    is_unlinked = F.col("is_stray")
    block_counts = _block_count(is_unlinked, block_weight).alias(
        "strays"
    ), _block_count(~is_unlinked, block_weight).alias("others")
    members = _join_group_stats(
        members, members.groupBy("group").agg(*block_counts).filter("strays > 0"), stage
    )
    members = members.selectExpr(
        "group",
        "node",
        "IF(is_stray, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), others)) AS block",
        "explode(sequence(0, IF(is_stray, strays + others, strays) - 1)) AS partner",
    )
    return members.select("node", *_tile_columns("partner"))


def _join_group_stats(
    members: DataFrame, group_stats: DataFrame, stage: StageFn
) -> DataFrame:
    """Inner join `members` with `group_stats`, salting the key to spread large groups across tasks."""
    return salted_join(members, stage(group_stats), ["group"], "inner", ["node"], stage)


def _tile_columns(other_block_col: str) -> list[Column]:
    return assign_tile(F.col("group"), F.col("block"), F.col(other_block_col))


def _block_count(condition: Column, block_weight: int) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.least("weight", F.lit(block_weight))).otherwise(0))
        / block_weight
    )
