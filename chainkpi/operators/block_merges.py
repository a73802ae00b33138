"""Merge a batch of block messages into the Ethereum block table, reading only the affected daily partitions."""

from collections.abc import Callable
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame

from chainkpi.operators import blocks
from chainkpi.operators.keyed import upsert
from chainkpi.operators.merges import get_key_bounds, read_within_bounds
from chainkpi.session import StageFn, run_concurrently, side_by_side
from chainkpi.sources.tables import ARRIVAL_COL, ETH_BLOCKS, Table
from chainkpi.sources.warehouse import Warehouse

# Every block message, and every imported row replaced by a message. Records which block owns each timestamp.
BLOCK_HISTORY = Table("eth_block_history", ETH_BLOCKS.schema, key=("ts", ARRIVAL_COL))
# Index from block number to every timestamp it has appeared with, in the history or in the block table.
BLOCK_SECONDS = Table(
    "eth_block_seconds",
    "identifier bigint, ts timestamp",
    key=("identifier", "ts"),
    tracks_arrival=False,
)
BLOCK_TABLES = (ETH_BLOCKS, BLOCK_HISTORY, BLOCK_SECONDS)


class BlockMergePlan(NamedTuple):
    """The result of `plan_block_merge`. Call `remember` last, because it marks the batch as processed."""

    refused: DataFrame
    pardoned: (
        DataFrame | None
    )  # Previously rejected messages that a message with an earlier arrival has made valid.
    write: Callable[[], None]
    remember: Callable[[], None]


def plan_block_merge(
    warehouse: Warehouse, candidates: DataFrame, stage: StageFn
) -> BlockMergePlan:
    """Resolve the related rows with and without the staged `candidates`, and plan to apply the difference.

    Applying only the difference prevents rows removed by compaction from being restored from the history.
    """
    candidates, is_first_merge = candidates.select(
        *BLOCK_HISTORY.stored_types
    ), not warehouse.has(BLOCK_SECONDS)
    existing = (
        warehouse.stored_rows(ETH_BLOCKS)
        if is_first_merge
        else _read_related_rows(warehouse, candidates)
    )
    existing = stage(
        candidates.limit(0).unionByName(existing, allowMissingColumns=True)
    )
    owners = stage(blocks.owners_before_and_after(existing, candidates))
    messages = (
        existing.filter(f"{ARRIVAL_COL} IS NOT NULL").unionByName(candidates).distinct()
    )

    def compute_changes() -> tuple[DataFrame, list[str], bool]:
        changes = stage(blocks.changed_blocks(owners))
        summary_exprs = (
            f"collect_set({ETH_BLOCKS.partition})",
            f"any(sign < 0 AND {ARRIVAL_COL} IS NULL)",
        )
        return changes, *changes.selectExpr(*summary_exprs).first()

    def find_rejections() -> tuple[DataFrame, DataFrame | None]:
        rejections = stage(blocks.find_rejected_messages(messages, owners, stage))
        now_valid = rejections.filter("NOT stands")
        return rejections.filter("stands"), (
            None if is_first_merge or now_valid.isEmpty() else now_valid
        )

    (changed, affected_partitions, replaces_imports), (rejected, reinstated) = (
        run_concurrently(warehouse.spark, call, [compute_changes, find_rejections])
    )
    removed = changed.filter("sign < 0").drop("sign")
    added = changed.filter("sign > 0").drop("sign")

    def write() -> None:
        with side_by_side(warehouse.spark) as submit:
            index_future = submit(update_index)
            if replaces_imports:
                warehouse.append(
                    BLOCK_HISTORY,
                    removed.filter(f"{ARRIVAL_COL} IS NULL"),
                    affected_partitions,
                )
            if is_first_merge:
                # Wait for the index: until it exists, a retry assumes that the table is unmodified.
                index_future.result()
            if affected_partitions:
                retained = warehouse.stored_rows(
                    ETH_BLOCKS, affected_partitions
                ).subtract(removed)
                warehouse.replace(
                    ETH_BLOCKS,
                    upsert(retained, added, ETH_BLOCKS.key),
                    affected_partitions,
                )

    def update_index() -> None:
        if is_first_merge:
            warehouse.replace(
                BLOCK_SECONDS, _block_index_rows(existing.unionByName(candidates))
            )
        else:
            index_blocks(warehouse, candidates)

    return BlockMergePlan(
        rejected,
        reinstated,
        write,
        remember=lambda: warehouse.append(BLOCK_HISTORY, candidates.distinct()),
    )


def index_blocks(warehouse: Warehouse, df: DataFrame) -> None:
    """Add `df` to the block number index if it exists. The first merge builds the index for the whole table."""
    if warehouse.has(BLOCK_SECONDS):
        warehouse.append(BLOCK_SECONDS, _block_index_rows(df))


def _block_index_rows(df: DataFrame) -> DataFrame:
    return df.select(*BLOCK_SECONDS.columns).dropna().distinct()


def _read_related_rows(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Read the existing rows that `incoming` can affect, and the rows needed to resolve them.

    Incoming rows affect their own blocks and any blocks that share their timestamps. Resolving those
    blocks requires all rows for every timestamp they have appeared with.
    """

    def read_at_timestamps(timestamps: DataFrame) -> DataFrame:
        bounds = get_key_bounds(ETH_BLOCKS, timestamps)
        imported = read_within_bounds(warehouse, ETH_BLOCKS, bounds).filter(
            f"{ARRIVAL_COL} IS NULL"
        )
        existing = read_within_bounds(warehouse, BLOCK_HISTORY, bounds).unionByName(
            imported, allowMissingColumns=True
        )
        return existing.join(timestamps, "ts", "left_semi")

    block_numbers = (
        read_at_timestamps(incoming.select("ts"))
        .select("identifier")
        .union(incoming.select("identifier"))
        .dropna()
    )
    index_rows = read_within_bounds(
        warehouse, BLOCK_SECONDS, get_key_bounds(BLOCK_SECONDS, block_numbers)
    )
    return read_at_timestamps(
        index_rows.join(block_numbers, "identifier", "left_semi")
        .select("ts")
        .union(incoming.select("ts"))
    )
