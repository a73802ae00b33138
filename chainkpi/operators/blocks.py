"""Conflict resolution for the Ethereum block table, which is keyed by timestamp but upserted by block number.

A timestamp is permanently owned by the block of the first row that has it, with imported rows ordered first.
A message whose timestamp is owned by another block is rejected. Each block's latest accepted message is
retained and replaces the block's imported rows. A null block number never matches another.

Input rows have the table's columns plus the arrival column, which is null for imported rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.operators.joins import lookup_join
from chainkpi.operators.keyed import first_per_key, last_per_key, union_all
from chainkpi.session import StageFn
from chainkpi.sources.tables import ARRIVAL_COL, ETH_BLOCKS

_COLUMNS = list(ETH_BLOCKS.stored_types)


def resolve_block_conflicts(df: DataFrame) -> DataFrame:
    """Return the rows to retain in the table: at most one per timestamp, regardless of delivery order."""
    return _select_retained_rows(resolve_timestamp_owners(df))


def resolve_timestamp_owners(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the owning block's latest row for each timestamp, with its first row's arrival as ``claimed_by``."""
    row_struct = f"struct({', '.join([ARRIVAL_COL, *ETH_BLOCKS.values])})"
    claims = df.groupBy(*group_cols, "ts", "identifier").agg(
        F.expr(f"min({row_struct}) AS first"), F.expr(f"max({row_struct}) AS last")
    )
    latest = claims.selectExpr(
        *group_cols,
        "ts",
        f"first.{ARRIVAL_COL} AS claimed_by",
        "nvl2(identifier, last, first) AS row",
    )
    return first_per_key(latest, [*group_cols, "ts"], ["claimed_by"]).select(
        *group_cols, "ts", "claimed_by", "row.*"
    )


def owners_before_and_after(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply `resolve_timestamp_owners` to `existing` alone (``sign`` -1) and combined with `incoming` (1)."""
    before_and_after = existing.selectExpr(*_COLUMNS, "explode(array(-1, 1)) AS sign")
    return resolve_timestamp_owners(
        before_and_after.unionByName(incoming.selectExpr(*_COLUMNS, "1 AS sign")),
        "sign",
    )


def changed_blocks(owners: DataFrame) -> DataFrame:
    """Return the rows to delete (``sign`` -1) and insert (1), given the output of `owners_before_and_after`."""
    return (
        _select_retained_rows(owners, "sign")
        .groupBy(*_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )


def find_rejected_messages(
    messages: DataFrame, owners: DataFrame, stage: StageFn
) -> DataFrame:
    """Return the `messages` whose timestamp is owned by another block according to `owners_before_and_after`.

    ``stands`` is true if the message is still rejected after the merge.
    """
    claims = owners.selectExpr("ts", "sign", "claimed_by", "identifier AS owner")
    is_accepted = f"{ARRIVAL_COL} <=> claimed_by OR coalesce(identifier = owner, false)"
    rejected = lookup_join(messages, claims, ["ts"], stage=stage).filter(
        f"NOT ({is_accepted})"
    )
    return rejected.groupBy(*messages.columns).agg(F.expr("max(sign) > 0 AS stands"))


def _select_retained_rows(owners: DataFrame, *group_cols: str) -> DataFrame:
    """Select each block's latest message, or all its imported rows if it has no message.

    Imported rows are joined rather than grouped so that Spark can split skewed partitions.
    """
    block_key = [*group_cols, "identifier"]
    with_identifier = owners.filter("identifier IS NOT NULL")
    messages = with_identifier.filter(f"{ARRIVAL_COL} IS NOT NULL")
    imported = with_identifier.filter(f"{ARRIVAL_COL} IS NULL")
    retained = [
        last_per_key(messages, block_key, [ARRIVAL_COL]),
        imported.join(messages.select(*block_key), block_key, "left_anti"),
    ]
    return union_all([owners.filter("identifier IS NULL"), *retained]).select(
        *group_cols, *_COLUMNS
    )
