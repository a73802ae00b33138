"""Merge rows into warehouse tables, reading and rewriting only the affected partitions.

A merge is planned first and written later. Anything derived from the plan, such as log rows or totals, is
written before the table, so retrying a batch that failed at any point completes it without creating duplicates.
The caller must have exclusive write access to the tables from planning until the write completes.
"""

from collections.abc import Callable, Sequence
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.operators import keyed
from chainkpi.operators.keyed import COMMON_KEY, TARGET, union_all
from chainkpi.session import StageFn, run_concurrently
from chainkpi.sources.tables import ARRIVAL_COL, PARTITION_COL, Table
from chainkpi.sources.warehouse import Warehouse

MAX_BROADCAST_KEY_BYTES = 4 << 20
_BYTES_PER_KEY_ROW = 64


class InsertPlan(NamedTuple):
    """The changes computed by `plan_insert`, and a callback that writes them."""

    added: DataFrame
    refused: DataFrame  # Candidates rejected as duplicate keys.
    displaced: dict[
        Table, DataFrame
    ]  # Existing rows replaced by an earlier arrival; readable only until `write` runs.
    write: Callable[[], None]


class KeyBounds(NamedTuple):
    """The partitions and leading key range covered by a set of rows, and the estimated total size of their keys."""

    partitions: list[str]
    least_number: int | None
    greatest_number: int | None
    key_bytes: int = 0


def prepare_candidates(table: Table, rows: DataFrame) -> DataFrame:
    """Add the common key, the partition column, and a ``row_id`` that distinguishes duplicates once staged."""
    return _with_key_and_partition(table, rows).selectExpr(
        "*", "monotonically_increasing_id() AS row_id"
    )


def plan_insert(
    warehouse: Warehouse, tables: Sequence[Table], candidates: DataFrame, stage: StageFn
) -> InsertPlan:
    """Plan an insert that keeps the earliest arrival for each key. Redeliveries are neither inserted nor rejected.

    `candidates` must be the staged output of `prepare_candidates`. The keys of all `tables` are checked together,
    so the number of shuffles does not grow with the number of tables. Writes are plain appends, except that a
    partition is rewritten when a candidate arrived before the row that a previous batch stored for its key.
    """
    bounds_by_table = (
        _collect_key_bounds(tables, candidates)
        if any(map(warehouse.has, tables))
        else {}
    )
    affected_partitions = {
        table: bounds.partitions for table, bounds in bounds_by_table.items()
    }
    existing_keys = _read_existing_keys(warehouse, bounds_by_table, candidates)
    conflicts = stage(keyed.find_key_conflicts(candidates, existing_keys))
    replaced_keys = conflicts.filter("displaces")
    tasks = [
        lambda: keyed.resolve_key_conflicts(candidates, conflicts, stage),
        lambda: existing_keys and replaced_keys.count(),
    ]
    resolved_df, replaced_count = run_concurrently(warehouse.spark, call, tasks)
    rewrite_bounds = (
        _collect_key_bounds(tables, resolved_df.filter("displaces"))
        if replaced_count
        else {}
    )

    def filter_existing_rows(table: Table, how: str) -> DataFrame:
        existing_df = keyed.with_common_key(
            warehouse.stored_rows(table, rewrite_bounds[table].partitions), table
        )
        return existing_df.join(replaced_keys, list(COMMON_KEY), how)

    def write_table(table: Table) -> None:
        accepted_df = resolved_df.filter(f"wins AND {TARGET} = '{table.name}'")
        if table in rewrite_bounds:
            merged_df = filter_existing_rows(table, "left_anti").unionByName(
                accepted_df.filter("displaces"), allowMissingColumns=True
            )
            warehouse.replace(table, merged_df, rewrite_bounds[table].partitions)
        warehouse.append(
            table,
            accepted_df.filter("displaces IS NOT TRUE"),
            affected_partitions.get(table),
        )

    return InsertPlan(
        added=resolved_df.filter("wins"),
        refused=resolved_df.filter("loses"),
        displaced={
            table: filter_existing_rows(table, "left_semi") for table in rewrite_bounds
        },
        write=lambda: run_concurrently(warehouse.spark, write_table, tables),
    )


def find_new_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, stage: StageFn
) -> DataFrame:
    """Return the distinct `rows` whose keys are not yet in `table`. Rows that share a key must be identical."""
    if not warehouse.has(table):
        return rows.distinct()
    new_rows = _with_key_and_partition(table, stage(rows.distinct()))
    for existing_keys in _read_existing_keys(
        warehouse, _collect_key_bounds([table], new_rows), new_rows
    ):
        new_rows = new_rows.join(existing_keys, list(COMMON_KEY), "left_anti")
    return new_rows.select(*rows.columns)


def append_new_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, stage: StageFn
) -> None:
    warehouse.append(
        table, find_new_rows(warehouse, table, rows.select(*table.columns), stage)
    )


def merge_into(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by `rows` with ``merge(existing rows in those partitions, rows)``."""
    if affected_partitions := rows.agg(
        F.expr(f"collect_set({table.partition})")
    ).first()[0]:
        warehouse.replace(
            table,
            merge(warehouse.stored_rows(table, affected_partitions), rows),
            affected_partitions,
        )


def get_key_bounds(table: Table, rows: DataFrame) -> KeyBounds:
    """Return the partitions of `table` and the range of its leading key column that `rows` cover."""
    key_expr = keyed.key_number(table)
    return KeyBounds(
        *rows.selectExpr(
            f"collect_set({table.partition})", f"min({key_expr})", f"max({key_expr})"
        ).first()
    )


def read_within_bounds(
    warehouse: Warehouse, table: Table, bounds: KeyBounds
) -> DataFrame:
    """Read the existing rows within the partitions and key range of `bounds`. Both filters prune the scan."""
    partitions = warehouse.partitions(table, bounds.partitions)
    warehouse.merge_small_files(table, partitions)
    existing_df = warehouse.stored_rows(table, partitions)
    leading_key = table.key[0]
    literal_template = {"timestamp": "timestamp_micros({}L)", "bigint": "{}L"}.get(
        table.types[leading_key]
    )
    if not literal_template or bounds.least_number is None:
        return existing_df
    lower_bound = literal_template.format(bounds.least_number)
    upper_bound = literal_template.format(bounds.greatest_number)
    return existing_df.filter(
        f"{leading_key} >= {lower_bound} AND {leading_key} <= {upper_bound}"
    )


def _with_key_and_partition(table: Table, rows: DataFrame) -> DataFrame:
    return keyed.with_common_key(rows, table).selectExpr(
        "*", f"{table.partition} AS {PARTITION_COL}"
    )


def _collect_key_bounds(
    tables: Sequence[Table], rows: DataFrame
) -> dict[Table, KeyBounds]:
    bounds_df = rows.groupBy(TARGET).agg(
        F.collect_set(PARTITION_COL),
        F.min("key_number"),
        F.max("key_number"),
        F.expr(f"sum(octet_length(key_text) + {_BYTES_PER_KEY_ROW})"),
    )
    tables_by_name = {table.name: table for table in tables}
    return {
        tables_by_name[name]: KeyBounds(*bounds)
        for name, *bounds in bounds_df.collect()
    }


def _read_existing_keys(
    warehouse: Warehouse, bounds_by_table: dict[Table, KeyBounds], rows: DataFrame
) -> list[DataFrame]:
    """Read the common keys and arrivals of existing rows within `bounds_by_table` that may conflict with `rows`.

    The keys of a small batch are broadcast, so that only matching rows are shuffled.
    """

    def read_keys(table: Table) -> DataFrame:
        existing_df = keyed.with_common_key(
            read_within_bounds(warehouse, table, bounds_by_table[table]), table
        )
        return existing_df.select(*COMMON_KEY, *[ARRIVAL_COL] * table.tracks_arrival)

    key_dfs = run_concurrently(
        warehouse.spark, read_keys, filter(warehouse.has, bounds_by_table)
    )
    if (
        key_dfs
        and sum(bounds.key_bytes for bounds in bounds_by_table.values())
        <= MAX_BROADCAST_KEY_BYTES
    ):
        return [
            union_all(key_dfs).join(
                F.broadcast(rows.select(*COMMON_KEY)), list(COMMON_KEY), "left_semi"
            )
        ]
    return key_dfs
