"""Shared job helpers for reading lookups and loaded tables and setting up output directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chainkpi.operators.inserts import preview_load
from chainkpi.operators.lookups import load_lookup
from chainkpi.session import run_concurrently, create_scratch_dir
from chainkpi.sources.files import HadoopDirectory
from chainkpi.sources.inputs import read_input
from chainkpi.sources.tables import HISTORY_TABLES, Table
from chainkpi.sources.warehouse import Warehouse


def read_lookup(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return load_lookup(read_input(spark, data_dir, "lookup_lines"), table)


def read_current_lookup(warehouse: Warehouse, data_dir: str, table: Table) -> DataFrame:
    """Read the lookup `table` from the warehouse, falling back to its CSV lines if it was never written."""
    return (
        warehouse.read(table)
        if warehouse.has(table)
        else read_lookup(warehouse.spark, data_dir, table)
    )


def build_table_from_log(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    message_log: DataFrame | None = None,
) -> DataFrame:
    """Return the result of loading the full `message_log` into `table`, without writing to a warehouse."""
    history = (
        read_input(spark, data_dir, table.name) if table in HISTORY_TABLES else None
    )
    return preview_load(
        (
            read_input(spark, data_dir, "topic_messages")
            if message_log is None
            else message_log
        ),
        table,
        history,
    )


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    history_tables: Sequence[Table] = (),
) -> Warehouse:
    """Open the warehouse in `warehouse_dir`, seeding any empty `history_tables` from the input tables."""
    warehouse = Warehouse(
        spark, warehouse_dir or create_scratch_dir(spark, "warehouse")
    )

    def import_history(table: Table) -> None:
        if warehouse.read(table).isEmpty():
            warehouse.replace(table, read_input(spark, data_dir, table.name))

    if tables_to_import := [
        table for table in HISTORY_TABLES if table in history_tables
    ]:
        with warehouse.writing(*tables_to_import):
            run_concurrently(spark, import_history, tables_to_import)
    return warehouse


def get_checkpoint_path(warehouse: Warehouse, job: str) -> str:
    """Return the default checkpoint location for the streaming `job`."""
    return f"{warehouse.root}/_checkpoints/{job}"


def ensure_outbox(spark: SparkSession, outbox: str | None) -> str:
    """Create the `outbox` directory if needed and return its path, so it exists even if nothing is published."""
    return (
        HadoopDirectory(spark, outbox).create()
        if outbox
        else create_scratch_dir(spark, "outbox")
    )
