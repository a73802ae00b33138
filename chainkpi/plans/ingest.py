"""Ingest jobs that stream the message log into warehouse tables.

Tables with historical data are seeded from it. A rerun with the same `warehouse_dir`
resumes from the job's checkpoint and loads only new files.
"""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkpi.operators import monitoring
from chainkpi.operators.inserts import Route, routes_for_layers, routes_for_tables
from chainkpi.plans.shared import get_checkpoint_path, open_warehouse
from chainkpi.sources import tables
from chainkpi.sources.inputs import FILES_PER_BATCH, stream_input
from chainkpi.sources.tables import Table
from chainkpi.sources.warehouse import Warehouse
from chainkpi.streaming.jobs import DEFAULT_INTERVAL_SECONDS, StreamJob, run_jobs
from chainkpi.streaming.processor import build_processor


def stream_processor_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load all sixteen topics, restarting after the first micro-batch, and return table summaries."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, tables.HISTORY_TABLES)
    messages_df = stream_input(spark, data_dir, "topic_messages", files_per_batch)
    run_jobs(
        [
            build_processor(
                messages_df,
                warehouse,
                checkpoint_dir or get_checkpoint_path(warehouse, "all"),
            )
        ],
        until=lambda: True,
    )
    return monitoring.table_summaries(
        warehouse.read, [*tables.KPI_TABLES, tables.TOKEN_SYMBOLS, tables.HEALTH_LOG]
    )


def speed_layer_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the speed layer and return daily row counts for each of its tables."""
    routes = routes_for_layers(["speed"])
    warehouse = _run_ingest(spark, data_dir, warehouse_dir, "speed", routes)
    grouped = monitoring.row_times(warehouse.read, _get_target_tables(routes)).groupBy(
        "table_name", "day"
    )
    return grouped.agg(F.count("*").alias("row_count"), F.max("ts").alias("last_ts"))


def batch_layer_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    run_seconds: float = 0,
) -> DataFrame:
    """Load the batch layer periodically for `run_seconds` and once more on shutdown; return table summaries."""
    routes = routes_for_layers(["batch"])
    deadline = time.monotonic() + run_seconds
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, _get_target_tables(routes)
    )
    run_jobs(
        [_build_processor(warehouse, data_dir, "batch", routes, interval_seconds)],
        lambda: time.monotonic() >= deadline,
    )
    return monitoring.table_summaries(warehouse.read, _get_target_tables(routes))


def ingest_rejected_messages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the speed layer and return each rejected message in the error log, with its target table and reason."""
    error_log_df = _run_ingest(
        spark, data_dir, warehouse_dir, "speed", routes_for_layers(["speed"])
    ).read(tables.ERROR_LOG)
    rejected_df = error_log_df.filter(
        "reason IS NOT NULL AND startswith(message, 'Insert error: ')"
    )
    return rejected_df.selectExpr(
        "topic", "shard", "log_offset", "api", "reason", "ts AS logged_at"
    )


def ingest_exchange_prices_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append exchange prices exactly once, stopping after the first batch and resuming from the checkpoint."""
    table = tables.EXCHANGE_PRICES
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, [table])
    run_jobs(
        [_build_processor(warehouse, data_dir, table.name, routes_for_tables(table))],
        until=lambda: True,
    )
    return warehouse.read(table)


def ingest_eth_block_replace(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert Ethereum blocks by block number, unless the timestamp (to the second) conflicts with another block's."""
    return _ingest_table(spark, data_dir, warehouse_dir, tables.ETH_BLOCKS)


def ingest_token_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load token metrics. A missing market cap or supply is stored as 0."""
    return _ingest_table(spark, data_dir, warehouse_dir, tables.TOKENS)


def ingest_token_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the token dimension, keeping the first record for each symbol."""
    return _ingest_table(spark, data_dir, warehouse_dir, tables.TOKEN_SYMBOLS)


def ingest_node_countries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load node snapshots as one row per country."""
    return _ingest_table(spark, data_dir, warehouse_dir, tables.NODES)


def ingest_node_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load node totals from both the totals topic and the node snapshots."""
    return _ingest_table(spark, data_dir, warehouse_dir, tables.NODE_TOTALS)


def ingest_gas_quotes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the first gas quote for each block. Later duplicates are dropped without being logged."""
    return _ingest_table(spark, data_dir, warehouse_dir, tables.GAS)


def ingest_news(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load scored posts, deduplicated by coin and post ID regardless of how late duplicates arrive."""
    return _ingest_table(spark, data_dir, warehouse_dir, tables.NEWS)


def ingest_heartbeats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest heartbeat timestamp for each fetcher."""
    return _ingest_table(spark, data_dir, warehouse_dir, tables.HEALTH_LOG)


def ingest_error_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the fetchers' error messages to the error log and return them."""
    error_log_df = _ingest_table(spark, data_dir, warehouse_dir, tables.ERROR_LOG)
    return error_log_df.filter("reason IS NULL").select(
        "shard", "log_offset", "api", "ts", "message"
    )


def _ingest_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    return _run_ingest(
        spark, data_dir, warehouse_dir, table.name, routes_for_tables(table)
    ).read(table)


def _run_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    name: str,
    routes: Sequence[Route],
) -> Warehouse:
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, _get_target_tables(routes)
    )
    _build_processor(warehouse, data_dir, name, routes).drain()
    return warehouse


def _build_processor(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    routes: Sequence[Route],
    interval_seconds: float = 0,
) -> StreamJob:
    messages_df = stream_input(warehouse.spark, data_dir, "topic_messages")
    return build_processor(
        messages_df,
        warehouse,
        get_checkpoint_path(warehouse, name),
        routes,
        interval_seconds,
    )


def _get_target_tables(routes: Sequence[Route]) -> list[Table]:
    return [
        table
        for table in tables.LOADED_TABLES
        if any(route.table is table for route in routes)
    ]
