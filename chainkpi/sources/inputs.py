"""Readers and explicit schemas for the input tables: Parquet files or directories named ``<table>.parquet``."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chainkpi.sources.tables import HISTORY_TABLES

# Cap the files per micro-batch, so that a restart during a backlog reprocesses at most this many.
FILES_PER_BATCH = 1_000
# By default, a file stream ignores files over a week older than the newest one, which would skip moved-in backfills.
_MAX_FILE_AGE = "3650000d"

_BTC_ENTRIES_TYPE = "array<struct<addresses:array<string>,value_sat:decimal(38,0)>>"

SCHEMAS = {
    "eth_traces": (
        "block_number bigint, tx_index bigint, from_address string, to_address string, "
        "value_wei decimal(38,0), status int, call_type string, block_timestamp timestamp"
    ),
    "eth_transactions": (
        "block_number bigint, tx_index bigint, from_address string, receipt_gas_used bigint, "
        "gas_price bigint, block_timestamp timestamp"
    ),
    "eth_blocks": "block_number bigint, miner string, mined_at timestamp",
    "btc_transactions": (
        f"tx_hash string, block_timestamp timestamp, inputs {_BTC_ENTRIES_TYPE}, outputs {_BTC_ENTRIES_TYPE}"
    ),
    "btc_block_headers": (
        "block_id bigint, parent_id bigint, height bigint, mined_at timestamp, "
        "reward_sat decimal(38,0), fees_sat decimal(38,0)"
    ),
    "api_responses": "seq bigint, feed string, fetched_at timestamp, body string",
    "topic_messages": "topic string, shard int, log_offset bigint, ingest_ts timestamp, payload string",
    "lookup_lines": "file_name string, line_no bigint, csv_line string",
    **{table.name: table.schema for table in HISTORY_TABLES},
}


class EthChain(NamedTuple):
    """The three Ethereum exports used to build a ledger."""

    traces: DataFrame
    transactions: DataFrame
    blocks: DataFrame


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_eth_chain(spark: SparkSession, data_dir: str) -> EthChain:
    return EthChain(
        *(read_input(spark, data_dir, f"eth_{name}") for name in EthChain._fields)
    )


def read_csv_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the non-empty lines of the CSV files in `csv_dir`, using the ``lookup_lines`` schema."""
    files_df = spark.read.text(csv_dir, wholetext=True, pathGlobFilter="*.csv")
    lines_df = files_df.selectExpr(
        "_metadata.file_name", r"posexplode(split(value, '\r?\n')) AS (place, csv_line)"
    )
    return lines_df.filter("csv_line <> ''").selectExpr(
        "file_name", "place + 1L AS line_no", "csv_line"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that also picks up files added later."""
    return stream_files(
        spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name], files_per_batch
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet file at `path`, or all Parquet files under it, regardless of file age."""
    options = {
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    reader = spark.readStream.schema(schema).options(**options)
    # File streams require a directory or a glob. Wrapping the last segment in braces lets it match a single file too.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", str(path)))


def create_empty_df(spark: SparkSession, column_types: dict[str, str]) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    columns = ", ".join(
        f"CAST(NULL AS {spark_type}) AS `{name}`"
        for name, spark_type in column_types.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")
