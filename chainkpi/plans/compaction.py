"""Retention jobs that downsample old rows in the warehouse's time series tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkpi.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_micros
from chainkpi.operators import monitoring, retention, views
from chainkpi.operators.block_merges import BLOCK_TABLES, index_blocks
from chainkpi.operators.inserts import routes_for_tables
from chainkpi.operators.loading import load_messages
from chainkpi.operators.lookups import get_integer_setting
from chainkpi.operators.retention import RetentionPolicy, DownsampleRule
from chainkpi.plans import DEFAULT_AS_OF
from chainkpi.plans.fetch import fetch_coin_quotes
from chainkpi.plans.shared import read_current_lookup, ensure_outbox, open_warehouse
from chainkpi.session import materialize, run_concurrently
from chainkpi.sources import tables
from chainkpi.sources.broker import read_messages
from chainkpi.sources.inputs import read_input
from chainkpi.sources.warehouse import Warehouse

FIVE_MINUTES = RetentionPolicy(DEFAULT_AS_OF, delay=SECONDS_PER_DAY, interval=300)
TEN_MINUTES = RetentionPolicy(DEFAULT_AS_OF, delay=SECONDS_PER_DAY, interval=600)
ONE_DAY = RetentionPolicy(
    DEFAULT_AS_OF, delay=SECONDS_PER_DAY, interval=SECONDS_PER_DAY
)


def compact(
    warehouse: Warehouse, policies: dict[DownsampleRule, RetentionPolicy]
) -> None:
    """Compact each table in `policies`. A failed or interrupted run loses no data and is safe to retry."""
    run_concurrently(
        warehouse.spark,
        lambda rule: _compact_table(warehouse, rule, policies[rule]),
        policies,
    )


def compact_warehouse(warehouse: Warehouse, as_of: datetime) -> None:
    """Compact `warehouse` using its stored topic configuration and settings."""
    compact(
        warehouse,
        build_retention_policies(
            warehouse.read(tables.TOPIC_CONFIG), warehouse.read(tables.SETTINGS), as_of
        ),
    )


def build_retention_policies(
    config_df: DataFrame, settings_df: DataFrame, as_of: datetime
) -> dict[DownsampleRule, RetentionPolicy]:
    """Build a policy for each table whose topic has a positive aggregation interval, provided a delay is set."""
    rules_by_topic = {rule.topic.name: rule for rule in retention.DOWNSAMPLE_RULES}
    # At most one row per rule, so this is safe to collect.
    intervals_df = config_df.filter(
        F.col("topic").isin(*rules_by_topic) & (F.col("aggregation_interval") > 0)
    ).select(
        "topic",
        "aggregation_interval",
        get_integer_setting(settings_df, "aggregation_delay"),
    )
    return {
        rules_by_topic[topic]: RetentionPolicy(as_of, delay, interval)
        for topic, interval, delay in intervals_df.collect()
        if delay is not None
    }


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the daily retention job and return each table's daily row counts before and after compaction."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, tables.HISTORY_TABLES)

    def count_rows_per_day(count_col: str) -> DataFrame:
        grouped = monitoring.row_times(warehouse.read, tables.HISTORY_TABLES).groupBy(
            "table_name", "day"
        )
        return grouped.agg(F.count("*").alias(count_col))

    before_df = materialize(count_rows_per_day("rows_before"))
    config_df, settings_df = (
        read_current_lookup(warehouse, data_dir, table)
        for table in (tables.TOPIC_CONFIG, tables.SETTINGS)
    )
    compact(warehouse, build_retention_policies(config_df, settings_df, as_of))
    return before_df.join(
        count_rows_per_day("rows_after"), ["table_name", "day"], "left"
    ).fillna(0, "rows_after")


def compact_exchange_prices(
    spark: SparkSession,
    data_dir: str,
    policy: RetentionPolicy = TEN_MINUTES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Thin old exchange prices to their means per coin and exchange."""
    return _run_table_compaction(
        spark, data_dir, warehouse_dir, retention.EXCHANGE_PRICES_RULE, policy
    )


def compact_coin_prices(
    spark: SparkSession,
    data_dir: str,
    policy: RetentionPolicy = FIVE_MINUTES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Thin old quotes to their means per coin, keeping the highest market cap."""
    return _run_table_compaction(
        spark, data_dir, warehouse_dir, retention.PRICES, policy
    )


def compact_eth_blocks(
    spark: SparkSession,
    data_dir: str,
    policy: RetentionPolicy = FIVE_MINUTES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Downsample old Ethereum blocks to averages, keeping the minimum block number in each bucket."""
    return _run_table_compaction(
        spark, data_dir, warehouse_dir, retention.ETH_BLOCKS, policy
    )


def compact_btc_blocks(
    spark: SparkSession,
    data_dir: str,
    policy: RetentionPolicy = TEN_MINUTES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Downsample old Bitcoin network statistics to averages. The block size is set to null."""
    return _run_table_compaction(
        spark, data_dir, warehouse_dir, retention.BTC_BLOCKS, policy
    )


def compact_node_counts(
    spark: SparkSession,
    data_dir: str,
    policy: RetentionPolicy = ONE_DAY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Downsample old node counts to averages per coin and country, rounded up."""
    return _run_table_compaction(
        spark, data_dir, warehouse_dir, retention.NODES_RULE, policy
    )


def compaction_rerun_late_rows(
    spark: SparkSession,
    data_dir: str,
    policy: RetentionPolicy = FIVE_MINUTES,
    first_run_age: timedelta = timedelta(days=7, minutes=-2),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compact prices as of `first_run_age` earlier, load all price messages, and compact again.

    The second run merges late-arriving messages with the already compacted rows. Averages are
    unweighted, so an aggregate row from the first run counts the same as a raw row.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, [tables.PRICES])
    compact(
        warehouse,
        {
            retention.PRICES: RetentionPolicy(
                policy.as_of - first_run_age, policy.delay, policy.interval
            )
        },
    )
    load_messages(
        warehouse,
        read_input(spark, data_dir, "topic_messages"),
        routes_for_tables(tables.PRICES),
    )
    compact(warehouse, {retention.PRICES: policy})
    return warehouse.read(tables.PRICES)


def prices_end_to_end(
    spark: SparkSession,
    data_dir: str,
    policy: RetentionPolicy = FIVE_MINUTES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish quotes from landed API responses, load and compact them, and return daily average prices."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    outbox = ensure_outbox(spark, None)
    fetch_coin_quotes(spark, data_dir, outbox)
    load_messages(
        warehouse,
        read_messages(spark, outbox),
        routes_for_tables(tables.PRICES, tables.ERROR_LOG),
    )
    compact(warehouse, {retention.PRICES: policy})
    return views.compute_daily_price(warehouse.read(tables.PRICES))


def _run_table_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    rule: DownsampleRule,
    policy: RetentionPolicy,
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, [rule.table])
    compact(warehouse, {rule: policy})
    return warehouse.read(rule.table)


def _compact_table(
    warehouse: Warehouse, rule: DownsampleRule, policy: RetentionPolicy
) -> None:
    """Rewrite partitions that start before the cutoff, skipping those an earlier run fully compacted.

    When buckets align with midnight and divide the day evenly, their boundaries are stable across runs
    and never span two partitions. A fully compacted partition can then be skipped until it receives
    new rows, so the daily run reads a day or two instead of the full history.
    """
    table = rule.table
    day_micros = SECONDS_PER_DAY * MICROS_PER_SECOND
    bucket_micros = policy.interval * MICROS_PER_SECOND
    is_aligned = (
        day_micros % bucket_micros == 0
        and epoch_micros(policy.as_of) % bucket_micros == 0
    )

    def build_marker(day: str) -> str:
        return f"compacted-to-{policy.interval}s-in-{warehouse.size(table, day)}-bytes"

    with warehouse.writing(*(BLOCK_TABLES if table is tables.ETH_BLOCKS else [table])):
        day_starts = {
            day: epoch_micros(date.fromisoformat(day))
            for day in warehouse.partitions(table)
        }
        compacted_days = {
            day
            for day, marker in warehouse.notes(table)
            if is_aligned and marker == build_marker(day)
        }
        pending_days = [
            day
            for day, start in day_starts.items()
            if start < policy.cutoff_micros and day not in compacted_days
        ]
        if not pending_days:
            return
        compacted_df = retention.compacted(
            warehouse.stored_rows(table, pending_days), rule, policy
        )
        if table is tables.ETH_BLOCKS:
            index_blocks(warehouse, compacted_df)
        warehouse.replace(table, compacted_df, pending_days)
        completed_days = [
            day
            for day in pending_days
            if is_aligned and day_starts[day] + day_micros <= policy.cutoff_micros
        ]
        run_concurrently(
            warehouse.spark,
            lambda day: warehouse.note(table, day, build_marker(day)),
            completed_days,
        )
