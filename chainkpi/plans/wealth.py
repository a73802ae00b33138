"""Blockchain jobs for ledgers, balances, the richest accounts and wealth inequality.

Daily reports cover the last seven complete days before `as_of` and are computed from the full chain history.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkpi.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    timestamp_literal,
    start_of_day,
)
from chainkpi.operators import balances, feeds, inequality, ledger
from chainkpi.operators.balances import Period
from chainkpi.operators.keyed import union_all
from chainkpi.operators.messages import decode, encode
from chainkpi.operators.ordered import slice_by_range, with_row_number
from chainkpi.operators.totals import RunningTotals, make_key_aggregator
from chainkpi.plans import DEFAULT_AS_OF
from chainkpi.plans.shared import ensure_outbox, open_warehouse
from chainkpi.session import materialize
from chainkpi.sources import topics
from chainkpi.sources.broker import is_published, publish, read_messages
from chainkpi.sources.inputs import read_eth_chain, read_input
from chainkpi.sources.tables import Table

BTC_SAMPLE_TARGET = 10_000

ETH_BALANCES = RunningTotals(
    "eth_balances",
    "address string, balance_wei decimal(38,0), last_day date",
    make_key_aggregator("address", balance_wei="sum", last_day="max"),
    slots=32,
)
GINI_HISTORY = Table(
    "eth_gini_history",
    "day date, coin string, holders bigint, gini double",
    key=("coin", "day"),
    tracks_arrival=False,
    buckets=1,
)

# Shard 0 of the richest-account topic is reserved for the rich-list pages.
_COIN_SHARD = "IF(coin = 'ETH', 1, 2)"


def read_eth_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.build_eth_ledger(read_eth_chain(spark, data_dir))


def read_btc_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.build_btc_ledger(read_input(spark, data_dir, "btc_transactions"))


def eth_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Ethereum transfers and fees as a signed double-entry ledger."""
    entries = read_eth_ledger(spark, data_dir)
    return entries.selectExpr(
        "account AS address", "leg", "value AS value_wei", "block_timestamp"
    )


def btc_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bitcoin inputs and outputs as a single signed ledger."""
    entries = read_btc_ledger(spark, data_dir)
    return entries.selectExpr(
        "tx_hash",
        "side",
        "entry_no",
        "account",
        "value AS value_sat",
        "block_timestamp",
    )


def eth_miner_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact total fees earned by each Ethereum miner."""
    chain = read_eth_chain(spark, data_dir)
    return ledger.aggregate_miner_fees(chain.transactions, chain.blocks)


def eth_balance_history(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the net flow, balance and end of the balance's validity interval per address and active day."""
    period = Period.history_before(as_of)
    intervals = balances.balance_intervals(
        balances.daily_flows(read_eth_ledger(spark, data_dir), period), period
    )
    return intervals.selectExpr(
        "account AS address",
        "day",
        "net_flow AS net_flow_wei",
        "balance AS balance_wei",
        "next_day",
    )


def btc_daily_balances(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each Bitcoin account's daily balance for the week, forward-filling days without activity."""
    daily_balances = balances.daily_balances(
        read_btc_ledger(spark, data_dir), Period.week_before(as_of)
    )
    return daily_balances.withColumnRenamed("balance", "balance_sat")


def eth_significant_holders(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the addresses that hold at least 0.01% of the supply by balance for each day."""
    order_by = [F.desc("balance"), F.asc("account")]
    holders = _get_eth_holders(
        read_eth_ledger(spark, data_dir), Period.week_before(as_of)
    )
    ranked = with_row_number(
        slice_by_range(holders, order_by), ["day"], order_by, "holder_rank"
    )
    return ranked.selectExpr(
        "day",
        "account AS address",
        "balance AS balance_wei",
        "supply AS supply_wei",
        "holder_rank",
    )


def btc_holder_sample(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    targets: Sequence[int] = (100, 10_000),
) -> DataFrame:
    """Return deterministic daily samples of accounts holding more than 1 BTC, one per size in `targets`."""
    largest_sample = _sample_btc_accounts(
        read_btc_ledger(spark, data_dir), as_of, max(targets)
    )
    samples = largest_sample.withColumn(
        "target", F.explode(F.lit(list(targets)))
    ).filter(balances.in_sample(F.col("target")))
    return samples.selectExpr(
        "target", "day", "account", "balance AS balance_sat", "holders"
    )


def eth_gini_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    outbox: str | None = None,
) -> DataFrame:
    """Publish the daily Gini coefficient of the addresses that hold at least 0.01% of the supply."""
    daily_gini = materialize(
        _compute_eth_gini(read_eth_ledger(spark, data_dir), Period.week_before(as_of))
    )
    publish(
        _encode_gini_messages(daily_gini, as_of),
        ensure_outbox(spark, outbox),
        _make_delivery_id("eth-gini", as_of),
    )
    return daily_gini


def btc_gini_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    outbox: str | None = None,
    target: int = BTC_SAMPLE_TARGET,
) -> DataFrame:
    """Publish the daily Gini coefficient of a deterministic sample of about `target` accounts above 1 BTC."""
    daily_gini = materialize(
        _compute_btc_gini(read_btc_ledger(spark, data_dir), as_of, target)
    )
    publish(
        _encode_gini_messages(daily_gini, as_of),
        ensure_outbox(spark, outbox),
        _make_delivery_id("btc-gini", as_of),
    )
    return daily_gini


def eth_richest_account(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    outbox: str | None = None,
) -> DataFrame:
    """Publish the Ethereum address with the largest balance at `as_of`, in wei."""
    account = materialize(
        _get_eth_richest_account(read_eth_ledger(spark, data_dir), as_of)
    )
    publish(
        _encode_account_messages(account, as_of),
        ensure_outbox(spark, outbox),
        _make_delivery_id("eth-richest", as_of),
    )
    return account


def weekly_wealth_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    outbox: str | None = None,
) -> DataFrame:
    """Publish a week of Gini coefficients and the richest account for both chains, and read them back.

    All messages are published as a single delivery, so reruns for the same `as_of` are idempotent.
    """
    outbox = ensure_outbox(spark, outbox)
    delivery_id = _make_delivery_id("weekly-wealth", as_of)
    if not is_published(spark, outbox, delivery_id):
        week = Period.week_before(as_of)
        # Materialize the compacted ledger so both Ethereum results share a single scan of the chain.
        eth_entries = materialize(
            balances.compact_ledger(read_eth_ledger(spark, data_dir), week, as_of)
        )
        btc_gini = _compute_btc_gini(
            read_btc_ledger(spark, data_dir), as_of, BTC_SAMPLE_TARGET
        ).drop("sampled")
        daily_gini = _compute_eth_gini(eth_entries, week).unionByName(btc_gini)
        accounts = _get_eth_richest_account(eth_entries, as_of).unionByName(
            _read_btc_richest_account(spark, data_dir, as_of)
        )
        messages = union_all(
            [
                _encode_gini_messages(daily_gini, as_of),
                _encode_account_messages(accounts, as_of),
            ]
        )
        publish(messages, outbox, delivery_id)
    published = read_messages(spark, f"{outbox}/{delivery_id}")
    gini = (
        decode(published, topics.GINI)
        .withColumn("ts", start_of_day("date"))
        .withColumnRenamed("gini", "balance")
    )
    kpis = gini.unionByName(
        decode(published, topics.RICH_ACCOUNTS), allowMissingColumns=True
    )
    return kpis.selectExpr(
        "arrival.topic", "coin", "ts", "account_address", "balance AS kpi_value"
    )


def eth_gini_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill the `eth_gini_daily` series into the warehouse for the full chain history."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    with warehouse.writing(GINI_HISTORY):
        warehouse.replace(
            GINI_HISTORY,
            _compute_eth_gini(
                read_eth_ledger(spark, data_dir), Period.history_before(as_of)
            ),
        )
    return warehouse.read(GINI_HISTORY).drop("coin")


def btc_gini_all_holders(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute exact daily wealth concentration metrics over all Bitcoin accounts with a positive balance."""
    daily_balances = balances.daily_balances(
        read_btc_ledger(spark, data_dir), Period.week_before(as_of)
    )
    return inequality.concentration_metrics(daily_balances.filter("balance > 0"))


def btc_rich_list(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    count: int = 100,
) -> DataFrame:
    """Return the top `count` Bitcoin accounts by on-chain balance, with their share of all positive balances."""
    funded_accounts = balances.account_balances(
        read_btc_ledger(spark, data_dir), as_of
    ).filter("account <> '' AND balance > 0")
    share = (
        F.col("balance").cast("double")
        / funded_accounts.agg(F.sum("balance").cast("double")).scalar()
    )
    top_accounts = balances.top_balances(funded_accounts, count)
    return top_accounts.select(
        "holder_rank",
        "account",
        F.col("balance").alias("balance_sat"),
        share.alias("share"),
    )


def eth_balances_daily_merge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the Ethereum balances table through the last complete day, one batch per day.

    A new table is seeded with all entries before the last week. Each day's net flows are added with the date as
    batch ID, without reading the stored balances, so a rerun resumes after the last batch and reads only newer entries.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    week = Period.week_before(as_of)
    entries = read_eth_ledger(spark, data_dir)

    def merge_flows(flows: DataFrame, day: date) -> None:
        ETH_BALANCES.add(
            warehouse,
            flows.toDF("address", "last_day", "balance_wei"),
            day.toordinal(),
            day.isoformat(),
        )

    if not ETH_BALANCES.recent_batches(warehouse):
        initial_entries = entries.filter(
            F.col("block_timestamp") < timestamp_literal(week.first)
        )
        merge_flows(
            initial_entries.select("account", ledger.entry_day_col(), "value"),
            week.first - timedelta(days=1),
        )
    last_merged_day = date.fromisoformat(max(ETH_BALANCES.recent_batches(warehouse)))
    pending_period = Period(last_merged_day + timedelta(days=1), week.end)
    if pending_period.days:
        new_entries = entries.filter(
            F.col("block_timestamp") >= timestamp_literal(pending_period.first)
        )
        flows = materialize(
            balances.daily_flows(new_entries, pending_period).sortWithinPartitions(
                "day"
            )
        )
        for day in pending_period.days:
            merge_flows(flows.filter(F.col("day") == day), day)
    return ETH_BALANCES.read(warehouse)


def eth_supply_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger's daily supply against the amounts issued, destroyed and lost in fees.

    The two sides are computed independently, and the supply must equal the running total of the changes.
    """
    chain = read_eth_chain(spark, data_dir)
    daily_supply = balances.daily_supply_and_negative_accounts(
        balances.daily_flows(ledger.build_eth_ledger(chain), Period())
    )
    change_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in ("issued_wei", "destroyed_wei", "lost_fees_wei")
    ]
    supply_with_changes = daily_supply.join(
        ledger.compute_eth_supply_changes(chain), "day", "left"
    )
    return supply_with_changes.selectExpr(
        "day", *change_exprs, "supply_wei", "negative_accounts"
    )


def _get_eth_holders(entries: DataFrame, period: Period) -> DataFrame:
    return balances.significant_holders(balances.daily_flows(entries, period), period)


def _compute_eth_gini(entries: DataFrame, period: Period) -> DataFrame:
    return inequality.gini(_get_eth_holders(entries, period)).selectExpr(
        "day", "'ETH' AS coin", "holders", "gini"
    )


def _sample_btc_accounts(entries: DataFrame, as_of: datetime, target: int) -> DataFrame:
    week = Period.week_before(as_of)
    intervals = balances.balance_intervals(balances.daily_flows(entries, week), week)
    return balances.deterministic_sample(
        intervals.filter(F.col("balance") > ledger.SATOSHI_PER_BTC), target
    )


def _compute_btc_gini(entries: DataFrame, as_of: datetime, target: int) -> DataFrame:
    # Pack the daily holder count into the grouping key to avoid joining it back after the aggregation.
    sample = _sample_btc_accounts(entries, as_of, target).selectExpr(
        "struct(day, holders) AS day", "balance"
    )
    return inequality.gini(sample).selectExpr(
        "day.day", "'BTC' AS coin", "day.holders", "holders AS sampled", "gini"
    )


def _get_eth_richest_account(entries: DataFrame, as_of: datetime) -> DataFrame:
    top_account = balances.top_balances(
        balances.account_balances(entries, as_of)
    ).withColumn("ts", timestamp_literal(as_of))
    return top_account.selectExpr(
        "ts",
        "'ETH' AS coin",
        "account AS account_address",
        "CAST(balance AS double) AS balance",
    )


def _read_btc_richest_account(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Return the richest account from the latest valid rich-list page fetched at or before `as_of`."""
    responses = read_input(spark, data_dir, "api_responses").filter(
        F.col("fetched_at") <= timestamp_literal(as_of)
    )
    pages = feeds.filter_successful(feeds.RICH_LIST_FETCHER.outcomes(responses))
    latest_page = pages.orderBy(F.desc("fetched_at"), F.desc("seq")).limit(1)
    return latest_page.withColumn("ts", timestamp_literal(as_of)).select(
        *topics.RICH_ACCOUNTS.columns
    )


def _make_delivery_id(job: str, as_of: datetime) -> str:
    return f"{job}-{epoch_micros(as_of)}"


def _encode_gini_messages(daily_gini: DataFrame, as_of: datetime) -> DataFrame:
    """Encode at most a week of Gini values per coin, oldest first. Offsets are derived from `as_of` and the date."""
    offset = F.lit(
        epoch_micros(as_of) // MICROS_PER_SECOND * MICROS_PER_SECOND
    ) + F.unix_date("date")
    sorted_gini = daily_gini.withColumnRenamed("day", "date").orderBy("date", "coin")
    return encode(
        sorted_gini,
        topics.GINI,
        shard=F.expr(_COIN_SHARD),
        log_offset=offset,
        sent_at=timestamp_literal(as_of),
    )


def _encode_account_messages(accounts: DataFrame, as_of: datetime) -> DataFrame:
    offset = F.lit(epoch_micros(as_of))
    return encode(
        accounts,
        topics.RICH_ACCOUNTS,
        shard=F.expr(_COIN_SHARD),
        log_offset=offset,
        sent_at=timestamp_literal(as_of),
    )
