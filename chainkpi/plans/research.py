"""Research jobs: approximate aggregates, KPI correlations, models and address graph analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkpi.functions.times import timestamp_literal, start_of_day
from chainkpi.operators import (
    balances,
    graph,
    inequality,
    learning,
    ledger,
    signals,
    sketches,
    statistics,
)
from chainkpi.operators.balances import Period
from chainkpi.operators.keyed import first_per_key
from chainkpi.operators.messages import encode
from chainkpi.operators.sentiment import POST_KEY
from chainkpi.plans import DEFAULT_AS_OF
from chainkpi.plans.fetch import read_posts
from chainkpi.plans.serving import eth_blocks_with_gas
from chainkpi.plans.shared import ensure_outbox, build_table_from_log
from chainkpi.plans.wealth import read_btc_ledger, read_eth_ledger
from chainkpi.session import materialize
from chainkpi.sources import tables, topics
from chainkpi.sources.broker import publish
from chainkpi.sources.inputs import read_eth_chain, read_input
from chainkpi.sources.tables import Table
from chainkpi.sources.topics import Topic

BALANCE_PERCENTS = (10, 25, 50, 75, 90, 99)
GAS_PRICE_PERCENTS = (10, 35, 50, 90, 99)
# Hold out about one in five labelled posts as the classifier's test set.
HOLD_OUT_EVERY = 5


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active address counts per chain."""
    eth_df = read_input(spark, data_dir, "eth_traces").selectExpr(
        "'ETH' AS coin",
        "block_timestamp",
        "explode(array(from_address, to_address)) AS address",
    )
    btc_df = read_btc_ledger(spark, data_dir).selectExpr(
        "'BTC' AS coin", "block_timestamp", "explode(addresses) AS address"
    )
    return sketches.estimate_active_addresses(
        eth_df.unionByName(btc_df).select("coin", ledger.entry_day_col(), "address")
    )


def approx_balance_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate daily percentiles of positive Bitcoin account balances for the week before `as_of`."""
    daily_balances_df = balances.daily_balances(
        read_btc_ledger(spark, data_dir), Period.week_before(as_of)
    )
    quantiles_df = sketches.estimate_daily_quantiles(
        daily_balances_df.filter("balance > 0"), "balance", BALANCE_PERCENTS
    )
    return quantiles_df.selectExpr(
        "day", "pct", "row_count AS holders", "balance AS balance_sat"
    )


def approx_gas_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the gas prices actually paid by senders."""
    gas_prices_df = read_input(spark, data_dir, "eth_transactions").select(
        ledger.entry_day_col(), "gas_price"
    )
    return sketches.estimate_daily_quantiles(
        gas_prices_df, "gas_price", GAS_PRICE_PERCENTS
    ).withColumnRenamed("row_count", "tx_count")


def approx_eth_gini_all_holders(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the daily Gini coefficient over all Ethereum addresses with a positive balance, however small."""
    daily_balances_df = balances.daily_balances(
        read_eth_ledger(spark, data_dir), Period.week_before(as_of)
    )
    return inequality.approx_gini(daily_balances_df.filter("balance > 0")).drop(
        "largest"
    )


def kpi_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine market, network, chain and sentiment KPIs into one row per coin and day."""

    def read_table(table: Table) -> DataFrame:
        is_history_table = table in tables.HISTORY_TABLES
        return (
            read_input(spark, data_dir, table.name)
            if is_history_table
            else build_table_from_log(spark, data_dir, table)
        )

    btc_df, eth_df = (
        read_input(spark, data_dir, f"{chain}_transactions") for chain in ("btc", "eth")
    )
    return statistics.build_daily_panel(read_table, btc_df, eth_df)


def kpi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the daily KPIs at lags of 0, 1 and 7 days."""
    return statistics.compute_lagged_correlations(kpi_daily_panel(spark, data_dir))


def gas_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the safe gas price on block gas utilization, transaction count and block time."""
    blocks_df = eth_blocks_with_gas(spark, data_dir).filter("gas_limit > 0")
    training_df = blocks_df.withColumn(
        "fullness", F.try_divide("gas_used", "gas_limit")
    )
    return statistics.fit_least_squares(
        training_df, "safe_gas_price", ["fullness", "tx_count", "block_time"]
    )


def sentiment_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily social sentiment as a predictor of the next price return."""
    prices_df = read_input(spark, data_dir, "kpi_prices")
    return statistics.backtest_sentiment(
        prices_df, build_table_from_log(spark, data_dir, tables.NEWS)
    )


def post_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bullish/bearish classifier on author-labelled posts and apply it to all posts."""
    label_col = F.expr("CASE label WHEN 'Bullish' THEN 1 WHEN 'Bearish' THEN -1 END")
    posts_df = read_posts(spark, data_dir).withColumn("label", label_col)
    split_expr = f"IF(label IS NULL, 'unlabelled', IF(msg_id % {HOLD_OUT_EVERY} = 0, 'test', 'train'))"
    posts_df = materialize(
        posts_df.selectExpr(*POST_KEY, f"{split_expr} AS subset", "label", "clean_text")
    )
    predictions_df = learning.classify_posts(
        posts_df, posts_df.filter("subset = 'train'")
    )
    return predictions_df.selectExpr("*", "IF(p_bullish >= 0.5, 1, -1) AS predicted")


def eth_holder_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster Ethereum addresses by log-scaled balance and sent and received transfer counts."""
    feature_exprs = {
        "log_balance": f"greatest(CAST(sum(value) AS double), 0) / {ledger.WEI_PER_ETH}",
        "log_sent": "count_if(leg = 'sent')",
        "log_received": "count_if(leg = 'received')",
    }
    by_address = read_eth_ledger(spark, data_dir).groupBy(
        F.col("account").alias("address")
    )
    features_df = by_address.agg(
        *(
            F.expr(f"log10(1 + {expr}) AS {name}")
            for name, expr in feature_exprs.items()
        )
    )
    return learning.segment(features_df, list(feature_exprs), segments)


def btc_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Bitcoin addresses by probable owner using the common-input-ownership heuristic.

    Spending from several addresses in one transaction requires all their keys, which suggests a single owner.
    """
    return graph.address_clusters(read_input(spark, data_dir, "btc_transactions"))


def btc_entity_gini(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the daily Gini coefficient over inferred owners holding more than 1 BTC.

    Each ledger entry is attributed to the owner of its first non-null address.
    """
    transactions_df = read_input(spark, data_dir, "btc_transactions")
    week = Period.week_before(as_of)
    ledger_df = ledger.build_btc_ledger(transactions_df).withColumn(
        "account", F.get(F.array_compact("addresses"), 0)
    )
    # Pre-aggregate to avoid join skew: each address then contributes at most eight rows.
    compacted_df = balances.compact_ledger(
        ledger_df.dropna(subset="account"), week, as_of
    )
    with_owner_df = compacted_df.join(
        graph.address_owners(transactions_df).toDF("account", "owner"),
        "account",
        "left",
    )
    daily_balances_df = balances.daily_balances(
        with_owner_df.withColumn("account", F.coalesce("owner", "account")), week
    )
    gini_df = inequality.gini(
        daily_balances_df.filter(F.col("balance") > ledger.SATOSHI_PER_BTC)
    )
    return gini_df.selectExpr(
        "day", "holders AS owners", "largest AS largest_sat", "gini"
    )


def eth_richest_flow_hops(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return every address reachable by transfers from the richest Ethereum address, with its minimum hop count."""
    chain = read_eth_chain(spark, data_dir)
    richest_df = balances.top_balances(
        balances.account_balances(ledger.build_eth_ledger(chain), as_of)
    ).select("account")
    transfers_df = ledger.filter_value_traces(chain.traces).filter("value_wei > 0")
    transfers_as_of_df = transfers_df.filter(
        F.col("block_timestamp") <= timestamp_literal(as_of)
    )
    return graph.shortest_hop_counts(
        richest_df,
        transfers_as_of_df.selectExpr("from_address AS source", "to_address AS target"),
    )


def token_recommendation_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    outbox: str | None = None,
) -> DataFrame:
    """Score all tokens per day and publish each day's top-scoring token as the recommendation."""
    scores_df = materialize(
        signals.compute_token_scores(
            build_table_from_log(spark, data_dir, tables.TOKENS), as_of
        )
    )
    top_tokens_df = first_per_key(
        scores_df.withColumn("shortfall", 1 - F.col("score")),
        ["day"],
        ["shortfall", "token"],
    )
    _publish_daily(
        top_tokens_df.withColumn("ts", start_of_day(F.date_add("day", 1))),
        topics.RECOMMENDATIONS,
        outbox,
    )
    # Safe to broadcast: there is only one row per calendar day.
    joined_df = scores_df.join(
        F.broadcast(top_tokens_df.selectExpr("day", "token AS best")), "day"
    )
    return joined_df.selectExpr(*scores_df.columns, "token = best AS recommended")


def btc_special_event_detection(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Detect halvings and forks from issuance and hash rate, publish them, and return the daily metrics."""
    transactions_df, network_stats_df = (
        read_input(spark, data_dir, name)
        for name in ("btc_transactions", "kpi_btc_blocks")
    )
    daily_metrics_df = materialize(
        signals.detect_special_events(transactions_df, network_stats_df)
    )
    events_df = daily_metrics_df.filter("event_name IS NOT NULL").withColumn(
        "ts", start_of_day("day")
    )
    _publish_daily(events_df, topics.SPECIAL_EVENTS, outbox)
    return daily_metrics_df


def _publish_daily(df: DataFrame, topic: Topic, outbox: str | None) -> None:
    """Publish one message per day. The offset is derived from the day, so reruns only add duplicates and new days."""
    messages_df = encode(
        df, topic, shard=F.lit(0), log_offset=F.unix_date("day"), sent_at=F.col("ts")
    )
    publish(messages_df, ensure_outbox(df.sparkSession, outbox))
