"""Chain activity jobs. Each publishes its results to the `outbox` directory and returns them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkpi.functions.times import start_of_day
from chainkpi.operators import activity, headers
from chainkpi.operators.keyed import union_all
from chainkpi.operators.messages import encode
from chainkpi.plans.shared import ensure_outbox
from chainkpi.session import materialize
from chainkpi.sources import topics
from chainkpi.sources.broker import publish
from chainkpi.sources.inputs import read_eth_chain, read_input
from chainkpi.sources.topics import Topic


def btc_daily_fees(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Publish the daily total and median Bitcoin fee, and fees as a share of input value."""
    daily_fees = materialize(
        activity.btc_fees_per_day(read_input(spark, data_dir, "btc_transactions"))
    )
    messages = _messages(
        daily_fees.withColumn("coin", F.lit("BTC")),
        topics.FEE_SHARE,
        start_of_day("day"),
    )
    publish(messages, ensure_outbox(spark, outbox))
    return daily_fees


def chain_activity_kpis(
    spark: SparkSession,
    data_dir: str,
    outbox: str | None = None,
    span_seconds: int = 120,
) -> DataFrame:
    """Publish both chains' transaction count and volume, and Ethereum's contract executions, per time bucket."""
    eth_chain = read_eth_chain(spark, data_dir)
    activity_by_coin = {
        "BTC": activity.btc_activity(
            read_input(spark, data_dir, "btc_transactions"), span_seconds
        ),
        "ETH": activity.eth_activity(
            eth_chain.traces, eth_chain.transactions, span_seconds
        ),
    }
    kpis = materialize(
        union_all(
            [
                df.select(F.lit(coin).alias("coin"), "*")
                for coin, df in activity_by_coin.items()
            ]
        )
    )
    kpis_by_topic = {
        topics.TRANSACTIONS: kpis,
        topics.VOLUME: kpis,
        topics.CONTRACT_EXECUTIONS: kpis.filter("coin = 'ETH'"),
    }
    messages = [
        _messages(df, topic, F.col("bucket_start"))
        for topic, df in kpis_by_topic.items()
    ]
    publish(union_all(messages), ensure_outbox(spark, outbox))
    return kpis


def btc_chain_events(
    spark: SparkSession,
    data_dir: str,
    outbox: str | None = None,
    confirmations: int = 16,
) -> DataFrame:
    """Detect halvings and confirmed forks in Bitcoin block headers and publish them as special events."""
    events = headers.detect_chain_events(
        read_input(spark, data_dir, "btc_block_headers"), confirmations
    )
    # Shard 0 is reserved for events inferred from daily statistics.
    message_id = {
        "shard": F.expr("nvl2(branches, 1, 2)"),
        "log_offset": F.col("block_id"),
    }
    publish(
        encode(events, topics.SPECIAL_EVENTS, **message_id, sent_at=F.col("ts")),
        ensure_outbox(spark, outbox),
    )
    return events


def _messages(df: DataFrame, topic: Topic, time: Column) -> DataFrame:
    """Encode messages with deterministic IDs based on coin and `time`, so a rerun publishes only duplicates."""
    return encode(
        df,
        topic,
        shard=F.expr("IF(coin = 'ETH', 1, 2)"),
        log_offset=F.unix_seconds(time),
        sent_at=time,
    )
