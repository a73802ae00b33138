"""Streaming aggregates: result tables that are updated incrementally, including for late-arriving rows.

These jobs avoid streaming state, since it could never be evicted. Each micro-batch writes only its partial aggregates.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.functions.times import truncate_to_interval, utc_hour
from chainkpi.operators.inserts import extract_valid_rows
from chainkpi.operators.keyed import union_all
from chainkpi.operators.ledger import build_btc_ledger
from chainkpi.operators.merges import prepare_candidates, plan_insert, find_new_rows
from chainkpi.operators.messages import filter_subscribed
from chainkpi.operators.monitoring import daily_spells
from chainkpi.operators.totals import RunningTotals, make_key_aggregator
from chainkpi.session import staging
from chainkpi.sources.tables import (
    ARRIVAL_COL,
    HEALTH_LOG,
    NEWS,
    Table,
    message_id_table,
)
from chainkpi.sources.warehouse import Warehouse
from chainkpi.streaming.jobs import Batch, StreamJob

MAX_PING_GAP_SECONDS = 60

PRICE_BUCKETS = RunningTotals(
    "price_buckets",
    "coin string, bucket_start timestamp, quotes bigint, minimum double, maximum double, total double",
    make_key_aggregator(
        "coin", "bucket_start", quotes="sum", minimum="min", maximum="max", total="sum"
    ),
)
HOURLY_SENTIMENT = RunningTotals(
    "hourly_sentiment",
    "coin string, hour_start timestamp, posts bigint, bullish bigint, bearish bigint, "
    "scored bigint, score_total double",
    make_key_aggregator(
        "coin",
        "hour_start",
        posts="sum",
        bullish="sum",
        bearish="sum",
        scored="sum",
        score_total="sum",
    ),
)
BTC_BALANCES = RunningTotals(
    "btc_balances",
    "account string, received_sat decimal(38,0), sent_sat decimal(38,0), last_ts timestamp",
    make_key_aggregator("account", received_sat="sum", sent_sat="sum", last_ts="max"),
)
DAILY_UPTIME = RunningTotals(
    "daily_uptime",
    "api string, first_ping timestamp, last_ping timestamp, pings bigint",
    partial(daily_spells, max_gap=MAX_PING_GAP_SECONDS),
)
TOPIC_TRAFFIC = RunningTotals(
    "topic_traffic",
    "topic string, messages bigint, first_ingest_ts timestamp, last_ingest_ts timestamp",
    make_key_aggregator(
        "topic", messages="sum", first_ingest_ts="min", last_ingest_ts="max"
    ),
)

_COUNTED_POSTS = Table("counted_posts", NEWS.schema, NEWS.key, keeps_payload=False)


def price_buckets(
    exchange_prices: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    seconds: int = 600,
) -> StreamJob:
    """Build the job that maintains `PRICE_BUCKETS`: each coin's price range across exchanges per tumbling window."""
    quotes = exchange_prices.withColumn(
        "bucket_start", truncate_to_interval("ts", seconds)
    ).selectExpr(
        "*",
        "nvl2(price, 1, 0) AS quotes",
        "price AS minimum",
        "price AS maximum",
        "price AS total",
    )
    return StreamJob(
        quotes,
        lambda rows, batch: PRICE_BUCKETS.add(warehouse, rows, *batch),
        checkpoint,
    )


def hourly_sentiment(
    messages: DataFrame, warehouse: Warehouse, checkpoint: str
) -> StreamJob:
    """Build the job that maintains `HOURLY_SENTIMENT`, counting each post once per coin.

    If a post's earliest record is delivered after a later duplicate, the duplicate's contribution is retracted.
    """

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        with staging() as stage, warehouse.writing(_COUNTED_POSTS):
            posts = stage(
                prepare_candidates(_COUNTED_POSTS, extract_valid_rows(rows, NEWS))
            )
            inserted, _, superseded, commit = plan_insert(
                warehouse, [_COUNTED_POSTS], posts, stage
            )
            retractions = [
                df.withColumn("posts", F.lit(-1)) for df in superseded.values()
            ]
            signed_posts = union_all(
                [inserted.withColumn("posts", F.lit(1)), *retractions],
                allow_missing=True,
            )
            deltas = signed_posts.withColumn("hour_start", utc_hour("ts")).selectExpr(
                "*",
                "IF(sentiment = 1, posts, 0) AS bullish",
                "IF(sentiment = -1, posts, 0) AS bearish",
                "nvl2(weighted_score, posts, 0) AS scored",
                "weighted_score * posts AS score_total",
            )
            HOURLY_SENTIMENT.add(warehouse, deltas, *batch)
            commit()

    return StreamJob(messages, process_batch, checkpoint)


def btc_balances(
    transactions: DataFrame, warehouse: Warehouse, checkpoint: str
) -> StreamJob:
    """Build the job that maintains `BTC_BALANCES`: the total received and sent per account."""
    entries = build_btc_ledger(transactions).selectExpr(
        "account",
        "IF(side = 'output', value, 0) AS received_sat",
        "IF(side = 'input', 0 - value, 0) AS sent_sat",
        "block_timestamp AS last_ts",
    )
    return StreamJob(
        entries,
        lambda rows, batch: BTC_BALANCES.add(warehouse, rows, *batch),
        checkpoint,
    )


def fetcher_uptime(
    messages: DataFrame, warehouse: Warehouse, checkpoint: str
) -> StreamJob:
    """Build the job that maintains `DAILY_UPTIME`: pings sessionized per day. A late ping can merge two sessions."""

    def to_sessions(pings: DataFrame) -> DataFrame:
        return pings.selectExpr(
            "api", "last_ping AS first_ping", "last_ping", "1L AS pings"
        )

    pings = extract_valid_rows(messages, HEALTH_LOG).select(
        *HEALTH_LOG.columns, f"{ARRIVAL_COL}.*"
    )
    return StreamJob(
        pings,
        partial(_update_totals_idempotently, warehouse, DAILY_UPTIME, to_sessions),
        checkpoint,
    )


def topic_traffic(
    messages: DataFrame, warehouse: Warehouse, checkpoint: str
) -> StreamJob:
    """Build the job that maintains `TOPIC_TRAFFIC`: the message count and ingest time range per subscribed topic."""

    def to_traffic_metrics(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "topic",
            "1L AS messages",
            "ingest_ts AS first_ingest_ts",
            "ingest_ts AS last_ingest_ts",
        )

    process_batch = partial(
        _update_totals_idempotently, warehouse, TOPIC_TRAFFIC, to_traffic_metrics
    )
    return StreamJob(
        filter_subscribed(messages).drop("payload"), process_batch, checkpoint
    )


def _update_totals_idempotently(
    warehouse: Warehouse,
    totals: RunningTotals,
    measure: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    batch: Batch,
) -> None:
    """Apply `measure` to the messages not yet counted, add the result to `totals`, and record their message IDs."""
    processed_ids_table = message_id_table(f"{totals.name}_messages")
    with staging() as stage, warehouse.writing(processed_ids_table):
        new_rows = stage(find_new_rows(warehouse, processed_ids_table, rows, stage))
        totals.add(warehouse, measure(new_rows), *batch)
        warehouse.append(processed_ids_table, new_rows)
