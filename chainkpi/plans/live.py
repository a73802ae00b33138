"""Streaming aggregations. Each job processes all available input and returns the table it maintains.

Rerunning a job with the same `warehouse_dir` resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainkpi.operators.messages import layer_for_topic
from chainkpi.operators.monitoring import unbroken_spells
from chainkpi.operators.totals import RunningTotals
from chainkpi.plans.shared import get_checkpoint_path, open_warehouse
from chainkpi.sources.inputs import stream_input
from chainkpi.sources.warehouse import Warehouse
from chainkpi.streaming import live
from chainkpi.streaming.jobs import StreamJob


def stream_price_buckets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the min, max and mean exchange price per coin and ten-minute window."""
    buckets_df = _run_totals_stream(
        spark,
        data_dir,
        warehouse_dir,
        "kpi_exchange_prices",
        live.price_buckets,
        live.PRICE_BUCKETS,
    )
    return buckets_df.selectExpr(
        "* EXCEPT (total)", "try_divide(total, quotes) AS average"
    )


def stream_hourly_sentiment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute total, bullish and bearish post counts and the mean sentiment score per coin and hour."""
    hourly_df = _run_totals_stream(
        spark,
        data_dir,
        warehouse_dir,
        "topic_messages",
        live.hourly_sentiment,
        live.HOURLY_SENTIMENT,
    )
    mean_score_expr = "try_divide(score_total, scored) AS mean_score"
    return hourly_df.filter("posts > 0").selectExpr(
        "* EXCEPT (scored, score_total)", mean_score_expr
    )


def stream_btc_balances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the total received, total sent, balance and last activity time per Bitcoin account."""
    accounts_df = _run_totals_stream(
        spark,
        data_dir,
        warehouse_dir,
        "btc_transactions",
        live.btc_balances,
        live.BTC_BALANCES,
    )
    return accounts_df.selectExpr(
        "* EXCEPT (last_ts)", "received_sat - sent_sat AS balance_sat", "last_ts"
    )


def stream_fetcher_uptime(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each fetcher's heartbeats into uptime intervals, splitting on gaps longer than a minute."""
    daily_uptime_df = _run_totals_stream(
        spark,
        data_dir,
        warehouse_dir,
        "topic_messages",
        live.fetcher_uptime,
        live.DAILY_UPTIME,
    )
    return unbroken_spells(daily_uptime_df, live.MAX_PING_GAP_SECONDS)


def topic_routing_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the layer and traffic of each subscribed topic, to help find producers writing to a misspelt topic."""
    traffic_df = _run_totals_stream(
        spark,
        data_dir,
        warehouse_dir,
        "topic_messages",
        live.topic_traffic,
        live.TOPIC_TRAFFIC,
    )
    return traffic_df.select(
        "topic", layer_for_topic("topic").alias("layer"), *traffic_df.columns[1:]
    )


def _run_totals_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    source: str,
    job: Callable[[DataFrame, Warehouse, str], StreamJob],
    totals: RunningTotals,
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    job(
        stream_input(spark, data_dir, source),
        warehouse,
        get_checkpoint_path(warehouse, totals.name),
    ).drain()
    return totals.read(warehouse)
