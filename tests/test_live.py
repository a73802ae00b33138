"""Streaming aggregates match the equivalent batch query, regardless of row order and micro-batch boundaries."""

import random

import pytest

from chainkpi.plans import live, live_sql
from chainkpi.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    epoch_seconds,
    write_input_file,
    make_message_rows,
)


def run_batches_with_restarts(spark, tmp_path, job, table, batches):
    """Write each batch as an input file, restarting `job` after each one, and return the final result."""
    for batch in batches:
        write_input_file(tmp_path, table, batch)
        result = job(spark, str(tmp_path), str(tmp_path / "warehouse"))
    return result


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_price_buckets", "kpi_exchange_prices"),
        ("stream_btc_balances", "btc_transactions"),
        ("stream_hourly_sentiment", "topic_messages"),
        ("stream_fetcher_uptime", "topic_messages"),
        ("topic_routing_report", "topic_messages"),
    ],
)
def test_shuffled_batches_with_restarts_match_reference_sql(
    spark, small_data_dir, tmp_path, name, table
):
    rows = [
        tuple(row.values())
        for row in read_input(spark, small_data_dir, table).toArrow().to_pylist()
    ]
    if table == "topic_messages":
        rows += rows[::3]
    random.Random(5).shuffle(rows)
    result = run_batches_with_restarts(
        spark,
        tmp_path,
        getattr(live, name),
        table,
        [rows[start::3] for start in range(3)],
    )
    assert_matches_sql(result, small_data_dir, getattr(live_sql, name.upper()))


def test_late_heartbeat_merges_sessions_across_midnight(spark, tmp_path):
    midnight = 14 * 3600
    seconds = [
        midnight - 70,
        midnight - 60,
        midnight + 60.9,
        midnight + 121,
        midnight,
        midnight + 0.5,
    ]
    heartbeats = [
        ("RAW_HEALTH_CHECKS", 0, offset, at(second), '"gas"')
        for offset, second in enumerate(seconds)
    ]
    result = run_batches_with_restarts(
        spark,
        tmp_path,
        live.stream_fetcher_uptime,
        "topic_messages",
        [heartbeats[:4], heartbeats[3:]],
    )
    sessions = [(midnight - 70, midnight + 60, 5), (midnight + 121, midnight + 121, 1)]
    assert_rows_equal(
        result, [("gas", at(start), at(end), count) for start, end, count in sessions]
    )


def test_hourly_bucket_is_removed_when_its_only_post_is_deduplicated(spark, tmp_path):
    duplicates = [
        {
            "timestamp": epoch_seconds(hour * 3600),
            "msgId": 1,
            "coin": "BTC",
            "sentiment": sentiment,
            "weightedScore": score,
        }
        for hour, sentiment, score in ((0, 1, None), (5, -1, -0.5))
    ]
    first, second = make_message_rows("RAW_G_STOCKTWITS_FETCHER", duplicates)
    result = run_batches_with_restarts(
        spark,
        tmp_path,
        live.stream_hourly_sentiment,
        "topic_messages",
        [[second], [first]],
    )
    assert_rows_equal(result, [("BTC", at(0), 1, 1, 0, None)])
