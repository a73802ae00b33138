"""Tests for message loading and stream processing. All messages, valid and malformed, are synthetic."""

import json
import os
import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chainkpi.operators import retention
from chainkpi.operators.block_merges import BLOCK_HISTORY
from chainkpi.operators.inserts import preview_load, routes_for_tables
from chainkpi.operators.loading import load_messages, load_rows
from chainkpi.operators.retention import RetentionPolicy
from chainkpi.plans import ingest, ingest_sql
from chainkpi.plans.compaction import compact
from chainkpi.plans.shared import open_warehouse
from chainkpi.sources import tables
from chainkpi.sources.inputs import read_input, stream_input
from chainkpi.sources.warehouse import Warehouse
from chainkpi.streaming import live
from chainkpi.streaming.jobs import StreamJob, run_jobs
from chainkpi.streaming.processor import build_layer_processors, build_processor
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_rows_equal,
    at,
    epoch_seconds,
    make_df,
    write_input_file,
    make_message_rows,
    collect_rows,
    stopping_at,
)


def load(warehouse, messages, *targets):
    load_messages(
        warehouse,
        make_df(warehouse.spark, "topic_messages", messages),
        routes_for_tables(*targets),
    )


def append_rows(warehouse, table, rows):
    warehouse.append(table, make_df(warehouse.spark, table.schema, rows))


def read_rejections(warehouse):
    return collect_rows(warehouse.read(tables.ERROR_LOG), "log_offset", "reason")


def block(second, identifier, size=0):
    return {"timestamp": epoch_seconds(second), "identifier": identifier, "size": size}


def make_block_row(second, identifier, size=0):
    return (at(second), identifier, size, None, None, None, None)


def test_rejected_messages_are_logged_once_with_first_failure_reason(warehouse):
    def make_price(second, coin="BTC", market="BIN", value=1.0):
        return {
            "timestamp": second and epoch_seconds(second),
            "coin": coin,
            "stockMarket": market,
            "price": value,
        }

    payloads = [
        make_price(50.9),
        make_price(50.1, value=2),
        make_price(60),
        make_price(50, "btc"),
        make_price(None),
        make_price(0),
        make_price(50, "€€€"),
    ]
    payloads += [
        make_price(1, "LONG", None),
        make_price(1, market="BINA"),
        make_price(1, None, value="x"),
        "{",
        None,
    ]
    messages = make_message_rows("RAW_G_PRICE_VOLA", payloads)
    append_rows(warehouse, tables.EXCHANGE_PRICES, [(at(60), "BTC", "BIN", None)])
    for batch in (
        messages * 2,
        messages,
        make_message_rows("raw_g_price_vola", [make_price(70)]),
    ):
        load(warehouse, batch, tables.EXCHANGE_PRICES)
    accepted = [(4, "BTC"), (5, "BTC"), (50, "BTC"), (50, "btc"), (50, "€€€")]
    expected = [(at(second), coin, "BIN", 1.0) for second, coin in accepted] + [
        (at(60), "BTC", "BIN", None)
    ]
    assert_rows_equal(warehouse.read(tables.EXCHANGE_PRICES), expected)
    reasons = {1: "duplicate_key", 2: "duplicate_key", 7: "null_key", 8: "too_long"}
    reasons |= dict.fromkeys([9, 10, 11], "malformed")
    assert collect_rows(
        warehouse.read(tables.ERROR_LOG), "ts", "api", "message", "payload"
    ) == [
        (
            at(offset),
            "kpi_exchange_prices",
            f"Insert error: {reason}",
            messages[offset][-1],
        )
        for offset, reason in reasons.items()
    ]


def test_earliest_message_wins_deduplication_when_delivered_out_of_order(warehouse):
    posts = [
        {"timestamp": epoch_seconds(days=day), "msgId": 7, "coin": "BTC"}
        for day in (0, 3)
    ]
    first, second = make_message_rows("RAW_G_STOCKTWITS_FETCHER", posts)
    load(warehouse, [second], tables.NEWS)
    with stopping_at(Warehouse, "append", tables.ERROR_LOG):
        load(warehouse, [first], tables.NEWS)
    for message in (first, second):
        load(warehouse, [message], tables.NEWS)
    assert collect_rows(warehouse.read(tables.NEWS), "ts") == [(at(0),)]
    logged = collect_rows(
        warehouse.read(tables.ERROR_LOG), "log_offset", "message", "payload"
    )
    assert logged == [(1, "Batch insert error: duplicate_key", second[-1])]


def test_node_snapshot_loads_two_tables_and_rejects_invalid_countries_individually(
    warehouse,
):
    def make_snapshot(countries, coin="BTC"):
        return {"coin": coin, "nodeCount": "12.7", "countries": countries}

    countries = {"DE": " 31 nodes", "US": 2.9, "FR": None, "": 4, "LONG": 1}
    payloads = [
        make_snapshot(countries),
        make_snapshot({}),
        make_snapshot(None),
        make_snapshot({"DE": True}),
        make_snapshot(countries, "LONG"),
    ]
    load(
        warehouse,
        make_message_rows("RAW_G_NODE_DISTRIBUTION", payloads),
        tables.NODES,
        tables.NODE_TOTALS,
    )
    assert collect_rows(warehouse.read(tables.NODES), "country", "nodes") == [
        ("", 4),
        ("DE", 31),
        ("FR", None),
        ("US", 2),
    ]
    assert collect_rows(warehouse.read(tables.NODE_TOTALS)) == [
        (at(0), "BTC", 12),
        (at(1), "BTC", 12),
    ]
    assert read_rejections(warehouse) == [
        (0, "too_long"),
        *sorted([(2, "malformed"), (3, "malformed"), (4, "too_long")] * 2),
    ]


def test_node_counts_parse_as_plain_decimals_and_last_duplicate_json_key_wins(
    warehouse,
):
    countries = '{"A": 2e3, "B": 2e7, "C": "2e3", "D": 5e-8, "E": 0.00000005, "F": 1e30, "G": 1, "G": -2.5}'
    payload = (
        f'{{"coin": "BTC", "nodeCount": 1, "nodeCount": 2e7, "countries": {countries}}}'
    )
    load(
        warehouse,
        make_message_rows("RAW_G_NODE_DISTRIBUTION", [payload]),
        tables.NODES,
        tables.NODE_TOTALS,
    )
    counts = dict(collect_rows(warehouse.read(tables.NODES), "country", "nodes"))
    assert counts == {
        "A": 2_000,
        "B": 20_000_000,
        "C": 2,
        "D": 0,
        "E": 0,
        "F": None,
        "G": -2,
    }
    assert collect_rows(warehouse.read(tables.NODE_TOTALS), "num_of_nodes") == [
        (20_000_000,)
    ]


def test_duplicate_symbols_and_gas_quotes_are_dropped_silently(warehouse):
    tokens = make_message_rows(
        "RAW_E_TOKEN",
        [{"token": "", "address": None}, {"token": "", "address": "later"}],
    )
    quotes = make_message_rows(
        "RAW_E_GASSTATION", [{"blockNumber": 1}, {"blockNumber": 1, "blockTime": 2}, {}]
    )
    load(warehouse, tokens + quotes, tables.TOKENS, tables.TOKEN_SYMBOLS, tables.GAS)
    assert collect_rows(warehouse.read(tables.TOKEN_SYMBOLS)) == [("", None, None)]
    assert (
        collect_rows(
            warehouse.read(tables.TOKENS), "market_cap_usd", "available_supply", "rate"
        )
        == [(0, 0, None)] * 2
    )
    assert collect_rows(warehouse.read(tables.GAS)) == [(1, None, None)]
    assert read_rejections(warehouse) == [(2, "null_key")]


def test_bulk_load_enforces_table_constraints(spark, warehouse):
    append_rows(warehouse, tables.NODE_TOTALS, [(at(0), "BTC", 1)])
    input_rows = [
        (at(0.5), "BTC", 2),
        (None, "ETH", 3),
        (None, "ETH", 3),
        (at(0), "LONG", 4),
        (at(0), None, 5),
    ]
    for rows in (input_rows, input_rows, []):
        load_rows(
            warehouse,
            tables.NODE_TOTALS,
            make_df(spark, tables.NODE_TOTALS.schema, rows),
            sent_at=at(9),
        )
    assert collect_rows(warehouse.read(tables.NODE_TOTALS)) == [
        (at(0), "BTC", 1),
        (at(9), "ETH", 3),
    ]
    assert collect_rows(warehouse.read(tables.ERROR_LOG), "reason") == [
        ("duplicate_key",),
        ("null_key",),
        ("too_long",),
    ]


def test_late_heartbeat_does_not_overwrite_newer_timestamp(warehouse):
    heartbeats = make_message_rows("RAW_HEALTH_CHECKS", ['"gas"', '""', 'g"as', None])
    for batch in (heartbeats[1:], heartbeats[:1]):
        load(warehouse, batch, tables.HEALTH_LOG)
    assert collect_rows(warehouse.read(tables.HEALTH_LOG)) == [
        ("", at(1)),
        ("gas", at(2)),
    ]


def reference_block_upsert(existing_rows, payloads):
    table = {row[0]: row for row in existing_rows}
    identifier_by_ts = {ts: row[1] for ts, row in table.items()}
    rejections = []
    for offset, payload in enumerate(payloads):
        row = ts, identifier, *_ = make_block_row(
            payload["timestamp"] - epoch_seconds(0),
            payload["identifier"],
            payload["size"],
        )
        if ts in identifier_by_ts and (
            identifier is None or identifier_by_ts[ts] != identifier
        ):
            rejections.append((offset, "duplicate_key"))
            continue
        identifier_by_ts[ts] = identifier
        table = {
            key: existing
            for key, existing in table.items()
            if identifier is None or existing[1] != identifier
        } | {ts: row}
    return table.values(), rejections


@pytest.mark.parametrize("seed", [1, 2])
def test_out_of_order_block_upserts_match_sequential_reference(spark, warehouse, seed):
    rng = random.Random(seed)
    seconds = range(0, 200_000, 2_500)
    identifiers = [None, None, *range(40)]
    existing_rows = [
        make_block_row(second, rng.choice(identifiers), -1)
        for second in rng.sample(seconds, 25)
    ]
    block_keys = [(rng.choice(seconds), rng.choice(identifiers)) for _ in range(90)]
    block_keys += [
        ((row[0] - at(0)).total_seconds(), row[1]) for row in existing_rows[:5]
    ]
    payloads = [block(*rng.choice(block_keys), size) for size in range(150)]
    messages = make_message_rows("RAW_E_BLOCK", payloads)
    delivered = rng.sample(messages + messages[:20], 170)
    append_rows(warehouse, tables.ETH_BLOCKS, existing_rows)
    for start, end in ((0, 100), (100, 160), (160, 170)):
        load(warehouse, delivered[start:end], tables.ETH_BLOCKS)
    expected, rejections = reference_block_upsert(existing_rows, payloads)
    assert_rows_equal(warehouse.read(tables.ETH_BLOCKS), expected)
    assert read_rejections(warehouse) == rejections
    messages_df = make_df(spark, "topic_messages", delivered)
    existing_df = make_df(spark, tables.ETH_BLOCKS.schema, existing_rows)
    assert_rows_equal(
        preview_load(messages_df, tables.ETH_BLOCKS, existing_df), expected
    )


def test_old_timestamp_stays_reserved_after_block_is_updated(warehouse):
    append_rows(
        warehouse, tables.ETH_BLOCKS, [make_block_row(0, 9), make_block_row(60, 10)]
    )
    for message in make_message_rows(
        "RAW_E_BLOCK", [block(60, 9), block(100_000, 9), block(0, 11)]
    ):
        load(warehouse, [message], tables.ETH_BLOCKS)
    assert collect_rows(warehouse.read(tables.ETH_BLOCKS)) == [
        make_block_row(60, 10),
        make_block_row(100_000, 9),
    ]
    assert read_rejections(warehouse) == [(0, "duplicate_key"), (2, "duplicate_key")]


def test_rejection_is_retracted_when_invalidated_by_out_of_order_message(warehouse):
    first, *later = make_message_rows(
        "RAW_E_BLOCK", [block(5, 2, 0), block(5, 1, 1), block(5, 2, 2)]
    )
    load(warehouse, later, tables.ETH_BLOCKS)
    assert read_rejections(warehouse) == [(2, "duplicate_key")]
    with stopping_at(Warehouse, "append", BLOCK_HISTORY):
        load(warehouse, [first], tables.ETH_BLOCKS)
    load(warehouse, [first], tables.ETH_BLOCKS)
    assert read_rejections(warehouse) == [(1, "duplicate_key")]
    assert collect_rows(warehouse.read(tables.ETH_BLOCKS)) == [make_block_row(5, 2, 2)]


def test_block_upsert_does_not_read_unrelated_partitions(warehouse):
    append_rows(
        warehouse,
        tables.ETH_BLOCKS,
        [make_block_row(day * 86_400, day) for day in range(3)],
    )
    first, second = make_message_rows(
        "RAW_E_BLOCK", [block(86_401, 7), block(2 * 86_400 + 1, 0)]
    )
    load(warehouse, [first], tables.ETH_BLOCKS)
    unrelated_files = {
        file: file.read_bytes()
        for file in Path(warehouse.root).glob("*/part=2024-01-21/*.parquet")
    }
    for file in unrelated_files:
        file.write_bytes(b"spoilt by the test, so that reading it fails")
    load(warehouse, [second], tables.ETH_BLOCKS)
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    assert [row[1] for row in collect_rows(warehouse.read(tables.ETH_BLOCKS))] == [
        1,
        7,
        2,
        0,
    ] and len(unrelated_files) == 2


def test_replay_does_not_reinsert_compacted_blocks(warehouse):
    messages = make_message_rows(
        "RAW_E_BLOCK", [block(1, 1, 10), block(2, 2, 20), block(2, 3), block(900, 4)]
    )
    load(warehouse, messages[:2], tables.ETH_BLOCKS)
    compact(
        warehouse, {retention.ETH_BLOCKS: RetentionPolicy(AS_OF, delay=0, interval=300)}
    )
    load(warehouse, messages, tables.ETH_BLOCKS)
    assert collect_rows(warehouse.read(tables.ETH_BLOCKS)) == [
        make_block_row(1, 1, 15),
        make_block_row(900, 4),
    ]


def test_shuffled_overlapping_batches_match_single_batch_load(
    spark, small_data_dir, tmp_path
):
    messages = collect_rows(read_input(spark, small_data_dir, "topic_messages"))
    random.Random(4).shuffle(messages)
    warehouse = open_warehouse(
        spark, small_data_dir, str(tmp_path / "warehouse"), tables.HISTORY_TABLES
    )
    for batch in (messages[: len(messages) * 2 // 3], messages[len(messages) // 3 :]):
        write_input_file(tmp_path, "topic_messages", batch)
        build_processor(
            stream_input(spark, str(tmp_path), "topic_messages"),
            warehouse,
            f"{tmp_path}/checkpoint",
        ).drain()
    for table in set(tables.LOADED_TABLES) - {tables.ERROR_LOG}:
        assert_matches_sql(
            warehouse.read(table),
            small_data_dir,
            ingest_sql.LOADED_TABLE_QUERIES[table.name],
        )
    errors = warehouse.read(tables.ERROR_LOG).filter("reason IS NULL")
    reported_errors = errors.select("shard", "log_offset", "api", "ts", "message")
    assert_matches_sql(reported_errors, small_data_dir, ingest_sql.INGEST_ERROR_LOG)
    batch_warehouse = open_warehouse(spark, small_data_dir, None, tables.HISTORY_TABLES)
    load_messages(batch_warehouse, read_input(spark, small_data_dir, "topic_messages"))
    assert collect_rows(warehouse.read(tables.ERROR_LOG)) == collect_rows(
        batch_warehouse.read(tables.ERROR_LOG)
    )


def test_rerun_loads_only_unprocessed_files_regardless_of_mtime(spark, tmp_path):
    for offset, mtime in enumerate([epoch_seconds(), epoch_seconds(days=-30)]):
        file = write_input_file(
            tmp_path,
            "topic_messages",
            make_message_rows("RAW_FETCH_ERRORS", [{"error": "same\ntext"}], offset),
        )
        os.utime(file, (mtime, mtime))
        result = ingest.ingest_error_log(
            spark, str(tmp_path), str(tmp_path / "warehouse")
        )
    assert collect_rows(result) == [
        (0, offset, None, at(offset), "same\ntext") for offset in range(2)
    ]


@pytest.mark.parametrize(
    "job", [ingest.ingest_exchange_prices_restart, ingest.stream_processor_run]
)
def test_resumed_run_does_not_reinsert_compacted_rows(spark, warehouse, tmp_path, job):
    prices = {1: 10, 2: 20, 3: 60, 5_000: 7}
    payloads = [
        {"timestamp": epoch_seconds(s), "coin": "BTC", "stockMarket": "BIN", "price": p}
        for s, p in prices.items()
    ]
    *earlier, last = make_message_rows("RAW_G_PRICE_VOLA", payloads)
    for table in tables.HISTORY_TABLES:
        write_input_file(tmp_path, table.name, [])
    write_input_file(tmp_path, "topic_messages", earlier)
    job(spark, str(tmp_path), warehouse.root)
    compact(
        warehouse,
        {retention.EXCHANGE_PRICES_RULE: RetentionPolicy(AS_OF, delay=0, interval=600)},
    )
    write_input_file(tmp_path, "topic_messages", [last])
    job(spark, str(tmp_path), warehouse.root)
    assert collect_rows(warehouse.read(tables.EXCHANGE_PRICES), "price") == [
        (7,),
        (30,),
    ] and not read_rejections(warehouse)


class CrashBeforeCommit(StreamJob):
    def apply(self, batch, batch_id):
        super().apply(batch, batch_id)
        raise ConnectionError("stopped before Spark noted the batch as done")


def build_price_buckets_job(warehouse, input_dir):
    prices = stream_input(warehouse.spark, str(input_dir), "kpi_exchange_prices")
    return live.price_buckets(prices, warehouse, f"{warehouse.root}/_checkpoint")


def test_replayed_micro_batch_is_applied_exactly_once(warehouse, tmp_path):
    write_input_file(tmp_path, "kpi_exchange_prices", [(at(0), "BTC", "BIN", 1.0)])
    job = build_price_buckets_job(warehouse, tmp_path)
    with pytest.raises(StreamingQueryException):
        CrashBeforeCommit(**vars(job)).drain()
    write_input_file(tmp_path, "kpi_exchange_prices", [(at(1), "BTC", "BIN", 2.0)])
    job.drain()
    assert collect_rows(live.PRICE_BUCKETS.read(warehouse), "quotes", "total") == [
        (2, 3.0)
    ]


def test_checkpoint_reset_does_not_skip_batches(warehouse, tmp_path):
    for price in (1.0, 2.0):
        write_input_file(
            tmp_path / str(price),
            "kpi_exchange_prices",
            [(at(price), "BTC", "BIN", price)],
        )
        job = build_price_buckets_job(warehouse, tmp_path / str(price))
        job.drain()
        shutil.rmtree(job.checkpoint)
    assert collect_rows(live.PRICE_BUCKETS.read(warehouse), "quotes", "total") == [
        (2, 3.0)
    ]


def test_speed_layer_does_not_wait_for_batch_layer(spark, warehouse, tmp_path):
    write_input_file(tmp_path, "topic_messages", [])
    messages = stream_input(spark, str(tmp_path), "topic_messages")
    pending_batches = [
        make_message_rows("RAW_G_PRICES", [{"coin": "BTC"}])
        + make_message_rows("RAW_E_GASSTATION", [{"blockNumber": 1}])
    ]

    def is_price_loaded_before_gas():
        while pending_batches:
            write_input_file(tmp_path, "topic_messages", pending_batches.pop())
        assert not warehouse.has(tables.GAS)
        return bool(warehouse.partitions(tables.PRICES))

    run_jobs(
        build_layer_processors(messages, warehouse, f"{tmp_path}/checkpoint", 10**9),
        is_price_loaded_before_gas,
    )
    assert (
        warehouse.read(tables.PRICES).count() == warehouse.read(tables.GAS).count() == 1
    )


def test_shutdown_flushes_pending_messages(spark, warehouse, tmp_path):
    first, second = make_message_rows(
        "RAW_E_GASSTATION", [{"blockNumber": 1}, {"blockNumber": 2}]
    )
    write_input_file(tmp_path, "topic_messages", [first])
    messages = stream_input(spark, str(tmp_path), "topic_messages")
    job = build_processor(
        messages,
        warehouse,
        f"{tmp_path}/checkpoint",
        routes_for_tables(tables.GAS),
        interval_seconds=86_400,
    )

    def write_message_and_stop():
        write_input_file(tmp_path, "topic_messages", [second])
        return True

    run_jobs([job], until=write_message_and_stop)
    assert collect_rows(warehouse.read(tables.GAS), "block_number") == [(1,), (2,)]


def test_batch_without_routed_messages_writes_nothing(spark, warehouse, tmp_path):
    write_input_file(
        tmp_path, "topic_messages", make_message_rows("RAW_X_UNKNOWN", [json.dumps({})])
    )
    build_processor(
        stream_input(spark, str(tmp_path), "topic_messages"),
        warehouse,
        f"{tmp_path}/checkpoint",
    ).drain()
    assert not (tmp_path / "warehouse").exists()
