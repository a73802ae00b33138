"""Tests for the chain activity jobs. All transactions are synthetic."""

import json

from chainkpi.operators.inserts import preview_load
from chainkpi.plans import activity
from chainkpi.sources.broker import read_messages
from chainkpi.sources.tables import SPECIAL_EVENTS
from tests.support import (
    NO_COALESCE_CONF,
    assert_rows_equal,
    at,
    write_input_file,
    collect_rows,
    spark_settings,
)


def btc(tx_id, timestamp, inputs, outputs):
    def make_entries(values):
        return values and [{"addresses": ["a"], "value_sat": value} for value in values]

    return str(tx_id), timestamp, make_entries(inputs), make_entries(outputs)


def test_daily_fees_match_hand_computed_values(spark, tmp_path):
    transactions = [
        (0, [10, 10], [19]),
        (0, [5, None], None),
        (0, [1], [4]),
        (0, [100], []),
        (0, [], [50]),
        (0, None, [50]),
    ]
    transactions += [(1, [None], [2]), (1, [0], [2]), (1, [0], [9]), (2, [], [50])]
    write_input_file(
        tmp_path,
        "btc_transactions",
        [
            btc(n, at(days=day), *amounts)
            for n, (day, *amounts) in enumerate(transactions)
        ],
    )
    with spark_settings(spark, NO_COALESCE_CONF):
        daily_fees = activity.btc_daily_fees(spark, str(tmp_path), f"{tmp_path}/outbox")
    assert_rows_equal(
        daily_fees,
        [
            (at().date(), 4, 126, 103, 3.0, 103 / 126),
            (at(days=1).date(), 3, 0, -13, -2.0, None),
        ],
    )
    payload = json.loads(
        collect_rows(read_messages(spark, f"{tmp_path}/outbox"), "payload")[-1][0]
    )
    assert (
        payload["date"],
        payload["coin"],
        payload["totalFeeSat"],
        payload["feeShare"],
    ) == ("2024-01-21", "BTC", -13, None)


def test_activity_kpis_match_hand_computed_values(spark, tmp_path):
    write_input_file(
        tmp_path,
        "btc_transactions",
        [btc(1, at(0), [9], [4, 3, None]), btc(2, at(119), [], [50])],
    )
    write_input_file(tmp_path, "eth_blocks", [])
    write_input_file(
        tmp_path,
        "eth_transactions",
        [(1, 0, "a", 1, 1, at(0)), (1, 1, "a", 1, 1, at(0))],
    )
    traces = [
        (0, "a", 5, 1, "call", 0),
        (0, "a", 7, 0, None, 120),
        (1, "a", 8, 1, "staticcall", 0),
    ]
    traces += [(None, None, 9, 1, None, 0)] * 2
    write_input_file(
        tmp_path,
        "eth_traces",
        [
            (1, tx, sender, "b", *rest, at(second))
            for tx, sender, *rest, second in traces
        ],
    )
    kpis = activity.chain_activity_kpis(spark, str(tmp_path), f"{tmp_path}/outbox")
    assert_rows_equal(
        kpis,
        [
            ("BTC", at(0), 2, 7, None),
            ("ETH", at(0), 2, 5, 1),
            ("ETH", at(120), 0, 0, 0),
        ],
    )
    counts_by_topic = dict(
        collect_rows(
            read_messages(spark, f"{tmp_path}/outbox").groupBy("topic").count()
        )
    )
    assert counts_by_topic == {
        "RAW_G_T_PER_TIME": 3,
        "RAW_G_VOLUME": 3,
        "RAW_E_SMART_EXEC": 2,
    }


def test_detects_only_confirmed_forks_and_halvings(spark, tmp_path):
    subsidies = [50, 50, 25, 50, None, 50, 25, 0, 25, 25, 25, 12]
    main_chain = [
        (number, number - 1 if number else None, subsidy)
        for number, subsidy in enumerate(subsidies)
    ]
    short_branch = [(20, 2, 50), (21, 20, 50)]
    confirmed_branch = [(30, 7, 25), (31, 30, 25), (32, 31, 25)]
    orphans = [(40, 99, 1)]
    rows = [
        (
            number,
            parent,
            number,
            at(-number),
            None if subsidy is None else subsidy + 3,
            3,
        )
        for number, parent, subsidy in main_chain
        + short_branch
        + confirmed_branch
        + orphans
    ]
    write_input_file(tmp_path, "btc_block_headers", rows)
    events = activity.btc_chain_events(
        spark, str(tmp_path), f"{tmp_path}/outbox", confirmations=3
    )
    assert_rows_equal(
        events,
        [
            ("Chain split", 7, 7, at(-7), 2, None),
            ("Reward cut", 6, 6, at(-6), None, 25),
        ],
    )
    loaded_events = preview_load(
        read_messages(spark, f"{tmp_path}/outbox"), SPECIAL_EVENTS
    )
    assert collect_rows(loaded_events) == [
        (at(-7), "Chain split"),
        (at(-6), "Reward cut"),
    ]
