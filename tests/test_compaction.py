from datetime import timedelta

import pytest

from chainkpi.operators import retention
from chainkpi.operators.retention import RetentionPolicy, DownsampleRule
from chainkpi.plans.compaction import (
    FIVE_MINUTES,
    ONE_DAY,
    TEN_MINUTES,
    compact,
    build_retention_policies,
)
from chainkpi.sources import tables
from chainkpi.sources.warehouse import Warehouse
from tests.support import (
    AS_OF,
    assert_rows_equal,
    list_data_files,
    make_df,
    collect_rows,
    stopping_at,
)

SECONDS_PER_DAY = 86_400


def seconds_ago(seconds):
    return AS_OF - timedelta(seconds=seconds)


def append_nodes(warehouse, counts_by_age):
    rows = [
        (seconds_ago(age), "DE", "BTC", nodes) for age, nodes in counts_by_age.items()
    ]
    warehouse.append(tables.NODES, make_df(warehouse.spark, tables.NODES.schema, rows))


def read_node_counts(warehouse):
    return {
        (AS_OF - ts).total_seconds(): nodes
        for ts, nodes in collect_rows(warehouse.read(tables.NODES), "ts", "nodes")
    }


def test_buckets_are_aligned_to_as_of_time(spark):
    blocks = [(-5, 105, 1, 1), (SECONDS_PER_DAY, 104, 10, 1)]
    blocks += [
        (SECONDS_PER_DAY + 1, 103, 11, 2),
        (SECONDS_PER_DAY + 300, 102, 20, 5),
        (SECONDS_PER_DAY + 301, 101, 30, 7),
    ]
    rows = [
        (seconds_ago(age), number, size, None, None, None, count)
        for age, number, size, count in blocks
    ]
    result = retention.compacted(
        make_df(spark, tables.ETH_BLOCKS.schema, rows),
        retention.ETH_BLOCKS,
        FIVE_MINUTES,
    )
    assert collect_rows(result) == [
        rows[4],
        (seconds_ago(SECONDS_PER_DAY + 300), 102, 15, None, None, None, 4),
        rows[1],
        rows[0],
    ]


@pytest.mark.parametrize(
    ("rule", "values", "expected"),
    [
        (
            retention.EXCHANGE_PRICES_RULE,
            [
                ("BTC", "BIN", 10.0),
                ("BTC", "BIN", None),
                ("BTC", "BIN", 30.0),
                ("BTC", "KRA", 7.0),
            ],
            {0: ("BTC", "BIN", 20.0), 3: ("BTC", "KRA", 7.0)},
        ),
        (
            retention.PRICES,
            [
                ("BTC", 1.0, 100.0, 4.0, -0.5),
                ("BTC", 3.0, 900.0, 8.0, 0.25),
                ("ETH", 5.0, None, None, None),
            ],
            {0: ("BTC", 2.0, 900.0, 6.0, -0.125), 2: ("ETH", 5.0, None, None, None)},
        ),
        (
            retention.BTC_BLOCKS,
            [(8.0, 1.0, 2.0, 3.0, None, 500), (12.0, 3.0, 6.0, 9.0, 4.0, 700)],
            {0: (10.0, 2.0, 4.0, 6.0, 4.0, None)},
        ),
    ],
    ids=[
        "exchange prices",
        "quotes keep the highest market cap",
        "network statistics lose the block size",
    ],
)
def test_single_bucket_matches_hand_computed_values(spark, rule, values, expected):
    rows = [
        (seconds_ago(2 * SECONDS_PER_DAY - second), *row)
        for second, row in enumerate(values)
    ]
    result = retention.compacted(
        make_df(spark, rule.table.schema, rows), rule, TEN_MINUTES
    )
    assert_rows_equal(
        result,
        [
            (seconds_ago(2 * SECONDS_PER_DAY - second), *row)
            for second, row in expected.items()
        ],
    )


def test_integer_means_are_exact(warehouse):
    buckets = [(2**63 - 1, 2**63 - 4), (-3, -4), (None, None), (None, 5)]
    counts_by_age = {
        day * SECONDS_PER_DAY - n: count
        for day, counts in enumerate(buckets, 2)
        for n, count in enumerate(counts)
    }
    append_nodes(warehouse, counts_by_age)
    compact(warehouse, {retention.NODES_RULE: ONE_DAY})
    assert read_node_counts(warehouse) == {
        2 * SECONDS_PER_DAY: 2**63 - 2,
        3 * SECONDS_PER_DAY: -3,
        4 * SECONDS_PER_DAY: None,
        5 * SECONDS_PER_DAY: 5,
    }


def test_bucket_spanning_midnight_is_fully_compacted_and_rerun_is_idempotent(warehouse):
    append_nodes(warehouse, {3 * SECONDS_PER_DAY + 30: 1, 3 * SECONDS_PER_DAY - 30: 4})
    for _ in range(2):
        compact(
            warehouse,
            {
                retention.NODES_RULE: RetentionPolicy(
                    seconds_ago(-120), delay=SECONDS_PER_DAY, interval=300
                )
            },
        )
        assert read_node_counts(warehouse) == {3 * SECONDS_PER_DAY + 30: 3}


def test_crash_between_partitions_of_a_bucket_does_not_double_count(warehouse):
    append_nodes(warehouse, {3 * SECONDS_PER_DAY + 30: 1, 3 * SECONDS_PER_DAY - 30: 9})
    policies = {
        retention.NODES_RULE: RetentionPolicy(
            seconds_ago(-120), delay=SECONDS_PER_DAY, interval=300
        )
    }
    with stopping_at(Warehouse, "fill"):
        compact(warehouse, policies)
    compact(warehouse, policies)
    assert read_node_counts(warehouse) == {3 * SECONDS_PER_DAY + 30: 5}


def test_daily_run_rewrites_only_newly_eligible_partitions_or_those_with_late_data(
    warehouse,
):
    append_nodes(
        warehouse,
        {
            5 * SECONDS_PER_DAY: 1,
            4 * SECONDS_PER_DAY: 1,
            4 * SECONDS_PER_DAY - 1: 3,
            10: 1,
            20: 3,
        },
    )
    compact(warehouse, {retention.NODES_RULE: ONE_DAY})
    files_before = list_data_files(warehouse, tables.NODES)
    append_nodes(warehouse, {4 * SECONDS_PER_DAY - 2: 10})
    compact(
        warehouse,
        {
            retention.NODES_RULE: RetentionPolicy(
                seconds_ago(-SECONDS_PER_DAY),
                delay=SECONDS_PER_DAY,
                interval=SECONDS_PER_DAY,
            )
        },
    )
    files_after = list_data_files(warehouse, tables.NODES)
    assert read_node_counts(warehouse) == {
        5 * SECONDS_PER_DAY: 1,
        4 * SECONDS_PER_DAY: 6,
        20: 2,
    }
    assert [files_after[day] == files_before[day] for day in sorted(files_before)] == [
        True,
        False,
        False,
    ]


def test_partial_failure_loses_no_data_and_can_be_retried(spark, warehouse):
    counts_by_age = {3 * SECONDS_PER_DAY: 1, 3 * SECONDS_PER_DAY - 1: 3}
    append_nodes(warehouse, counts_by_age)
    warehouse.append(
        tables.EXCHANGE_PRICES,
        make_df(
            spark,
            "kpi_exchange_prices",
            [(seconds_ago(3 * SECONDS_PER_DAY), "BTC", "BIN", 1.0)],
        ),
    )
    invalid_rule = DownsampleRule(
        tables.EXCHANGE_PRICES,
        retention.EXCHANGE_PRICES_RULE.topic,
        {"price": "no_such_function({0})"},
    )
    with pytest.raises(Exception, match="no_such_function"):
        compact(warehouse, {retention.NODES_RULE: ONE_DAY, invalid_rule: ONE_DAY})
    assert collect_rows(warehouse.read(tables.EXCHANGE_PRICES), "price") == [(1.0,)]
    assert read_node_counts(warehouse) == {3 * SECONDS_PER_DAY: 2}
    compact(warehouse, {retention.NODES_RULE: ONE_DAY})
    assert read_node_counts(warehouse) == {3 * SECONDS_PER_DAY: 2}


@pytest.mark.parametrize(
    ("delay", "expected"),
    [("60", {retention.PRICES: RetentionPolicy(AS_OF, 60, 300)}), ("1.5", {})],
)
def test_retention_policy_requires_positive_interval_and_integer_delay(
    spark, delay, expected
):
    intervals = [
        ("RAW_G_PRICES", 300),
        ("RAW_E_BLOCK", 0),
        ("RAW_B_BLOCK", None),
        ("RAW_E_TOKEN", 60),
    ]
    config = make_df(spark, "topic string, aggregation_interval bigint", intervals)
    settings = make_df(spark, tables.SETTINGS.schema, [("aggregation_delay", delay)])
    assert build_retention_policies(config, settings, AS_OF) == expected
