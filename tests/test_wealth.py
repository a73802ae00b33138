import json
import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate

import pytest

from chainkpi.operators import balances, inequality
from chainkpi.operators.balances import Period
from chainkpi.plans import wealth, wealth_sql
from chainkpi.sources.broker import read_messages
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    write_input_file,
    collect_rows,
)

SATOSHIS_PER_BTC = 10**8
DAY = date(2024, 1, 24)
WEEK = [DAY + timedelta(days=offset) for offset in range(7)]


def entry(amount_btc, *addresses):
    return {"addresses": list(addresses), "value_sat": amount_btc * SATOSHIS_PER_BTC}


@pytest.fixture
def chains(tmp_path):
    """Write ETH and BTC inputs where account A is issued coins on 20 January and transfers some on 28 January."""
    traces = [(1, None, None, "A", 100, 1, None, at(0))]
    traces += [
        (2, 0, "A", receiver, value, status, call_type, at(days=8))
        for receiver, value, status, call_type in (
            ("B", 30, 1, "call"),
            ("C", 50, 0, "call"),
            ("C", 50, 1, "delegatecall"),
        )
    ]
    traces += [(3, None, None, "A", 1, 1, None, AS_OF)]
    traces += [(4, None, None, "B", 999, 1, None, AS_OF + timedelta(seconds=1))]
    write_input_file(tmp_path, "eth_traces", traces)
    write_input_file(tmp_path, "eth_transactions", [(2, 0, "A", 1, 2, at(days=8))])
    write_input_file(tmp_path, "eth_blocks", [(2, "M", at(days=8))])
    spending_tx = (
        "t2",
        at(days=8),
        [entry(101, "A")],
        [entry(70, "A"), entry(30, "B", "C"), entry(1, "D")],
    )
    write_input_file(
        tmp_path,
        "btc_transactions",
        [("t1", at(0), None, [entry(101, "A")]), spending_tx],
    )
    write_input_file(tmp_path, "api_responses", [])
    return str(tmp_path)


@pytest.fixture
def odd_chain(tmp_path):
    """Write ETH edge cases: null addresses and amounts, overdrafts, fees over 64 bits, missing blocks, negative supply."""
    rng = random.Random(6)
    addresses = [None, "", "é", "😀", *"abcdef"]
    amounts = [None, 0, 1, 7, 10**4, 10**22, 10**22, 10**30]

    def random_timestamp():
        return at(rng.randrange(86_400), days=rng.choice([-30, -2, 4, 5, 8, 10]))

    traces = [
        (
            0,
            0,
            *rng.choices(addresses, k=2),
            rng.choice(amounts),
            rng.choice([1, 1, 1, None]),
            None,
            random_timestamp(),
        )
        for _ in range(120)
    ]
    write_input_file(
        tmp_path,
        "eth_traces",
        [*traces, *traces[:9], (0, 0, "a", None, 10**32, 1, "call", at(days=7))],
    )
    gas_values = [None, 0, 21_000, 10**12]
    transactions = [
        (i % 5, i, rng.choice("abc"), *rng.choices(gas_values, k=2), random_timestamp())
        for i in range(30)
    ]
    write_input_file(tmp_path, "eth_transactions", transactions)
    write_input_file(
        tmp_path,
        "eth_blocks",
        [
            (block_number, "ab"[block_number % 2], at(0))
            for block_number in (0, 1, 2, 9)
        ],
    )
    return str(tmp_path)


def make_daily_balances_df(spark, balances_by_day):
    rows = [
        (day, balance)
        for day, amounts in balances_by_day.items()
        for balance in amounts
    ]
    return make_df(spark, "day date, balance decimal(38,0)", rows)


def reference_gini(amounts):
    return float(
        Fraction(
            sum(abs(a - b) for a in amounts for b in amounts),
            2 * len(amounts) * sum(amounts),
        )
    )


@pytest.fixture(scope="module")
def fortunes():
    rng = random.Random(7)
    skewed = [int(rng.lognormvariate(40, 9)) + 1 for _ in range(300)]
    clustered = [10**9 + rng.randrange(50) for _ in range(201)] + skewed[:3]
    return dict(
        zip(
            WEEK,
            (
                [60, 30, 10],
                [5] * 4,
                [10],
                [1, 1, 2],
                skewed + skewed[:50],
                clustered,
                [3] * 250,
            ),
        )
    )


def test_gini_matches_mean_absolute_difference_definition(spark, fortunes):
    expected = [
        (day, len(amounts), max(amounts), reference_gini(amounts))
        for day, amounts in fortunes.items()
    ]
    assert_rows_equal(
        inequality.gini(make_daily_balances_df(spark, fortunes)), expected
    )


def test_approx_gini_is_within_error_bound(spark, fortunes):
    for day, holder_count, _, gini in collect_rows(
        inequality.approx_gini(make_daily_balances_df(spark, fortunes))
    ):
        assert holder_count == len(fortunes[day]) and 0 <= gini <= 1
        assert gini == pytest.approx(reference_gini(fortunes[day]), abs=0.001)


def test_concentration_metrics_match_cumulative_sum_reference(spark, fortunes):
    expected = []
    for day, amounts in fortunes.items():
        cumulative_sums = list(accumulate(sorted(amounts, reverse=True)))
        majority_holder_count = next(
            count
            for count, total in enumerate(cumulative_sums, 1)
            if 2 * total > cumulative_sums[-1]
        )
        top_share = (
            cumulative_sums[(len(cumulative_sums) - 1) // 100] / cumulative_sums[-1]
        )
        expected.append(
            (
                day,
                len(cumulative_sums),
                reference_gini(amounts),
                top_share,
                majority_holder_count,
            )
        )
    assert_rows_equal(
        inequality.concentration_metrics(make_daily_balances_df(spark, fortunes)),
        expected,
    )


def test_weekly_wealth_run_publishes_exactly_once(spark, chains, tmp_path):
    outbox = str(tmp_path / "outbox")
    for _ in range(2):
        result = wealth.weekly_wealth_run(spark, chains, outbox=outbox)
    expected = [
        (
            "RAW_G_GINI",
            coin,
            AS_OF - timedelta(days=days_ago),
            None,
            gini if days_ago <= 3 else 0.0,
        )
        for coin, gini in (("ETH", 0.44), ("BTC", 0.2))
        for days_ago in range(1, 8)
    ]
    assert_rows_equal(result, [*expected, ("RAW_G_RICH_ACC", "ETH", AS_OF, "A", 69.0)])
    published = collect_rows(
        read_messages(spark, outbox).filter("topic = 'RAW_G_GINI'"),
        "shard",
        "log_offset",
        "payload",
    )
    assert [json.loads(payload)["date"] for *_, payload in published] == [
        day.isoformat() for day in WEEK
    ] * 2


@pytest.mark.parametrize(
    "name",
    [
        "eth_ledger_entries",
        "eth_miner_fees",
        "eth_balance_history",
        "eth_significant_holders",
        "eth_gini_backfill",
        "eth_richest_account",
        "eth_supply_reconciliation",
    ],
)
def test_eth_plans_match_sql_on_edge_cases(spark, odd_chain, name):
    assert assert_matches_sql(
        getattr(wealth, name)(spark, odd_chain),
        odd_chain,
        getattr(wealth_sql, name.upper()),
    )


def test_supply_equals_running_total_of_daily_changes(spark, odd_chain):
    daily_totals = [
        [int(amount) for amount in row[1:5]]
        for row in collect_rows(wealth.eth_supply_reconciliation(spark, odd_chain))
    ]
    changes = (issued - destroyed - lost for issued, destroyed, lost, _ in daily_totals)
    assert list(accumulate(changes)) == [supply for *_, supply in daily_totals]


def test_share_threshold_is_exact_at_max_decimal_precision(spark):
    threshold = 10**33
    amounts = {"at": threshold, "under": threshold - 1, "rest": 9_998 * threshold + 1}
    rows = [(account, DAY, amount) for account, amount in amounts.items()] + [
        ("burn", WEEK[1], -10_000 * threshold)
    ]
    flows_df = make_df(spark, "account string, day date, net_flow decimal(38,0)", rows)
    holders_df = balances.significant_holders(flows_df, Period(DAY, WEEK[3]))
    assert collect_rows(holders_df, "day", "account") == [(DAY, "at"), (DAY, "rest")]


def test_btc_ledger_retains_edge_case_entries(spark, tmp_path):
    max_decimal = 10**38 - 1
    inputs = [
        None,
        {"addresses": None, "value_sat": max_decimal},
        {"addresses": ["B", None, "A"], "value_sat": None},
    ]
    write_input_file(
        tmp_path,
        "btc_transactions",
        [("t", at(0), inputs, [entry(1), entry(1)]), ("empty", at(0), None, [])],
    )
    result = wealth.btc_ledger_entries(spark, str(tmp_path))
    assert collect_rows(result, "side", "entry_no", "account", "value_sat") == [
        ("input", 0, "", 0),
        ("input", 1, "", -max_decimal),
        ("input", 2, "B,A", 0),
        ("output", 0, "", SATOSHIS_PER_BTC),
        ("output", 1, "", SATOSHIS_PER_BTC),
    ]


def test_sampled_gini_matches_exact_gini_of_sample(spark, data_dir):
    sample_df = wealth.btc_holder_sample(spark, data_dir, targets=[100])
    samples_by_day = {}
    for day, holder_count, balance in collect_rows(
        sample_df, "day", "holders", "balance_sat"
    ):
        samples_by_day.setdefault((day, holder_count), []).append(int(balance))
    expected = [
        (day, "BTC", holder_count, len(sample), reference_gini(sample))
        for (day, holder_count), sample in samples_by_day.items()
    ]
    assert all(
        sample_size < holder_count for _, _, holder_count, sample_size, _ in expected
    )
    assert_rows_equal(wealth.btc_gini_daily(spark, data_dir, target=100), expected)


def test_daily_merge_is_incremental_and_idempotent(spark, odd_chain, tmp_path):
    for days_ago in (3, 0, 0, 5):
        as_of = AS_OF - timedelta(days=days_ago)
        result = wealth.eth_balances_daily_merge(
            spark, odd_chain, as_of, str(tmp_path / "warehouse")
        )
    assert_matches_sql(result, odd_chain, wealth_sql.ETH_BALANCES_DAILY_MERGE)
