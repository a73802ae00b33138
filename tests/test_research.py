import math
import random
from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest

from chainkpi.operators import graph, learning, signals, sketches, statistics
from chainkpi.operators.inserts import preview_load
from chainkpi.plans import research, research_sql, serving_sql, wealth_sql
from chainkpi.sources import tables
from chainkpi.sources.broker import read_messages
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    epoch_seconds,
    make_df,
    write_input_file,
    make_message_rows,
    query_sql,
    collect_rows,
)


def assert_quantiles(result, values):
    """Assert that each estimate is one of its day's `values`, with a rank error of at most 0.1% plus one position."""
    values_by_day = {}
    for day, value in sorted(values):
        values_by_day.setdefault(day, []).append(value)
    estimates = collect_rows(result)
    assert {day for day, *_ in estimates} == values_by_day.keys()
    assert [(day, value) for day, *_, value in estimates] == sorted(
        (day, value) for day, *_, value in estimates
    )
    for day, percentile, count, value in estimates:
        min_rank = bisect_left(values_by_day[day], value) + 1
        max_rank = bisect_right(values_by_day[day], value)
        tolerance = count / 1000 + 1
        assert count == len(values_by_day[day]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_balance_and_gas_quantiles_are_within_rank_error_bound(spark, data_dir):
    balances_sql = f"SELECT day, balance_sat FROM ({wealth_sql.BTC_DAILY_BALANCES}) WHERE balance_sat > 0"
    assert_quantiles(
        research.approx_balance_quantiles(spark, data_dir),
        collect_rows(query_sql(data_dir, balances_sql)),
    )
    prices_sql = "SELECT block_timestamp::DATE, gas_price FROM eth_transactions WHERE gas_price IS NOT NULL"
    assert_quantiles(
        research.approx_gas_price_quantiles(spark, data_dir),
        collect_rows(query_sql(data_dir, prices_sql)),
    )


def test_quantiles_preserve_integers_beyond_double_precision(spark):
    rng = random.Random(9)
    values = [(date(2024, 1, 1), 2**62 + rng.randrange(3_000)) for _ in range(20_000)]
    values += [
        (date(2024, 1, 2), value) for value in (0, 5, 2**53 + 1, 2**63 - 1)
    ] + [(date(2024, 1, 3), 7)]
    df = make_df(
        spark, "day date, price bigint", [*values, (date(2024, 1, 4), None)]
    ).repartition(4)
    assert_quantiles(
        sketches.estimate_daily_quantiles(df, "price", [10, 35, 50, 90, 99]), values
    )


def test_approx_active_addresses_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact = collect_rows(query_sql(data_dir, research_sql.EXACT_ACTIVE_ADDRESSES))
    for approx_row, exact_row in zip(
        collect_rows(research.approx_active_addresses(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2] and approx_row[2:] == pytest.approx(
            exact_row[2:], rel=0.05, abs=2
        )


def test_approx_gini_of_all_holders_is_within_tolerance(spark, data_dir):
    exact = collect_rows(query_sql(data_dir, research_sql.EXACT_ETH_GINI_ALL_HOLDERS))
    expected = [
        (day, holders, pytest.approx(gini, abs=0.001)) for day, holders, gini in exact
    ]
    assert (
        collect_rows(research.approx_eth_gini_all_holders(spark, data_dir)) == expected
    )


def test_gas_regression_matches_numpy_least_squares(spark, data_dir):
    sql = f"""SELECT * FROM (SELECT safe_gas_price, gas_used / gas_limit, tx_count, block_time
        FROM ({serving_sql.ETH_BLOCKS_WITH_GAS}) WHERE gas_limit > 0) WHERE COLUMNS(*) IS NOT NULL"""
    examples = np.array(collect_rows(query_sql(data_dir, sql)))
    target = examples[:, 0]
    features = np.column_stack([np.ones(len(examples)), examples[:, 1:]])
    coefficients, (residual,), *_ = np.linalg.lstsq(features, target)
    r_squared = 1 - residual / len(target) / target.var()
    terms = zip(["intercept", "fullness", "tx_count", "block_time"], coefficients)
    assert_rows_equal(
        research.gas_price_regression(spark, data_dir),
        [(*term, len(target), r_squared) for term in terms],
    )


@pytest.mark.parametrize(
    ("second_feature", "target", "expected"),
    [
        ("0.1D", "id", []),
        ("0.3D * id + 1e3", "id", []),
        ("IF(id < 2, id * id, NULL)", "id", []),
        (
            "id * id",
            "0.1D",
            [("intercept", 0.1, 50, None), ("a", 0.0, 50, None), ("b", 0.0, 50, None)],
        ),
    ],
)
def test_degenerate_regressions(spark, second_feature, target, expected):
    examples = spark.range(50).selectExpr(
        "id AS a", f"{second_feature} AS b", f"{target} AS y"
    )
    assert_rows_equal(statistics.fit_least_squares(examples, "y", ["a", "b"]), expected)


def test_correlations_list_every_pair_even_without_data(spark, tmp_path):
    for name in (
        "kpi_exchange_prices",
        "kpi_eth_blocks",
        "kpi_nodes",
        "eth_transactions",
        "btc_transactions",
    ):
        write_input_file(tmp_path, name, [])
    days = [0, 1, 2, 3, 5, 7, 8, 9, 10]
    write_input_file(
        tmp_path,
        "kpi_prices",
        [(at(days=day), "BTC", day + 1.0, None, day % 3 or None, None) for day in days],
    )
    write_input_file(
        tmp_path,
        "kpi_btc_blocks",
        [(at(days=day), None, None, 0.1, None, None, None) for day in days],
    )
    posts = [
        {
            "timestamp": epoch_seconds(days=day),
            "msgId": day,
            "coin": "BTC",
            "weightedScore": day // 8,
        }
        for day in days
    ]
    write_input_file(
        tmp_path, "topic_messages", make_message_rows("RAW_G_STOCKTWITS_FETCHER", posts)
    )
    input_dir = str(tmp_path)
    assert (
        assert_matches_sql(
            research.kpi_correlations(spark, input_dir),
            input_dir,
            research_sql.KPI_CORRELATIONS,
        )
        == 252
    )
    forecast = research.sentiment_price_forecast(spark, input_dir)
    assert (
        assert_matches_sql(forecast, input_dir, research_sql.SENTIMENT_PRICE_FORECAST)
        == 2
    )


def test_correlations_match_hand_computed_values(spark):
    schema = ", ".join(
        [
            "coin string, day date",
            *(f"{metric} double" for metric in statistics.METRICS),
        ]
    )
    metrics_by_day = {
        0: (1.0, 1.0),
        1: (2.0, 3.0),
        2: (3.0, 2.0),
        3: (None, 1.0),
        7: (None, 5.0),
    }
    panel = make_df(
        spark,
        schema,
        [
            ("BTC", at(days=d).date(), *pair, 4.0, *[None] * 4)
            for d, pair in metrics_by_day.items()
        ],
    )
    price_correlations = statistics.compute_lagged_correlations(panel).filter(
        "coin = 'BTC' AND metric_a = 'price' AND pairs > 0"
    )
    expected = [
        ("volume_24h", 0, 3, 0.5),
        ("volume_24h", 1, 3, -1.0),
        ("volume_24h", 7, 1, None),
    ]
    expected += [("spread", 0, 3, None), ("spread", 1, 3, None), ("spread", 7, 1, None)]
    assert_rows_equal(price_correlations.drop("coin", "metric_a"), expected)


def test_backtest_has_no_lookahead_bias(spark):
    sentiments = [0.0, 0.5, -0.5, 1.0, 0.25, -1.0, 0.75]
    # The first five returns are linear in sentiment. The sixth is an outlier that must only affect the seventh day's fit.
    returns = [0.01 + 0.1 * sentiment for sentiment in sentiments[:5]] + [0.5]
    prices = [
        (at(days=2 * day), "ETH", math.exp(sum(returns[:day]))) for day in range(7)
    ]
    news = [
        (at(days=2 * day), "ETH", sentiment) for day, sentiment in enumerate(sentiments)
    ]
    result = statistics.backtest_sentiment(
        make_df(spark, "ts timestamp, coin string, price double", prices),
        make_df(spark, "ts timestamp, coin string, weighted_score double", news),
    )
    refit_prediction = float(np.polyval(np.polyfit(sentiments[:6], returns, 1), 0.75))
    assert_rows_equal(
        result.drop("coin", "day"),
        [(5, -1.0, -0.09, 0.5), (6, 0.75, refit_prediction, None)],
    )


def test_classifier_is_accurate_on_held_out_posts(spark, data_root):
    result = research.post_sentiment_classifier(spark, str(data_root / "sf0.1"))
    posts = collect_rows(result, "subset", "label", "predicted", "p_bullish")
    correct = [
        label == predicted for subset, label, predicted, _ in posts if subset == "test"
    ]
    assert sum(correct) / len(correct) >= 0.7
    assert all(0 <= probability <= 1 for *_, probability in posts)


def test_classifier_uses_only_text_features(spark):
    # Synthetic posts.
    texts = [
        (1, "up up moon"),
        (-1, "down"),
        (None, "Moon"),
        (None, "Moon"),
        (None, ""),
        (None, "unseen"),
    ]
    schema = "coin string, msg_id bigint, label int, clean_text string"
    posts = make_df(
        spark, schema, [("BTC", msg_id, *post) for msg_id, post in enumerate(texts)]
    )
    p_bullish = dict(
        collect_rows(
            learning.classify_posts(posts, posts.filter("label IS NOT NULL")),
            "msg_id",
            "p_bullish",
        )
    )
    assert (
        p_bullish[1] < 0.5 < p_bullish[2] == p_bullish[3]
        and p_bullish[4] == p_bullish[5] == 0.5
    )
    assert collect_rows(
        learning.classify_posts(posts, posts.filter("label = 1")), "p_bullish"
    ) == [(0.5,)] * len(texts)


def test_holder_segments_are_deterministic_with_low_within_cluster_variance(
    spark, data_dir
):
    first, second = (
        collect_rows(research.eth_holder_segments(spark, data_dir)) for _ in range(2)
    )
    assert first == second
    features_sql = f"""SELECT address, log10(1 + greatest(sum(value_wei), 0) / 1e18), log10(1 + count_if(leg = 'sent')),
        log10(1 + count_if(leg = 'received')) FROM ({wealth_sql.ETH_LEDGER_ENTRIES}) GROUP BY ALL"""
    assert_rows_equal(
        [row[:4] for row in first], collect_rows(query_sql(data_dir, features_sql))
    )
    points = np.array([row[1:4] for row in first])
    segments = np.array([row[4] for row in first])
    within_cluster_variance = sum(
        points[segments == segment].var(axis=0).sum() * (segments == segment).mean()
        for segment in range(5)
    )
    assert within_cluster_variance <= 0.4 * points.var(axis=0).sum()


@pytest.mark.parametrize(
    "values", [[], [1.0, 1.0], [0.0] * 50 + [1e-7, 2e-7, 3e-7, 5.0, 9.0]]
)
def test_segment_count_is_min_of_k_and_distinct_points(spark, values):
    segmented = collect_rows(
        learning.segment(
            make_df(spark, "x double", [(value,) for value in values]), ["x"], 5
        )
    )
    assert len(segmented) == len(values)
    assert {segment for _, segment in segmented} == set(range(min(5, len(set(values)))))


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(10)
    edges = [(f"chain{i:04}", f"chain{i + 1:04}") for i in range(2_000)]
    edges += [("hub", f"leaf{i}") for i in range(300)]
    edges += [tuple(map(str, rng.sample(range(900), 2))) for _ in range(450)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    actual = {}
    for node, component_id in collect_rows(
        graph.connected_components(make_df(spark, "a string, b string", edges))
    ):
        actual.setdefault(component_id, []).append(node)
    assert sorted(actual.values()) == sorted(
        map(sorted, set(component_by_node.values()))
    )


def test_addresses_are_clustered_by_common_inputs_only(spark):
    def make_entries(*address_lists):
        return [
            {"addresses": addresses, "value_sat": None} for addresses in address_lists
        ]

    tx_inputs = [
        make_entries(["c", None], None, ["😀"]) + [None],
        make_entries(["😀", "\uffff"], [""]),
        make_entries(["x", "x"]),
        None,
    ]
    rows = [
        (str(i), at(0), inputs, make_entries(["y", "z", "c"]))
        for i, inputs in enumerate(tx_inputs)
    ]
    clusters = graph.address_clusters(make_df(spark, "btc_transactions", rows))
    assert_rows_equal(
        clusters,
        [(a, "", 4) for a in ("", "c", "\uffff", "😀")] + [(a, a, 1) for a in "xyz"],
    )


def test_shortest_hop_counts_follow_directed_edges_to_any_depth(spark):
    edges = [
        ("o", "b"),
        ("o", "a"),
        ("b", "n0"),
        ("a", "n0"),
        ("a", "a"),
        ("n3", "o"),
        ("x", "o"),
        ("o", None),
    ]
    edges += [(f"n{i}", f"n{i + 1}") for i in range(8)]
    origin = make_df(spark, "address string", [("o",)])
    hop_counts = graph.shortest_hop_counts(
        origin, make_df(spark, "source string, target string", edges * 2)
    )
    chain = [(f"n{i + 1}", i + 3, f"n{i}") for i in range(8)]
    assert_rows_equal(
        hop_counts,
        [("o", 0, None), ("a", 1, "o"), ("b", 1, "o"), ("n0", 2, "a"), *chain],
    )


def test_growing_token_is_recommended_without_lookahead(spark, tmp_path):
    def make_metrics(token, day, growth_rate):
        level = math.exp(growth_rate * day)
        return {
            "timestamp": epoch_seconds(days=day),
            "token": token,
            "holdersCount": int(1000 * level),
            "rate": level,
        }

    growth_rates = {"UP": 0.1, "FLAT": 0, "DOWN": -0.1}
    history = [
        make_metrics(token, day, growth_rate)
        for token, growth_rate in growth_rates.items()
        for day in range(4)
    ]
    write_input_file(
        tmp_path,
        "topic_messages",
        make_message_rows(
            "RAW_E_TOKEN", [*history, make_metrics("NEW", 3, 1), {"token": "NIL"}]
        ),
    )
    scores = research.token_recommendation_scores(
        spark, str(tmp_path), outbox=f"{tmp_path}/outbox"
    )
    latest_scores = dict(
        collect_rows(scores.filter("day = '2024-01-23'"), "token", "score")
    )
    assert (
        0
        < latest_scores.pop("DOWN")
        < latest_scores.pop("FLAT")
        < latest_scores.pop("UP")
        < 1
        and not latest_scores
    )
    loaded = preview_load(
        read_messages(spark, f"{tmp_path}/outbox"), tables.RECOMMENDATIONS
    )
    assert collect_rows(loaded, "token", "score") == collect_rows(
        scores.filter("recommended"), "token", "score"
    )
    assert collect_rows(loaded, "token") == [("UP",)] * 2
    earlier_scores = research.token_recommendation_scores(
        spark, str(tmp_path), as_of=at(days=3)
    )
    assert_rows_equal(earlier_scores, collect_rows(scores.filter("day = '2024-01-22'")))


def test_injected_halving_and_fork_are_each_detected_once(spark, tmp_path):
    rng = random.Random(11)

    def make_coinbase_tx(day, index):
        reward = int((50 if day < 12 else 25) * 10**8 * rng.uniform(1, 1.05))
        return (
            f"{day}-{index}",
            at(index, day),
            [],
            [{"addresses": ["miner"], "value_sat": reward}, None],
        )

    def make_block_stats(day, index):
        minutes = (
            rng.uniform(9.5, 10.5)
            * (1.8 if 22 <= day < 25 else 1)
            * (9 if index == 0 else 1)
        )
        return (at(index, day), minutes, None, 1e13, None, None, None)

    write_input_file(
        tmp_path,
        "btc_transactions",
        [make_coinbase_tx(day, index) for day in range(30) for index in range(5)],
    )
    write_input_file(
        tmp_path,
        "kpi_btc_blocks",
        [make_block_stats(day, index) for day in range(30) for index in range(5)],
    )
    assert (
        research.btc_special_event_detection(
            spark, str(tmp_path), f"{tmp_path}/outbox"
        ).count()
        == 30
    )
    events = collect_rows(
        preview_load(read_messages(spark, f"{tmp_path}/outbox"), tables.SPECIAL_EVENTS)
    )
    assert events == [
        (at(-36_000, days=12), signals.HALVING_EVENT),
        (at(-36_000, days=22), signals.FORK_EVENT),
    ]


def test_reward_noise_is_not_detected_as_halving(spark, data_dir):
    assert (
        research.btc_special_event_detection(spark, data_dir)
        .filter("event_name IS NOT NULL")
        .isEmpty()
    )
