"""Tests for the feed fetch jobs. All API responses, valid and malformed, are synthetic."""

import json
import random
from operator import itemgetter

import pytest

from chainkpi.operators import feeds
from chainkpi.operators.inserts import preview_load
from chainkpi.operators.messages import decode
from chainkpi.plans import fetch
from chainkpi.sources import tables, topics
from chainkpi.sources.broker import from_kafka_records, read_messages, to_kafka_records
from chainkpi.sources.inputs import read_input
from tests.support import (
    NO_COALESCE_CONF,
    assert_rows_equal,
    at,
    epoch_seconds,
    make_df,
    write_input_file,
    make_response_rows,
    collect_rows,
    spark_settings,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a fetch job on duplicated responses and returns its result and messages by topic."""

    def run_job(job, feed, bodies):
        write_input_file(
            tmp_path, "api_responses", make_response_rows(feed, bodies) * 2
        )
        result = job(spark, str(tmp_path), str(tmp_path / "outbox"))
        published = {}
        for topic, *_, payload in collect_rows(
            read_messages(spark, str(tmp_path / "outbox"))
        ):
            published.setdefault(topic, []).append(json.loads(payload))
        return result, published

    return run_job


def quote(**overrides):
    return {
        "quote": {
            "USD": {
                "price": 10,
                "market_cap": 20,
                "volume_24h": 30,
                "percent_change_24h": 2.5,
                **overrides,
            }
        }
    }


def without_key(mapping, excluded_key):
    return {key: value for key, value in mapping.items() if key != excluded_key}


def test_invalid_quote_does_not_affect_other_coins(run):
    first = {
        "1": quote(market_cap=None),
        "1027": quote(percent_change_24h=None),
        "2539": quote(),
        "7": 5,
    }
    second = {
        "1": quote(price="n/a"),
        "1027": {"quote": {"USD": {"percent_change_24h": 1}}},
    }
    result, published = run(
        fetch.fetch_coin_quotes,
        "quotes",
        [{"data": first}, {"data": second}, {}, "{", None],
    )
    assert_rows_equal(
        result,
        [
            (0, "BTC", at(0), 10.0, None, 30.0, 0.025),
            (0, "REN", at(0), 10.0, 20.0, 30.0, 0.025),
        ],
    )
    assert published["RAW_G_PRICES"][0] == dict(
        timestamp=epoch_seconds(0),
        coin="BTC",
        price=10,
        marketCap=None,
        volume24h=30,
        change24h=0.025,
    )
    errors = published["RAW_FETCH_ERRORS"]
    assert sorted(error["timestamp"] - epoch_seconds(0) for error in errors) == [
        0,
        1,
        1,
        1,
        2,
        3,
        4,
    ]
    assert {error["topic"] for error in errors} == {"RAW_G_PRICES"}


def test_each_tracked_market_yields_a_price_or_an_error(run):
    markets = {
        "market:bitstamp:btcusd": 5,
        "market:kraken:ethusdt": None,
        "market:okex:btcusdt": "halted",
    }
    markets |= {"market:bitstamp:ethusdt": 6, "market:Huobi:btcusdt": 7}
    result, published = run(
        fetch.fetch_exchange_prices,
        "markets",
        [{"result": markets}, {}, {"result": []}],
    )
    assert_rows_equal(
        result, [(0, "BTC", "BIT", at(0), 5.0), (0, "ETH", "KRA", at(0), None)]
    )
    assert len(published["RAW_FETCH_ERRORS"]) == 8 + 10 + 1


def test_network_stats_accept_numeric_strings(run):
    stats = {
        "timestamp": epoch_seconds(0.25) * 1000,
        "minutes_between_blocks": "9.5",
        "nextretarget": 1,
        "difficulty": 2e13,
    }
    stats |= {
        "estimated_btc_sent": 3,
        "miners_revenue_btc": 4,
        "blocks_size": "9007199254740993.9",
    }
    invalid_stats = [
        {**stats, "difficulty": "n/a"},
        {**stats, "timestamp": 1e30},
        {**stats, "blocks_size": 1e30},
    ]
    invalid_stats.append(without_key(stats, "nextretarget"))
    result, published = run(
        fetch.fetch_btc_network_stats, "btc_stats", [stats, *invalid_stats]
    )
    assert_rows_equal(
        result, [(0, at(0.25), 9.5, 1.0, 2e13, 3.0, 4.0, 9007199254740993)]
    )
    assert len(published["RAW_FETCH_ERRORS"]) == 4


def test_head_block_is_published_when_block_number_changes(run):
    polls = [
        {"number": number, "transactions": ["a", None]}
        for number in (1, 1, 2, None, 2, 1)
    ]
    result, published = run(
        fetch.fetch_eth_head_blocks,
        "eth_head",
        [*polls, {"number": 3, "transactions": [5]}],
    )
    assert collect_rows(result, "seq", "identifier", "tx_count") == [
        (0, 1, 2),
        (2, 2, 2),
        (5, 1, 2),
    ]
    assert len(published["RAW_FETCH_ERRORS"]) == 2


def test_gas_quotes_are_independent_of_batching_and_restarts(spark, tmp_path):
    block_numbers = random.Random(3).choices([1, 2, None], k=120) + [None, None, 1, 1]
    polls = make_response_rows(
        "gas", [{"blockNum": number} for number in block_numbers]
    )
    valid_polls = [(seq, number) for seq, number in enumerate(block_numbers) if number]
    expected = [
        poll
        for poll, previous in zip(valid_polls, [(None, None), *valid_polls])
        if poll[1] != previous[1]
    ]
    with spark_settings(spark, NO_COALESCE_CONF):
        for batch in (
            polls[:50],
            polls[40:120],
            polls[:5],
            polls[120:122],
            polls[122:],
        ):
            write_input_file(tmp_path, "api_responses", reversed(batch))
            result = fetch.fetch_gas_quotes_stream(
                spark, str(tmp_path), f"{tmp_path}/outbox", f"{tmp_path}/state"
            )
    assert collect_rows(result, "seq", "block_number") == expected
    assert read_messages(spark, f"{tmp_path}/outbox").count() == len(
        expected
    ) + block_numbers.count(None)


def test_late_polls_are_reordered_and_published_exactly_once(spark, tmp_path):
    block_numbers = [1, 2, None, 1, 3, 3]
    polls = [
        (seq, "gas", at(days=2 * seq), json.dumps({"blockNum": number}))
        for seq, number in enumerate(block_numbers)
    ]
    for batch_seqs in ([0, 3, 5], [1, 2], [4, 2, 1]):
        write_input_file(tmp_path, "api_responses", [polls[seq] for seq in batch_seqs])
        result = fetch.fetch_gas_quotes_stream(
            spark, str(tmp_path), f"{tmp_path}/outbox", f"{tmp_path}/state"
        )
    assert collect_rows(result, "seq", "block_number") == [
        (0, 1),
        (1, 2),
        (3, 1),
        (4, 3),
    ]
    assert collect_rows(read_messages(spark, f"{tmp_path}/outbox"), "ingest_ts") == [
        (poll[2],) for poll in polls
    ]


def test_all_feeds_job_resumes_after_single_feed_run_and_late_original_corrects_post(
    spark, tmp_path
):
    def make_body(text):
        return {
            "messages": [
                {"id": 1, "body": text, "created_at": "2024-01-20T09:00:00Z"},
                "broken",
            ]
        }

    original, edited = make_response_rows(
        "social:BTC.X", [make_body("good"), make_body("bad")], first_seq=1
    )
    job_dirs = str(tmp_path), f"{tmp_path}/outbox", f"{tmp_path}/state"
    lexicon = ["header", "good,valence,2", "bad,valence,-2"]
    write_input_file(
        tmp_path,
        "lookup_lines",
        [
            ("lexicon.csv", line_number, line)
            for line_number, line in enumerate(lexicon, 1)
        ],
    )
    write_input_file(
        tmp_path,
        "api_responses",
        [*make_response_rows("gas", [{"blockNum": 1}]), edited],
    )
    fetch.fetch_gas_quotes_stream(spark, *job_dirs)
    fetch.fetch_all_feeds(spark, *job_dirs)
    write_input_file(tmp_path, "api_responses", [edited, original])
    counts = dict(collect_rows(fetch.fetch_all_feeds(spark, *job_dirs)))
    assert counts == {
        "RAW_E_GASSTATION": 1,
        "RAW_FETCH_ERRORS": 2,
        "RAW_G_STOCKTWITS_FETCHER": 2,
    }
    assert collect_rows(
        preview_load(read_messages(spark, job_dirs[1]), tables.NEWS), "sentiment_score"
    ) == [(0.4588,)]


def test_duplicate_json_key_in_untracked_coin_does_not_drop_quotes(run):
    tracked_quotes_json = json.dumps(dict.fromkeys(feeds.COIN_IDS.values(), quote()))[
        1:-1
    ]
    result, published = run(
        fetch.fetch_coin_quotes,
        "quotes",
        [f'{{"data": {{"9": {{"a": 1, "a": 2}}, {tracked_quotes_json}}}}}'],
    )
    assert result.count() == 3 and "RAW_FETCH_ERRORS" not in published


def test_incremental_fetch_of_all_feeds_matches_single_run(
    spark, small_data_dir, tmp_path
):
    write_input_file(
        tmp_path,
        "lookup_lines",
        collect_rows(read_input(spark, small_data_dir, "lookup_lines")),
    )
    responses = sorted(
        set(collect_rows(read_input(spark, small_data_dir, "api_responses"))),
        key=itemgetter(2, 0),
    )
    # Replay each social response at the end so that its posts reappear in a later batch.
    social_responses = [row for row in responses if row[1] in feeds.SOCIAL_FEEDS]
    replayed_responses = [
        (-1 - seq, feed, at(days=99), body) for seq, feed, _, body in social_responses
    ]
    for batch in (responses[:70], responses[50:] + replayed_responses):
        write_input_file(tmp_path, "api_responses", batch)
        fetch.fetch_all_feeds(
            spark, str(tmp_path), f"{tmp_path}/stepwise", f"{tmp_path}/state"
        )
    fetch.fetch_all_feeds(spark, str(tmp_path), f"{tmp_path}/at_once")
    assert_rows_equal(
        read_messages(spark, f"{tmp_path}/stepwise"),
        collect_rows(read_messages(spark, f"{tmp_path}/at_once")),
    )


def test_tokens_are_validated_individually(run):
    price = {
        "ts": epoch_seconds(5),
        "marketCapUsd": None,
        "availableSupply": 2,
        "rate": 3,
        "volume24h": 4,
    }
    token = {
        "symbol": "A",
        "address": "x",
        "name": None,
        "holdersCount": 5,
        "issuancesCount": 6,
        "txsCount": 7,
    }
    token["price"] = price
    tokens = [
        without_key(token, "price"),
        {**token, "price": None},
        {"price": False},
        token,
        without_key(token, "txsCount"),
    ]
    tokens += [
        {**token, "price": "false"},
        {**token, "price": without_key(price, "rate")},
        None,
    ]
    result, published = run(
        fetch.fetch_token_metrics, "tokens", [{"tokens": tokens}, {"tokens": []}]
    )
    assert_rows_equal(
        result, [(0, 3, at(5), "A", "x", None, 5, 6, 7, None, 2.0, 3.0, 4.0)]
    )
    assert len(published["RAW_FETCH_ERRORS"]) == 6


def test_btc_nodes_without_country_are_excluded(run):
    peers = {
        f"peer{i}": [0] * 7 + [code, {}]
        for i, code in enumerate(["DE", "DE", "US", None])
    }
    peers |= {"short": [1, 2], "odd": "x", "none": None}
    bodies = [
        {"timestamp": epoch_seconds(9), "total_nodes": 7, "nodes": nodes}
        for nodes in (peers, {}, None)
    ]
    result, published = run(fetch.fetch_btc_node_census, "btc_nodes", bodies)
    assert_rows_equal(result, [(0, "DE", at(9), 2, 7), (0, "US", at(9), 1, 7)])
    assert [
        snapshot["countries"] for snapshot in published["RAW_G_NODE_DISTRIBUTION"]
    ] == [{"DE": 2, "US": 1}, {}]
    assert len(published["RAW_FETCH_ERRORS"]) == 1


def test_duplicate_eth_node_country_keeps_last_nonzero_count(run):
    counts = [
        ("XX", 1.5),
        ("DE", 3),
        ("FR", 0),
        ("US", 2),
        ("DE", 1),
        ("DE", 0),
        (None, 9),
    ]
    entries = [{"code": code, "value": value} for code, value in counts]
    result, published = run(
        fetch.fetch_eth_node_census, "eth_nodes", [entries, [], [None], {"error": 1}]
    )
    assert_rows_equal(result, [(0, "DE", at(0), 1, 6), (0, "US", at(0), 2, 6)])
    assert [
        snapshot["nodeCount"] for snapshot in published["RAW_G_NODE_DISTRIBUTION"]
    ] == [6, 0, 0]
    assert len(published["RAW_FETCH_ERRORS"]) == 4


def test_posts_are_deduplicated_per_coin_and_scored_from_first_occurrence(
    run, tmp_path
):
    def make_post(msg_id, sentiment, body="fine"):
        return {
            "id": msg_id,
            "body": body,
            "created_at": "2024-01-20T10:00:00Z",
            "entities": {"sentiment": sentiment},
        }

    labels = [
        {"basic": "Bullish"},
        {"basic": "Bearish"},
        {"basic": None},
        {},
        None,
        "Bullish",
        {"basic": 1},
    ]
    original_posts = [make_post(msg_id, label) for msg_id, label in enumerate(labels)]
    write_input_file(
        tmp_path,
        "lookup_lines",
        [("lexicon.csv", 1, "token,kind,weight"), ("lexicon.csv", 2, "fine,valence,1")],
    )
    write_input_file(
        tmp_path,
        "api_responses",
        make_response_rows(
            "social:ETH.X", [{"messages": [make_post(0, None, "")]}], first_seq=9
        ),
    )
    bodies = [
        {"messages": original_posts},
        {"messages": [make_post(0, None, "edited")]},
    ]
    result, published = run(fetch.fetch_social_sentiment, "social:BTC.X", bodies)
    expected = [
        ("BTC", msg_id, at(0), label_score, 0.25, (label_score + 0.25) / 2)
        for msg_id, label_score in enumerate([1, -1, -1, 0, 0])
    ]
    assert_rows_equal(result, [*expected, ("ETH", 0, at(0), 0, 0.0, 0.0)])
    assert len(published["RAW_FETCH_ERRORS"]) == 2
    assert "fine" not in json.dumps(published)


def test_richest_account_is_parsed_only_from_first_row_of_target_table(run):
    def html_row(address, balance):
        return f'<tr><td data-val="1"><td><a href="/a">{address}</a> <a>wallet</a><td data-val="{balance}"></tr>'

    def html_table(table_id, *rows):
        return f'<table class="x" id="{table_id}"><thead>{html_row("head", 0)}</thead><tbody>{"".join(rows)}</tbody></table>'

    unrelated_table = html_table("tblOneDay", html_row("decoy", 1))
    pages = [
        f"<!-- {html_table('tblOne', html_row('old', 2))} -->"
        + unrelated_table
        + html_table("tblOne", html_row("\n rich ", 12.5), html_row("b", 1)),
        "<TABLE ID='tblOne'><TBODY><TR><TD><A><b>loud</b></A><TD DATA-VAL=7>",
        html_table("tblOne") + unrelated_table,
        html_table("tblOne", html_row("a", "n/a"), html_row("b", 1)),
        html_table("tblOne", html_row(" ", 3)),
        html_table("tblOne", "<tr><td><a>a</a></tr>", html_row("b", 1)),
        html_table("tblone", html_row("a", 1)),
        None,
    ]
    result, published = run(fetch.fetch_btc_richest_account, "rich_list", pages)
    assert_rows_equal(
        result, [(0, at(0), "BTC", "rich", 12.5), (1, at(1), "BTC", "loud", 7.0)]
    )
    assert len(published["RAW_FETCH_ERRORS"]) == 6


def test_message_encoding_round_trips_without_precision_loss(spark):
    prices = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1 / 3, None]
    bodies = [{"data": {"1": quote(price=price)}} for price in prices]
    responses = make_df(spark, "api_responses", make_response_rows("quotes", bodies))
    outcomes = feeds.coin_quotes(responses)
    decoded = decode(feeds.outcomes_to_messages(outcomes, topics.PRICES), topics.PRICES)
    assert collect_rows(decoded, "ts", "price") == [
        (at(second), price) for second, price in enumerate(prices)
    ]


def test_messages_round_trip_through_kafka_records(spark):
    messages = make_df(
        spark, "topic_messages", [("RAW_G_GINI", 2, 9, at(0), '{"coin": "é"}')]
    )
    kafka_records = to_kafka_records(messages).selectExpr(
        "*",
        "2 AS partition",
        "9L AS offset",
        f"timestamp_seconds({epoch_seconds(0)}) AS timestamp",
    )
    assert collect_rows(from_kafka_records(kafka_records)) == collect_rows(messages)
