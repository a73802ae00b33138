import random

import pytest
from pyspark.sql import functions as F

from chainkpi.operators import keyed, views
from chainkpi.operators.ordered import as_of_join, slice_by_time, with_lookback
from chainkpi.plans import serving, serving_sql
from chainkpi.sources import tables
from tests.support import (
    AS_OF,
    NO_COALESCE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    write_input_file,
    collect_rows,
    spark_settings,
)


def generate_bursty_seconds(seed, count):
    """Return sorted, distinct offsets in seconds, skewed across weeks and leaving some weeks empty."""
    rng = random.Random(seed)
    weeks = rng.choices(
        [0, 1, 2, 5, 6, 7, 11], weights=[1, 40, 2, 1, 3, 20, 8], k=count
    )
    return sorted({week * 604_800 + rng.randrange(200) for week in weeks})


def test_price_spread_ignores_null_prices(spark):
    prices = [
        ("BTC", "BIN", 100.0),
        ("BTC", "BIT", 104.0),
        ("BTC", "KRA", None),
        ("btc", "BIN", None),
    ]
    result = views.price_spread(
        make_df(spark, "kpi_exchange_prices", [(at(0), *price) for price in prices])
    )
    assert_rows_equal(
        result, [(at(0), "BTC", 100.0, 104.0, 102.0), (at(0), "btc", None, None, None)]
    )


@pytest.mark.parametrize("pushed_down_times", [1_000, 1])
def test_get_latest_rows_matches_latest_timestamp_of_any_coin(
    spark, monkeypatch, pushed_down_times
):
    monkeypatch.setattr(keyed, "MAX_PUSHED_DOWN_TIMES", pushed_down_times)
    rows = [(at(-60), "BTC"), (at(0), "BTC"), (at(0), "ETH"), (at(300), "BTC")]
    quotes_df = make_df(spark, "ts timestamp, coin string", rows)
    assert collect_rows(keyed.get_latest_rows(quotes_df)) == rows[1:]
    assert (
        collect_rows(keyed.get_latest_rows(quotes_df, own_time_only=True)) == rows[2:]
    )
    assert keyed.get_latest_rows(quotes_df.filter("false")).isEmpty()


@pytest.mark.parametrize("top_rows", [1_000, 0])
def test_paginate_has_no_gaps_or_overlaps(spark, monkeypatch, top_rows):
    monkeypatch.setattr(views, "MAX_TOP_ROWS", top_rows)
    with spark_settings(spark, NO_COALESCE_CONF):
        pages = [
            collect_rows(
                views.paginate(
                    spark.range(100), "id % 2 = 0", [F.desc("id")], offset, 30
                )
            )
            for offset in (0, 30, 60)
        ]
    assert [len(page) for page in pages] == [30, 20, 0]
    assert sum(pages, []) == [
        (row_number, 100 - 2 * row_number, 50) for row_number in range(1, 51)
    ]


def test_lookback_across_time_slices_matches_single_window(spark):
    series = {
        name: generate_bursty_seconds(seed, 120) for seed, name in enumerate("ab")
    }
    rows = [
        (name, at(second), second)
        for name, seconds in series.items()
        for second in seconds
    ]
    sliced_df = slice_by_time(
        make_df(spark, "name string, ts timestamp, second bigint", rows)
    )

    def collect_previous_five(window):
        return {"before": F.collect_list("second").over(window.rowsBetween(-5, -1))}

    result = with_lookback(sliced_df, ["name"], ["ts"], 5, collect_previous_five)
    assert collect_rows(result, "name", "second", "before") == [
        (name, second, seconds[max(0, index - 5) : index])
        for name, seconds in series.items()
        for index, second in enumerate(seconds)
    ]


def test_as_of_join_uses_latest_quote_regardless_of_age(spark):
    quote_seconds = [
        second for second in generate_bursty_seconds(1, 60) if second < 7 * 604_800
    ]
    lookup_seconds = sorted(
        {-1, *quote_seconds[::4], *generate_bursty_seconds(2, 80), 3 * 604_800}
    )
    quotes_df = make_df(
        spark,
        "ts timestamp, second bigint",
        [(at(second), second) for second in quote_seconds],
    )
    result = as_of_join(
        make_df(spark, "ts timestamp", [(at(second),) for second in lookup_seconds]),
        quotes_df,
        "quote",
    )
    expected = [
        (at(second), max((s for s in quote_seconds if s <= second), default=None))
        for second in lookup_seconds
    ]
    assert collect_rows(result.select("ts", "quote.second")) == expected


@pytest.mark.parametrize("thresholds", ["-1,1", ",0", ","])
def test_alerts_match_sql_on_constant_and_sparse_series(spark, tmp_path, thresholds):
    rng = random.Random(8)
    seconds = generate_bursty_seconds(3, 150)
    values = [0.1] * 25 + [rng.choice([None, 0.1, 2, 3, 50]) for _ in seconds[25:]]
    series = dict(zip(map(at, seconds), values))
    write_input_file(
        tmp_path,
        "kpi_exchange_prices",
        [(ts, "BTC", "BIN", value) for ts, value in series.items()],
    )
    write_input_file(
        tmp_path,
        "kpi_nodes",
        [(ts, "DE", "BTC", value and int(value)) for ts, value in series.items()],
    )
    config = [
        "header",
        f"RAW_G_PRICE_VOLA,,,,{thresholds}",
        f"RAW_G_NODE_DISTRIBUTION,,,,{thresholds}",
    ]
    write_input_file(
        tmp_path,
        "lookup_lines",
        [("topics.csv", *line) for line in enumerate(config, 1)],
    )
    for name in ("price_outlier_alerts", "node_change_alerts"):
        result = getattr(serving, name)(spark, str(tmp_path))
        alerts = assert_matches_sql(
            result, str(tmp_path), getattr(serving_sql, name.upper())
        )
        assert bool(alerts) == (thresholds != ",")


def test_join_dimensions_enriches_any_table_by_foreign_key(spark):
    dimensions = {
        tables.TOKEN_SYMBOLS: [("A", "0x1", "Alpha")],
        tables.EVENTS: [("Fork", "split")],
    }
    facts_df = make_df(
        spark, "token string, event_name string", [("A", None), ("a", "Fork")]
    )
    enriched_df = views.join_dimensions(
        facts_df, lambda table: make_df(spark, table.schema, dimensions[table])
    )
    details_df = enriched_df.select(
        "token", "token_info.token_name", "event_info.description"
    )
    assert collect_rows(details_df) == [("A", "Alpha", None), ("a", None, "split")]


def test_views_have_unique_names_and_reflect_table_updates(spark, warehouse):
    blocks = [
        (at(block_number), block_number, None, None, None, None, None)
        for block_number in (1, 2)
    ]
    warehouse.append(
        tables.ETH_BLOCKS, make_df(spark, tables.ETH_BLOCKS.schema, blocks)
    )
    warehouse.append(tables.GAS, make_df(spark, tables.GAS.schema, [(2, 30.0, None)]))
    assert len(serving.register_views(warehouse, AS_OF)) == 27
    assert collect_rows(
        spark.sql("SELECT identifier, safe_gas_price FROM KPI_E_BLOCK")
    ) == [(2, 30.0)]
    assert (
        spark.table("dw_kpi_eth_blocks").count()
        == spark.table("CV_Ethereum_Blocks").count()
        == 2
    )
    assert spark.table("LOG_FETCH_ERROR").isEmpty()

    warehouse.append(
        tables.PRICES,
        make_df(spark, "kpi_prices", [(at(0), "BTC", 1.0, None, None, None)]),
    )
    warehouse.replace(
        tables.COINS, make_df(spark, tables.COINS.schema, [("BTC", "Bitcoin", None)])
    )
    assert collect_rows(spark.table("KPI_G_PRICES_LATEST"), "price") == [(1.0,)]
    assert collect_rows(spark.table("KPI_ENUM_COIN"), "long_name") == [("Bitcoin",)]

    external_df = make_df(
        spark, "kpi_prices", [(at(days=1), "BTC", 2.0, None, None, None)]
    )
    external_df.write.parquet(f"{warehouse.path(tables.PRICES)}/part=2024-01-21")
    serving.refresh_views(spark)
    assert collect_rows(spark.table("KPI_G_PRICES_LATEST"), "price") == [(2.0,)]


def test_exchange_premiums_match_hand_computed_values(spark):
    snapshots = {
        0: {"BIN": 110.0, "KRA": 100.0, "OKE": 100.0, "HUO": 0.0},
        60: {"BIN": 90.0, "KRA": 100.0},
    }
    snapshots[99] = {"BIN": 5.0}
    rows = [
        (at(second), "BTC", exchange, price)
        for second, prices in snapshots.items()
        for exchange, price in prices.items()
    ]
    premiums_df = views.compute_exchange_premiums(
        make_df(spark, "kpi_exchange_prices", rows)
    ).drop("day", "coin")
    discount, premium = 100 / 105 - 1, 100 / 90 - 1
    expected = [
        ("BIN", 2, 0.0, -0.1, 0.1),
        ("KRA", 2, (discount + premium) / 2, discount, premium),
        ("OKE", 1, *[discount] * 3),
    ]
    assert_rows_equal(premiums_df, expected)
