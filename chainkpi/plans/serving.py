"""Serving layer: the warehouse's named SQL views for dashboards, and the corresponding report jobs."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkpi.functions.times import utc_day, utc_hour, utc_week
from chainkpi.operators import alerts, cubes, monitoring, views
from chainkpi.operators.keyed import (
    get_latest_rows,
    get_latest_rows_for_view,
    union_all,
)
from chainkpi.plans import DEFAULT_AS_OF
from chainkpi.plans.admin import catch_up, set_up
from chainkpi.plans.shared import build_table_from_log, read_lookup
from chainkpi.session import run_concurrently
from chainkpi.sources import tables
from chainkpi.sources.inputs import SCHEMAS, read_input
from chainkpi.sources.tables import Table
from chainkpi.sources.warehouse import Warehouse

# Base tables are registered with this prefix to avoid name collisions with two of the join views.
STORED_PREFIX = "dw_"
_STORED_VIEWS = {
    table: STORED_PREFIX + table.name
    for table in (*tables.LOADED_TABLES, *tables.LOOKUP_TABLES)
}

# Tables exposed to dashboards unchanged, keyed by view name.
SERVED_TABLES = {
    "KPI_ENUM_COINS": tables.COINS,
    "KPI_ENUM_STOCK_MARKETS": tables.EXCHANGES,
    "KPI_ENUM_EVENTS": tables.EVENTS,
    "KPI_ENUM_ETHEREUM_TOKEN": tables.TOKEN_SYMBOLS,
    "KPI_CONFIG": tables.TOPIC_CONFIG,
    "API_CONFIG": tables.SETTINGS,
    "KPI_G_PRICES": tables.PRICES,
    "KPI_G_PRICE_VOLA": tables.EXCHANGE_PRICES,
    "KPI_B_BLOCK": tables.BTC_BLOCKS,
    "KPI_G_RICH_ACC": tables.RICH_ACCOUNTS,
    "KPI_G_N_PER_TIME": tables.NODE_TOTALS,
    "KPI_G_GINI": tables.GINI,
    "KPI_E_TOKEN": tables.TOKENS,
    "KPI_G_NEWS": tables.NEWS,
    "KPI_G_RECOMM": tables.RECOMMENDATIONS,
    "KPI_B_SPECIAL_EVT": tables.SPECIAL_EVENTS,
}


def build_dashboard_views(
    read_table: Callable[[Table], DataFrame], as_of: datetime | None
) -> dict[str, DataFrame]:
    """Build all dashboard views, keyed by name. The views are fully lazy: none captures data at definition time."""
    return {
        **{name: read_table(table) for name, table in SERVED_TABLES.items()},
        "KPI_G_PRICE_DIFF": views.price_spread(read_table(tables.EXCHANGE_PRICES)),
        "KPI_B_PRICES": views.compute_daily_price(
            read_table(tables.PRICES), ["BTC"]
        ).select("day", "price"),
        "KPI_E_PRICES": views.compute_daily_price(
            read_table(tables.PRICES), ["ETH"]
        ).select("day", "price"),
        "KPI_E_BLOCK": views.join_blocks_with_gas(
            read_table(tables.ETH_BLOCKS), read_table(tables.GAS), _inner_join
        ),
        "KPI_G_NODE_DISTRIBUTION": views.build_node_map(
            read_table(tables.NODES), read_table(tables.COUNTRIES), _inner_join
        ),
        "KPI_G_PRICES_LATEST": get_latest_rows_for_view(read_table(tables.PRICES)),
        "KPI_G_PRICE_DIFF_LATEST": views.price_spread(
            get_latest_rows_for_view(read_table(tables.EXCHANGE_PRICES))
        ),
        "KPI_G_RICH_ACC_LATEST": get_latest_rows_for_view(
            read_table(tables.RICH_ACCOUNTS)
        ),
        "KPI_G_N_PER_TIME_LATEST": get_latest_rows_for_view(
            read_table(tables.NODE_TOTALS)
        ),
        "HEALTH_STATUS": monitoring.health_status(
            read_table(tables.HEALTH_LOG), read_table(tables.SETTINGS), as_of
        ),
        "LAST_DATA_ARRIVAL": monitoring.freshness(
            read_table, read_table(tables.TOPIC_CONFIG), as_of
        ),
    }


def register_views(warehouse: Warehouse, as_of: datetime | None = None) -> list[str]:
    """Register temp views over `warehouse` and return the names of the dashboard views.

    Also registers the admin views, the cubes, and every table as ``dw_<table>``. All views are evaluated on read
    and reflect this process's writes; call `refresh_views` to pick up writes from other processes. If `as_of` is
    None, freshness and health are evaluated at query time.
    """
    table_dfs = run_concurrently(
        warehouse.spark, lambda item: warehouse.serve(*item), _STORED_VIEWS.items()
    )
    df_by_table = dict(zip(_STORED_VIEWS, table_dfs))
    dashboard_views = build_dashboard_views(df_by_table.get, as_of)
    admin_and_cube_views = {
        "KPI_ENUM_COIN": df_by_table[tables.COINS],
        "KPI_ENUM_STOCK_MARKET": df_by_table[tables.EXCHANGES],
        "KPI_ENUM_EVENT": df_by_table[tables.EVENTS],
        "LOG_FETCH_ERROR": df_by_table[tables.ERROR_LOG],
        "KPI_AGGREGATE_REQUIRED": monitoring.aggregation_required(
            df_by_table[tables.TOPIC_CONFIG]
        ),
        "CV_Price": cubes.PRICES.slice(df_by_table[tables.PRICES]),
        "CV_Ethereum_Blocks": cubes.ETH_BLOCKS.slice(df_by_table[tables.ETH_BLOCKS]),
        "CV_Bitcoin_Blocks": cubes.BTC_BLOCKS.slice(df_by_table[tables.BTC_BLOCKS]),
    }
    for name, df in {**dashboard_views, **admin_and_cube_views}.items():
        df.createOrReplaceTempView(name)
    return list(dashboard_views)


def refresh_views(spark: SparkSession) -> None:
    """Refresh the registered views to pick up writes from other processes."""
    run_concurrently(spark, spark.catalog.refreshTable, _STORED_VIEWS.values())


def serving_views_catalog(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Set up and load the warehouse, register its views, and count the rows of each dashboard view."""
    warehouse = set_up(spark, warehouse_dir, data_dir)
    catch_up(warehouse, data_dir)
    view_names = register_views(warehouse, as_of)
    return union_all(
        [
            spark.sql(
                f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
            )
            for name in view_names
        ]
    )


def price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean price across exchanges per coin and poll."""
    return views.price_spread(read_input(spark, data_dir, "kpi_exchange_prices"))


def daily_exchange_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's daily price premium or discount relative to the other exchanges."""
    return views.compute_exchange_premiums(
        read_input(spark, data_dir, "kpi_exchange_prices")
    )


def daily_coin_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean prices of Bitcoin and Ether."""
    return views.compute_daily_price(read_input(spark, data_dir, "kpi_prices")).drop(
        "stored_rows"
    )


def eth_blocks_with_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the stored Ethereum blocks with their gas quotes."""
    blocks_df = read_input(spark, data_dir, "kpi_eth_blocks")
    return views.join_blocks_with_gas(
        blocks_df, build_table_from_log(spark, data_dir, tables.GAS)
    )


def gas_price_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quoted block's safe gas price in Gwei and USD, using the Ether price as of the block's timestamp."""
    blocks_df, prices_df = (
        read_input(spark, data_dir, name) for name in ("kpi_eth_blocks", "kpi_prices")
    )
    return views.convert_gas_to_usd(
        blocks_df, build_table_from_log(spark, data_dir, tables.GAS), prices_df
    )


def node_geo_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join node counts with their country's coordinates."""
    return views.build_node_map(
        read_input(spark, data_dir, "kpi_nodes"),
        read_lookup(spark, data_dir, tables.COUNTRIES),
    )


def exchange_prices_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich exchange prices with the coin and exchange dimensions."""
    prices_df = read_input(spark, data_dir, "kpi_exchange_prices")
    return views.join_dimensions(
        prices_df, lambda table: read_lookup(spark, data_dir, table)
    ).selectExpr(
        *prices_df.columns,
        "coin_info.long_name AS coin_name",
        "coin_info.description AS coin_description",
        "exchange_info.long_name AS exchange_name",
        "exchange_info.url AS exchange_url",
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes at each coin's latest timestamp, for dashboard tiles."""
    return get_latest_rows(read_input(spark, data_dir, "kpi_prices"))


def latest_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean exchange price at each coin's latest timestamp."""
    return views.price_spread(
        get_latest_rows(read_input(spark, data_dir, "kpi_exchange_prices"))
    )


def latest_richest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the richest accounts reported at each coin's latest timestamp."""
    return get_latest_rows(build_table_from_log(spark, data_dir, tables.RICH_ACCOUNTS))


def latest_node_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network node counts at each coin's latest timestamp."""
    return get_latest_rows(build_table_from_log(spark, data_dir, tables.NODE_TOTALS))


def serving_price_page(
    spark: SparkSession,
    data_dir: str,
    view: str = "kpi_exchange_prices",
    where: str = "coin = 'BTC' AND price IS NOT NULL",
    order: Sequence[str] = ("-price", "-ts", "stock_market"),
    skip: int = 100,
    size: int = 50,
) -> DataFrame:
    """Return one page of an input table or registered view. Prefix a column in `order` with "-" to sort descending."""
    df = read_input(spark, data_dir, view) if view in SCHEMAS else spark.table(view)
    sort_keys = [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name) for name in order
    ]
    return views.paginate(df, where, sort_keys, skip, size)


def cube_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the price cube by coin and hour."""
    aggregates = {
        "quotes": F.count("*"),
        **_build_measure_aggregates(cubes.PRICES, market_cap=F.max),
    }
    group_by = ["identifier", utc_hour("ts").alias("hour_start")]
    return cubes.PRICES.slice(
        read_input(spark, data_dir, "kpi_prices"), group_by, aggregates
    )


def cube_eth_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the Ethereum block cube by day."""
    measures = _build_measure_aggregates(
        cubes.ETH_BLOCKS, block_size=F.sum, gas_used=F.sum, tx_count=F.sum
    )
    aggregates = {
        "blocks": F.count("*"),
        "first_identifier": F.min("identifier"),
        **measures,
    }
    blocks_df = read_input(spark, data_dir, "kpi_eth_blocks")
    return cubes.ETH_BLOCKS.slice(blocks_df, [utc_day("ts").alias("day")], aggregates)


def cube_btc_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the Bitcoin network cube by week."""
    aggregates = {
        "polls": F.count("*"),
        **_build_measure_aggregates(
            cubes.BTC_BLOCKS, next_retarget=F.max, block_size=F.max
        ),
    }
    network_stats_df = read_input(spark, data_dir, "kpi_btc_blocks")
    return cubes.BTC_BLOCKS.slice(
        network_stats_df, [utc_week("ts").alias("week_start")], aggregates
    )


def price_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange prices that lie further from their last twenty than the configuration allows."""
    config_df = read_lookup(spark, data_dir, tables.TOPIC_CONFIG)
    return alerts.detect_price_outliers(
        read_input(spark, data_dir, "kpi_exchange_prices"), config_df
    )


def node_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes in a country's node count that exceed the configured threshold."""
    config_df = read_lookup(spark, data_dir, tables.TOPIC_CONFIG)
    return alerts.detect_node_count_changes(
        read_input(spark, data_dir, "kpi_nodes"), config_df
    )


def _inner_join(rows: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    return rows.join(lookup, on)


def _build_measure_aggregates(
    cube: cubes.Cube, **overrides: Callable[[str], Column]
) -> dict[str, Column]:
    """Map each measure of `cube` to its aggregate expression, using the mean unless specified in `overrides`."""
    return {
        measure: overrides.get(measure, F.avg)(measure) for measure in cube.measures
    }
