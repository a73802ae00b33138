"""The dashboard views and alerts in DuckDB SQL."""

from chainkpi.plans import shared_sql
from chainkpi.plans.admin_sql import DATA_FRESHNESS, FETCHER_HEALTH_STATUS
from chainkpi.plans.ingest_sql import INGEST_GAS_QUOTES, LOADED_TABLE_QUERIES
from chainkpi.plans.shared_sql import COINS, COUNTRIES, EXCHANGES, TOPIC_CONFIG


def spread(prices: str) -> str:
    return f"""
        SELECT ts, coin, min(price) AS minimum, max(price) AS maximum, avg(price) AS average
        FROM ({prices}) GROUP BY ALL"""


def _daily_price_sql(prices: str, coins: str) -> str:
    return f"SELECT coin, ts::DATE AS day, avg(price) AS price FROM ({prices}) WHERE coin IN ({coins}) GROUP BY ALL"


def _join_gas_sql(blocks: str) -> str:
    return f"SELECT * EXCLUDE (block_number) FROM ({blocks}) JOIN ({INGEST_GAS_QUOTES}) ON identifier = block_number"


def _join_coordinates_sql(nodes: str) -> str:
    return f"SELECT ts, coin, latitude, longitude, nodes FROM ({nodes}) JOIN ({COUNTRIES}) ON country = iso_code"


def latest_rows_sql(query: str) -> str:
    return f"WITH series AS ({query}) SELECT * FROM series WHERE ts IN (SELECT max(ts) FROM series GROUP BY coin)"


def _alerts_sql(query: str, metric: str, topic: str) -> str:
    return f"""
        WITH limits AS (SELECT * FROM ({TOPIC_CONFIG}) WHERE topic = '{topic}')
        SELECT * FROM ({query})
        WHERE {metric} < (SELECT alert_lower FROM limits) OR {metric} > (SELECT alert_upper FROM limits)"""


PRICE_SPREAD = spread("FROM kpi_exchange_prices")
DAILY_COIN_PRICE = _daily_price_sql("FROM kpi_prices", "'BTC', 'ETH'")
ETH_BLOCKS_WITH_GAS = _join_gas_sql("FROM kpi_eth_blocks")
NODE_GEO_MAP = _join_coordinates_sql("FROM kpi_nodes")
LATEST_PRICES = latest_rows_sql("FROM kpi_prices")
LATEST_PRICE_SPREAD = latest_rows_sql(PRICE_SPREAD)
LATEST_RICHEST_ACCOUNTS = latest_rows_sql(LOADED_TABLE_QUERIES["kpi_rich_accounts"])
LATEST_NODE_TOTALS = latest_rows_sql(LOADED_TABLE_QUERIES["kpi_node_totals"])

DAILY_EXCHANGE_PREMIUMS = """
    SELECT ts::DATE AS day, coin, stock_market, count(*) AS polls, avg(premium) AS mean_premium,
        min(premium) AS lowest_premium, max(premium) AS highest_premium
    FROM (
        SELECT *, price / avg(price) OVER (PARTITION BY ts, coin
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) - 1 AS premium
        FROM kpi_exchange_prices WHERE price > 0)
    WHERE premium IS NOT NULL GROUP BY ALL"""

GAS_PRICE_IN_USD = f"""
    SELECT blocks.ts, identifier, safe_gas_price / 10 AS gas_gwei, rates.ts AS price_ts, price AS eth_usd,
        gas_gwei * eth_usd / 1e9 AS usd_per_gas
    FROM ({ETH_BLOCKS_WITH_GAS}) blocks
    ASOF LEFT JOIN (SELECT * FROM kpi_prices WHERE coin = 'ETH' AND price IS NOT NULL) rates ON blocks.ts >= rates.ts"""

EXCHANGE_PRICES_WITH_DIMENSIONS = f"""
    SELECT prices.*, coins.long_name AS coin_name, description AS coin_description,
        exchanges.long_name AS exchange_name, url AS exchange_url
    FROM kpi_exchange_prices prices
    LEFT JOIN ({COINS}) coins ON coin = coins.short_name
    LEFT JOIN ({EXCHANGES}) exchanges ON stock_market = exchanges.short_name"""

SERVING_PRICE_PAGE = """
    SELECT row_number() OVER (ORDER BY price DESC, ts DESC, stock_market) AS row_no, *, count(*) OVER () AS total_count
    FROM kpi_exchange_prices WHERE coin = 'BTC' AND price IS NOT NULL QUALIFY row_no BETWEEN 101 AND 150"""

CUBE_PRICES = """
    SELECT coin AS identifier, date_trunc('hour', ts) AS hour_start, count(*) AS quotes, avg(price) AS price,
        max(market_cap) AS market_cap, avg(volume_24h) AS volume_24h, avg(change_24h) AS change_24h
    FROM kpi_prices GROUP BY ALL"""

CUBE_ETH_BLOCKS = """
    SELECT ts::DATE AS day, count(*) AS blocks, min(identifier) AS first_identifier,
        sum(block_size)::BIGINT AS block_size, avg(difficulty) AS difficulty, avg(gas_limit) AS gas_limit,
        sum(gas_used) AS gas_used, sum(tx_count)::BIGINT AS tx_count
    FROM kpi_eth_blocks GROUP BY ALL"""

CUBE_BTC_BLOCKS = """
    SELECT date_trunc('week', ts)::DATE AS week_start, count(*) AS polls, avg(block_time) AS block_time,
        max(next_retarget) AS next_retarget, avg(difficulty) AS difficulty, avg(estimated_sent) AS estimated_sent,
        avg(miners_revenue) AS miners_revenue, max(block_size) AS block_size
    FROM kpi_btc_blocks GROUP BY ALL"""

PRICE_OUTLIER_ALERTS = _alerts_sql(
    """SELECT * EXCLUDE (baseline), list_avg(baseline) AS baseline_mean,
           (price - baseline_mean) / list_stddev_samp(baseline) AS z_score
       FROM (SELECT *, list(price) OVER (
                 PARTITION BY coin, stock_market ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS baseline
             FROM kpi_exchange_prices WHERE price IS NOT NULL)
       WHERE len(baseline) = 20 AND list_min(baseline) < list_max(baseline)""",
    "z_score",
    "RAW_G_PRICE_VOLA",
)

NODE_CHANGE_ALERTS = _alerts_sql(
    """SELECT ts, coin, country, nodes, lag(nodes) OVER (PARTITION BY coin, country ORDER BY ts) AS previous_nodes,
           nodes - previous_nodes AS node_change
       FROM kpi_nodes WHERE nodes IS NOT NULL""",
    "node_change",
    "RAW_G_NODE_DISTRIBUTION",
)

_VIEWS = {
    "KPI_ENUM_COINS": COINS,
    "KPI_ENUM_STOCK_MARKETS": EXCHANGES,
    "KPI_ENUM_EVENTS": shared_sql.EVENTS,
    "KPI_CONFIG": TOPIC_CONFIG,
    "API_CONFIG": shared_sql.SETTINGS,
    "KPI_ENUM_ETHEREUM_TOKEN": LOADED_TABLE_QUERIES["dim_tokens"],
    "KPI_G_PRICES": LOADED_TABLE_QUERIES["kpi_prices"],
    "KPI_G_PRICE_VOLA": LOADED_TABLE_QUERIES["kpi_exchange_prices"],
    "KPI_B_BLOCK": LOADED_TABLE_QUERIES["kpi_btc_blocks"],
    "KPI_G_RICH_ACC": LOADED_TABLE_QUERIES["kpi_rich_accounts"],
    "KPI_G_N_PER_TIME": LOADED_TABLE_QUERIES["kpi_node_totals"],
    "KPI_G_GINI": LOADED_TABLE_QUERIES["kpi_gini"],
    "KPI_E_TOKEN": LOADED_TABLE_QUERIES["kpi_tokens"],
    "KPI_G_NEWS": LOADED_TABLE_QUERIES["kpi_news"],
    "KPI_G_RECOMM": LOADED_TABLE_QUERIES["kpi_recommendations"],
    "KPI_B_SPECIAL_EVT": LOADED_TABLE_QUERIES["kpi_special_events"],
    "KPI_G_PRICE_DIFF": spread(LOADED_TABLE_QUERIES["kpi_exchange_prices"]),
    "KPI_B_PRICES": _daily_price_sql(LOADED_TABLE_QUERIES["kpi_prices"], "'BTC'"),
    "KPI_E_PRICES": _daily_price_sql(LOADED_TABLE_QUERIES["kpi_prices"], "'ETH'"),
    "KPI_E_BLOCK": _join_gas_sql(LOADED_TABLE_QUERIES["kpi_eth_blocks"]),
    "KPI_G_NODE_DISTRIBUTION": _join_coordinates_sql(LOADED_TABLE_QUERIES["kpi_nodes"]),
    "KPI_G_PRICES_LATEST": latest_rows_sql(LOADED_TABLE_QUERIES["kpi_prices"]),
    "KPI_G_PRICE_DIFF_LATEST": latest_rows_sql(
        spread(LOADED_TABLE_QUERIES["kpi_exchange_prices"])
    ),
    "KPI_G_RICH_ACC_LATEST": LATEST_RICHEST_ACCOUNTS,
    "KPI_G_N_PER_TIME_LATEST": LATEST_NODE_TOTALS,
    "HEALTH_STATUS": FETCHER_HEALTH_STATUS,
    "LAST_DATA_ARRIVAL": DATA_FRESHNESS,
}
SERVING_VIEWS_CATALOG = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({query})"
    for name, query in _VIEWS.items()
)
