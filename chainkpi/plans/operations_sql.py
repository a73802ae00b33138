"""DuckDB SQL equivalents of the end-to-end jobs."""

from chainkpi.plans import admin_sql, fetch_sql, serving_sql, shared_sql
from chainkpi.plans.ingest_sql import LOADED_TABLE_QUERIES
from chainkpi.plans.shared_sql import (
    AS_OF,
    SETTINGS,
    TOPIC_CONFIG,
    first_per_key_sql,
    setting,
)

_POLL_ORDER = "fetched_at, seq"


def _with_poll_time_sql(feed_sql: str) -> str:
    """Build SQL that adds the poll time to a feed's rows and normalizes ``ts`` to its stored value."""
    return f"""
        SELECT * REPLACE (date_trunc('second', if(epoch(ts) > 0, ts, fetched_at)) AS ts)
        FROM ({feed_sql}) JOIN (SELECT DISTINCT seq, fetched_at FROM api_responses) USING (seq)
        WHERE coalesce(epoch(ts), 0) >= 0"""


def _stored_rows_sql(
    feed_sql: str, key: str, measure: str, order_by: str = _POLL_ORDER
) -> str:
    return first_per_key_sql(
        _with_poll_time_sql(feed_sql), key, f"ts, {measure} AS measure", order_by
    )


_NODE_CENSUSES = f"""
    SELECT * FROM (SELECT 'BTC' AS coin, * FROM ({fetch_sql.FETCH_BTC_NODE_CENSUS})
        UNION ALL SELECT 'ETH', * FROM ({fetch_sql.FETCH_ETH_NODE_CENSUS})) WHERE length(country) <= 3"""
_ACCEPTED_BLOCKS = f"""
    SELECT * FROM ({_with_poll_time_sql(fetch_sql.FETCH_ETH_HEAD_BLOCKS)})
    QUALIFY identifier = first_value(identifier) OVER (PARTITION BY ts ORDER BY {_POLL_ORDER})"""
_NAMED_TOKENS = f"FROM ({fetch_sql.FETCH_TOKEN_METRICS}) WHERE token IS NOT NULL"
_FEED_TABLE_QUERIES = {
    "kpi_prices": _stored_rows_sql(fetch_sql.FETCH_COIN_QUOTES, "ts, coin", "price"),
    "kpi_exchange_prices": _stored_rows_sql(
        fetch_sql.FETCH_EXCHANGE_PRICES, "ts, coin, stock_market", "price"
    ),
    "kpi_eth_blocks": first_per_key_sql(
        _ACCEPTED_BLOCKS, "identifier", "ts, gas_used", "fetched_at DESC, seq DESC"
    ),
    "kpi_btc_blocks": _stored_rows_sql(
        fetch_sql.FETCH_BTC_NETWORK_STATS, "ts", "miners_revenue"
    ),
    "kpi_rich_accounts": _stored_rows_sql(
        fetch_sql.FETCH_BTC_RICHEST_ACCOUNT, "ts, coin", "balance"
    ),
    "kpi_tokens": _stored_rows_sql(
        _NAMED_TOKENS, "ts, token", "rate", f"{_POLL_ORDER}, entry_no"
    ),
    "kpi_nodes": _stored_rows_sql(_NODE_CENSUSES, "ts, country, coin", "nodes"),
    "kpi_node_totals": _stored_rows_sql(
        fetch_sql.NODE_SNAPSHOTS, "ts, coin", "node_count"
    ),
    "kpi_news": f"SELECT ts, sentiment FROM ({fetch_sql.FETCH_SOCIAL_SENTIMENT})",
    "kpi_gas": first_per_key_sql(
        _with_poll_time_sql(
            f"SELECT *, NULL::TIMESTAMPTZ AS ts FROM ({fetch_sql.FETCH_GAS_QUOTES_STREAM})"
        ),
        "block_number",
        "NULL::TIMESTAMPTZ, safe_gas_price",
        _POLL_ORDER,
    ),
}
FEEDS_TO_WAREHOUSE_RUN = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
            sum(measure::DOUBLE) AS measure_total FROM ({query}) stored(ts, measure)"""
    for name, query in _FEED_TABLE_QUERIES.items()
)


def _downsample_prices_sql(table: str, topic: str, series_key: str) -> str:
    interval_sql = f"(SELECT aggregation_interval FROM config WHERE topic = '{topic}' AND aggregation_interval > 0)"
    return f"""
        SELECT min(ts) AS ts, {series_key}, avg(price) AS price FROM (
            SELECT *, CASE WHEN age > {setting("aggregation_delay")} THEN ceil(age / {interval_sql}) END AS bucket
            FROM (SELECT *, epoch({AS_OF}) - epoch(ts) AS age FROM {table}))
        GROUP BY {series_key}, bucket, if(bucket IS NULL, age, NULL)"""


def _dashboard_tiles_sql(
    stage: str, prices_sql: str, exchange_prices_sql: str, is_loaded: bool = True
) -> str:
    daily_price_sql = "SELECT coin, ts::DATE::TIMESTAMPTZ, avg(price) FROM ({}) WHERE coin = '{}' GROUP BY ALL".format
    latest_spreads_sql = serving_sql.latest_rows_sql(
        serving_sql.spread(exchange_prices_sql)
    )
    view_queries = {
        "KPI_G_PRICES_LATEST": f"SELECT coin, ts, price FROM ({serving_sql.latest_rows_sql(prices_sql)})",
        "KPI_G_PRICE_DIFF_LATEST": f"SELECT coin, ts, average FROM ({latest_spreads_sql})",
        "KPI_B_PRICES": daily_price_sql(prices_sql, "BTC"),
        "KPI_E_PRICES": daily_price_sql(prices_sql, "ETH"),
    }
    if is_loaded:
        view_queries["KPI_G_RICH_ACC_LATEST"] = (
            f"SELECT coin, ts, balance FROM ({serving_sql.LATEST_RICHEST_ACCOUNTS})"
        )
        view_queries["KPI_G_N_PER_TIME_LATEST"] = (
            f"SELECT coin, ts, num_of_nodes FROM ({serving_sql.LATEST_NODE_TOTALS})"
        )
    return _union_views_sql(stage, view_queries, "coin, ts, kpi_value")


def _union_views_sql(stage: str, view_queries: dict[str, str], columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, '{name}' AS view_name, * FROM ({query}) shown({columns})"
        for name, query in view_queries.items()
    )


_DOWNSAMPLED_PRICES = _downsample_prices_sql(
    "prices", "RAW_G_PRICES", "coin"
), _downsample_prices_sql("markets", "RAW_G_PRICE_VOLA", "coin, stock_market")
LIVE_DASHBOARD_SESSION = f"""
    WITH config AS ({TOPIC_CONFIG}), prices AS ({LOADED_TABLE_QUERIES["kpi_prices"]}),
        markets AS ({LOADED_TABLE_QUERIES["kpi_exchange_prices"]})
    {_dashboard_tiles_sql("stored", "FROM kpi_prices", "FROM kpi_exchange_prices", is_loaded=False)}
    UNION ALL {_dashboard_tiles_sql("loaded", "FROM prices", "FROM markets")} UNION ALL {_dashboard_tiles_sql("compacted", *_DOWNSAMPLED_PRICES)}"""


def _admin_console_sql(
    stage: str,
    coins_sql: str,
    exchanges_sql: str,
    events_sql: str,
    topics_sql: str,
    settings_sql: str,
) -> str:
    view_queries = {
        "KPI_ENUM_COIN": f"SELECT short_name, long_name FROM ({coins_sql})",
        "KPI_ENUM_STOCK_MARKET": f"SELECT short_name, long_name FROM ({exchanges_sql})",
        "KPI_ENUM_EVENT": f"SELECT event_name, description FROM ({events_sql})",
        "KPI_CONFIG": f"SELECT topic, fetch_interval::VARCHAR FROM ({topics_sql})",
        "API_CONFIG": f"SELECT setting, setting_value FROM ({settings_sql})",
        "LAST_DATA_ARRIVAL": f"SELECT topic, status FROM ({admin_sql.freshness(topics_sql)})",
        "HEALTH_STATUS": f"SELECT api, status FROM ({admin_sql.health(settings_sql)})",
    }
    return _union_views_sql(stage, view_queries, "row_key, shown_value")


_UPDATED_LOOKUPS = (
    admin_sql.apply_changes_sql(
        "coins", shared_sql.COINS, "short_name", "long_name text, description text", 3
    ),
    admin_sql.apply_changes_sql(
        "exchanges", shared_sql.EXCHANGES, "short_name", "long_name text, url text", 3
    ),
    admin_sql.apply_changes_sql(
        "events", shared_sql.EVENTS, "event_name", "description text"
    ),
    admin_sql.ADMIN_CHANGES_MERGE,
    admin_sql.apply_changes_sql("settings", SETTINGS, "setting", "setting_value text"),
)
ADMIN_CONSOLE_SESSION = f"""
    {_admin_console_sql("before", shared_sql.COINS, shared_sql.EXCHANGES, shared_sql.EVENTS, TOPIC_CONFIG, SETTINGS)}
    UNION ALL {_admin_console_sql("after", *_UPDATED_LOOKUPS)}"""

_TABLES_WITH_COIN = "kpi_prices kpi_exchange_prices kpi_rich_accounts kpi_node_totals kpi_nodes kpi_news kpi_gini"
_FOREIGN_KEYS = (
    *(
        (table, "coin", "short_name", shared_sql.COINS)
        for table in _TABLES_WITH_COIN.split()
    ),
    ("kpi_exchange_prices", "stock_market", "short_name", shared_sql.EXCHANGES),
    ("kpi_nodes", "country", "iso_code", shared_sql.COUNTRIES),
    ("kpi_special_events", "event_name", "event_name", shared_sql.EVENTS),
    ("kpi_tokens", "token", "symbol", LOADED_TABLE_QUERIES["dim_tokens"]),
)
WAREHOUSE_LINK_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{foreign_key}' AS column_name, code, count(*) AS row_count,
            count(*) / any_value(total) AS share, min(ts) AS first_ts, max(ts) AS last_ts
        FROM (SELECT {foreign_key} AS code, {"date::TIMESTAMPTZ" if table == "kpi_gini" else "ts"} AS ts,
                  count(*) OVER () AS total FROM ({LOADED_TABLE_QUERIES[table]}))
        WHERE code IS NOT NULL AND code NOT IN (SELECT {dimension_key} FROM ({dimension_sql})) GROUP BY code"""
    for table, foreign_key, dimension_key, dimension_sql in _FOREIGN_KEYS
)
