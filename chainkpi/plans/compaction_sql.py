"""DuckDB SQL equivalents of the retention jobs."""

from chainkpi.plans.fetch_sql import FETCH_COIN_QUOTES
from chainkpi.plans.ingest_sql import speed_table_sql
from chainkpi.plans.shared_sql import AS_OF, TOPIC_CONFIG, first_per_key_sql, setting


def _downsample_sql(
    table: str, series_keys: str, aggregates: str, interval: int, as_of: str = AS_OF
) -> str:
    age = f"(epoch({as_of}) - epoch(ts))"
    return f"""
        SELECT * FROM {table} WHERE {age} <= 86400
        UNION ALL
        SELECT min(ts), {series_keys} {aggregates} FROM {table} WHERE {age} > 86400
        GROUP BY {series_keys} ceil({age} / {interval})"""


def _downsample_prices_sql(table: str, as_of: str = AS_OF) -> str:
    return _downsample_sql(
        table,
        "coin,",
        "avg(price), max(market_cap), avg(volume_24h), avg(change_24h)",
        300,
        as_of,
    )


COMPACT_COIN_PRICES = _downsample_prices_sql("kpi_prices")
COMPACT_EXCHANGE_PRICES = _downsample_sql(
    "kpi_exchange_prices", "coin, stock_market,", "avg(price)", 600
)
COMPACT_ETH_BLOCKS = _downsample_sql(
    "kpi_eth_blocks",
    "",
    "min(identifier), trunc(avg(block_size))::BIGINT, avg(difficulty), avg(gas_limit), avg(gas_used), "
    "ceil(avg(tx_count))::BIGINT",
    300,
)
COMPACT_BTC_BLOCKS = _downsample_sql(
    "kpi_btc_blocks", "", "avg(COLUMNS(* EXCLUDE (ts, block_size))), NULL", 600
)
COMPACT_NODE_COUNTS = _downsample_sql(
    "kpi_nodes", "country, coin,", "ceil(avg(nodes))::BIGINT", 86400
)

_FIRST_RUN_PRICES = _downsample_prices_sql(
    "kpi_prices", "TIMESTAMPTZ '2024-01-24 00:02:00+00'"
)
COMPACTION_RERUN_LATE_ROWS = f"""
    WITH loaded AS ({speed_table_sql("kpi_prices", f"({_FIRST_RUN_PRICES})")}) {_downsample_prices_sql("loaded")}"""

_STORED_QUOTES = first_per_key_sql(
    FETCH_COIN_QUOTES,
    "floor(epoch(ts)), coin",
    "date_trunc('second', ts) AS second, coin, price, market_cap, volume_24h, change_24h",
    "ts, seq",
)
PRICES_END_TO_END = f"""
    WITH loaded(ts) AS ({_STORED_QUOTES})
    SELECT coin, ts::DATE AS day, count(*) AS stored_rows, avg(price) AS price
    FROM ({_downsample_prices_sql("loaded")}) WHERE coin IN ('BTC', 'ETH') GROUP BY ALL"""


def _daily_row_counts_sql(table: str, topic: str, series_keys: str) -> str:
    """Build SQL for daily row counts before and after compaction, which keeps recent rows and each bucket's earliest."""
    interval = f"(SELECT aggregation_interval FROM config WHERE topic = '{topic}' AND aggregation_interval > 0)"
    return f"""
        SELECT '{table}' AS table_name, ts::DATE AS day, count(*) AS rows_before,
            count(*) FILTER (WHERE bucket IS NULL OR ts = earliest) AS rows_after
        FROM (SELECT *, min(ts) OVER (PARTITION BY {series_keys} bucket) AS earliest FROM (
            SELECT *, CASE WHEN age > {setting("aggregation_delay")} THEN ceil(age / {interval}) END AS bucket
            FROM (SELECT *, epoch({AS_OF}) - epoch(ts) AS age FROM {table})))
        GROUP BY day"""


HISTORY_COMPACTION = f"WITH config AS ({TOPIC_CONFIG}) " + " UNION ALL ".join(
    (
        _daily_row_counts_sql("kpi_prices", "RAW_G_PRICES", "coin,"),
        _daily_row_counts_sql(
            "kpi_exchange_prices", "RAW_G_PRICE_VOLA", "coin, stock_market,"
        ),
        _daily_row_counts_sql("kpi_eth_blocks", "RAW_E_BLOCK", ""),
        _daily_row_counts_sql("kpi_btc_blocks", "RAW_B_BLOCK", ""),
        _daily_row_counts_sql("kpi_nodes", "RAW_G_NODE_DISTRIBUTION", "country, coin,"),
    )
)
