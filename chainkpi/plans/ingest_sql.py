"""DuckDB SQL equivalents of the ingest jobs."""

from collections.abc import Iterable

from chainkpi.plans.shared_sql import ARRIVAL_ORDER, first_per_key_sql, messages

# Speed-layer table name -> (topic, key columns, message fields).
_SPEED_TABLE_SPECS = {
    "kpi_prices": (
        "RAW_G_PRICES",
        "ts, coin",
        "timestamp seconds, coin text, price number, marketCap number market_cap, "
        "volume24h number volume_24h, change24h number change_24h",
    ),
    "kpi_exchange_prices": (
        "RAW_G_PRICE_VOLA",
        "ts, coin, stock_market",
        "timestamp seconds, coin text, stockMarket text stock_market, price number",
    ),
    "kpi_eth_blocks": (
        "RAW_E_BLOCK",
        "ts",
        "timestamp seconds, identifier integer, size integer block_size, difficulty number, "
        "gasLimit number gas_limit, gasUsed number gas_used, noOfTransactions integer tx_count",
    ),
    "kpi_btc_blocks": (
        "RAW_B_BLOCK",
        "ts",
        "timestamp seconds, blockTime number block_time, nextRetarget number next_retarget, difficulty number, "
        "estimatedSent number estimated_sent, minersRevenue number miners_revenue, blockSize integer block_size",
    ),
    "kpi_rich_accounts": (
        "RAW_G_RICH_ACC",
        "ts, coin",
        "timestamp seconds, coin text, accountAddress text account_address, balance number",
    ),
    "kpi_node_totals": (
        "RAW_G_N_PER_TIME",
        "ts, coin",
        "timestamp seconds, coin text, numOfNodes integer num_of_nodes",
    ),
    "kpi_gini": ("RAW_G_GINI", "date, coin", "date date, coin text, gini number"),
    "kpi_special_events": (
        "RAW_B_SPECIAL_EVT",
        "ts",
        "timestamp seconds, event_name text",
    ),
    "kpi_recommendations": (
        "RAW_G_RECOMM",
        "ts",
        "timestamp seconds, token text, score number, price number",
    ),
}
_PRELOADED_TABLES = (
    "kpi_prices",
    "kpi_exchange_prices",
    "kpi_eth_blocks",
    "kpi_btc_blocks",
)


def _validated_rows_sql(table: str, existing_sql: str | None = None) -> str:
    """Build SQL that tags a speed-layer table's existing rows and messages with a rejection reason (NULL if valid)."""
    topic, key, fields = _SPEED_TABLE_SPECS[table]
    source_sql = messages(topic, fields)
    if table in _PRELOADED_TABLES:
        source_sql = f"{source_sql} UNION ALL BY NAME SELECT *, true AS ok FROM {existing_sql or table}"
    key_columns = key.split(", ")
    is_same_block = (
        "identifier = first_value(identifier) OVER contest"
        if table == "kpi_eth_blocks"
        else "false"
    )
    return f"""
        SELECT * EXCLUDE (invalid), coalesce(invalid,
            CASE WHEN row_number() OVER contest = 1 OR {is_same_block} THEN NULL ELSE 'duplicate_key' END) AS reason
        FROM (SELECT *, CASE
                  WHEN NOT ok THEN 'malformed'
                  WHEN {" OR ".join(f"{column} IS NULL" for column in key_columns)} THEN 'null_key'
                  WHEN {" OR ".join(f"length({column}) > 3" for column in key_columns[1:]) or "false"} THEN 'too_long'
              END AS invalid FROM ({source_sql}))
        WINDOW contest AS (PARTITION BY invalid, {key} ORDER BY {ARRIVAL_ORDER})"""


def speed_table_sql(table: str, existing_sql: str | None = None) -> str:
    """Build SQL for the contents of a speed-layer table after ingestion.

    Preloaded tables start from the `existing_sql` subquery if given, otherwise from their input table.
    """
    _, key, fields = _SPEED_TABLE_SPECS[table]
    column_names = [
        (parts[2:] or parts)[0] for parts in map(str.split, fields.split(", "))
    ]
    select_list = ", ".join([key.split(", ")[0], *column_names[1:]])
    valid_sql = f"SELECT {select_list} FROM ({_validated_rows_sql(table, existing_sql)}) WHERE reason IS NULL"
    if table != "kpi_eth_blocks":
        return valid_sql
    return f"""{valid_sql} QUALIFY identifier IS NULL
        OR rank() OVER (PARTITION BY identifier ORDER BY ingest_ts DESC NULLS LAST, shard DESC, log_offset DESC) = 1"""


def _leading_integer_sql(column: str) -> str:
    return rf"TRY_CAST(regexp_extract({column}, '^ *([+-]?\d+)', 1) AS BIGINT)"


INGEST_EXCHANGE_PRICES_RESTART = speed_table_sql("kpi_exchange_prices")
INGEST_ETH_BLOCK_REPLACE = speed_table_sql("kpi_eth_blocks")

_TOKEN_MESSAGES = messages(
    "RAW_E_TOKEN",
    "timestamp seconds, token text, address text, name text token_name, holdersCount integer holders_count, "
    "issuancesCount integer issuances_count, txsCount integer txs_count, marketCapUsd number cap, "
    "availableSupply number supply, rate number, volume24h number volume_24h",
)
_TOKENS = f"SELECT * FROM ({_TOKEN_MESSAGES}) WHERE ok AND token IS NOT NULL"
INGEST_TOKEN_FACTS = first_per_key_sql(
    _TOKENS,
    "ts, token",
    "ts, token, holders_count, issuances_count, txs_count, coalesce(cap, 0) AS market_cap_usd, "
    "coalesce(supply, 0) AS available_supply, rate, volume_24h",
)
INGEST_TOKEN_DIMENSION = first_per_key_sql(
    _TOKENS, "token", "token AS symbol, address, token_name"
)

_SNAPSHOT_FIELDS = "timestamp seconds, coin text, nodeCount either, countries object"
_SNAPSHOTS = f"""
    SELECT * FROM ({messages("RAW_G_NODE_DISTRIBUTION", _SNAPSHOT_FIELDS)})
    WHERE ok AND length(coin) <= 3
        AND list_has_all(['NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(countries, '$.*'))"""
INGEST_NODE_COUNTRIES = first_per_key_sql(
    f"""SELECT *, {_leading_integer_sql("written")} AS nodes FROM (
            SELECT *, unnest(json_keys(countries)) AS country, unnest(json_extract_string(countries, '$.*')) AS written
            FROM ({_SNAPSHOTS}))
        WHERE length(country) <= 3 UNION ALL BY NAME SELECT * FROM kpi_nodes""",
    "ts, country, coin",
    "ts, country, coin, nodes",
)
_SNAPSHOT_TOTALS = (
    f"SELECT *, {_leading_integer_sql('nodeCount')} AS num_of_nodes FROM ({_SNAPSHOTS})"
)
INGEST_NODE_TOTALS = first_per_key_sql(
    f"{_SNAPSHOT_TOTALS} UNION ALL BY NAME SELECT * FROM ({_validated_rows_sql('kpi_node_totals')}) WHERE reason IS NULL",
    "ts, coin",
    "ts, coin, num_of_nodes",
)

_GAS_MESSAGES = messages(
    "RAW_E_GASSTATION",
    "blockNumber integer block_number, safeGasPrice number safe_gas_price, blockTime number block_time",
)
INGEST_GAS_QUOTES = first_per_key_sql(
    f"SELECT * FROM ({_GAS_MESSAGES}) WHERE ok AND block_number IS NOT NULL",
    "block_number",
    "block_number, safe_gas_price, block_time",
)

_NEWS_MESSAGES = messages(
    "RAW_G_STOCKTWITS_FETCHER",
    "timestamp seconds, msgId integer msg_id, coin text, sentiment integer, "
    "sentimentScore number sentiment_score, weightedScore number weighted_score",
)
INGEST_NEWS = first_per_key_sql(
    f"SELECT * FROM ({_NEWS_MESSAGES}) WHERE ok AND msg_id IS NOT NULL AND length(coin) <= 3",
    "msg_id, coin",
    "msg_id, coin, ts, sentiment, sentiment_score, weighted_score",
)

HEARTBEATS = """
    SELECT replace(payload, '"', '') AS api, date_trunc('second', ingest_ts) AS ping
    FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'RAW_HEALTH_CHECKS' AND payload IS NOT NULL)"""
INGEST_HEARTBEATS = (
    f"SELECT api, max(ping) AS last_ping FROM ({HEARTBEATS}) GROUP BY ALL"
)

INGEST_ERROR_LOG = f"""
    SELECT shard, log_offset, api, ts, message
    FROM ({messages("RAW_FETCH_ERRORS", "timestamp seconds, topic text api, error text message, type integer code")})
    WHERE ok"""

_REJECTED_ROWS = " UNION ALL ".join(
    f"SELECT topic, shard, log_offset, '{table}' AS api, reason, ingest_ts FROM ({_validated_rows_sql(table)})"
    for table in _SPEED_TABLE_SPECS
)
INGEST_REJECTED_MESSAGES = f"""
    SELECT * EXCLUDE (ingest_ts), date_trunc('second', ingest_ts) AS logged_at FROM (
        {_REJECTED_ROWS} UNION ALL
        SELECT DISTINCT topic, shard, log_offset, 'kpi_credits', 'no_table', ingest_ts
        FROM topic_messages WHERE topic = 'RAW_G_CREDITS')
    WHERE reason IS NOT NULL"""

_SPEED_LAYER_QUERIES = {table: speed_table_sql(table) for table in _SPEED_TABLE_SPECS}
_BATCH_LAYER_QUERIES = {
    "kpi_tokens": INGEST_TOKEN_FACTS,
    "dim_tokens": INGEST_TOKEN_DIMENSION,
    "kpi_nodes": INGEST_NODE_COUNTRIES,
    "kpi_news": INGEST_NEWS,
    "kpi_gas": INGEST_GAS_QUOTES,
    "kpi_node_totals": first_per_key_sql(
        _SNAPSHOT_TOTALS, "ts, coin", "ts, coin, num_of_nodes"
    ),
}
LOADED_TABLE_QUERIES = {
    **_SPEED_LAYER_QUERIES,
    **_BATCH_LAYER_QUERIES,
    "kpi_node_totals": INGEST_NODE_TOTALS,
    "log_health": INGEST_HEARTBEATS,
}

_NULL_TIMESTAMP = "NULL::TIMESTAMPTZ"
_TIMESTAMP_EXPRS = {
    "kpi_gini": "date::TIMESTAMPTZ",
    "log_health": "last_ping",
    "kpi_gas": _NULL_TIMESTAMP,
    "dim_tokens": _NULL_TIMESTAMP,
}


def _timestamp_queries(table_queries: dict[str, str]) -> Iterable[tuple[str, str]]:
    return (
        (name, f"SELECT {_TIMESTAMP_EXPRS.get(name, 'ts')} AS ts FROM ({query})")
        for name, query in table_queries.items()
    )


def _table_summaries_sql(table_queries: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts FROM ({query})"
        for name, query in _timestamp_queries(table_queries)
    )


STREAM_PROCESSOR_RUN = _table_summaries_sql(LOADED_TABLE_QUERIES)
BATCH_LAYER_INGEST = _table_summaries_sql(_BATCH_LAYER_QUERIES)
SPEED_LAYER_INGEST = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, ts::DATE AS day, count(*) AS row_count, max(ts) AS last_ts "
    f"FROM ({query}) GROUP BY day"
    for name, query in _timestamp_queries(_SPEED_LAYER_QUERIES)
)
