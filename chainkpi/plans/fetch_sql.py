"""DuckDB SQL equivalents of the fetch jobs."""

from chainkpi.plans.shared_sql import (
    LEXICON,
    decimal_number,
    first_per_key_sql,
    parse_json_sql,
)


def _responses_sql(*feeds: str) -> str:
    return f"SELECT DISTINCT * FROM api_responses WHERE feed IN ({', '.join(map(repr, feeds))})"


def _parse_bodies_sql(feeds: str, fields: str, valid_condition: str = "true") -> str:
    parsed_sql = parse_json_sql(_responses_sql(*feeds.split()), "body", fields)
    return f"SELECT * EXCLUDE (ok), ok AND {valid_condition} AS readable FROM ({parsed_sql})"


def _explode_entries_sql(bodies_sql: str, column: str) -> str:
    return f"""
        SELECT seq, feed, fetched_at, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT - 1 AS entry_no
        FROM (SELECT *, json_extract({column}, '$[*]') AS entries FROM ({bodies_sql}) WHERE readable)"""


def _changed_polls_sql(polls_sql: str, change_column: str, columns: str) -> str:
    return f"""
        SELECT {columns} FROM ({polls_sql}) WHERE readable
        QUALIFY {change_column} IS DISTINCT FROM lag({change_column}) OVER (ORDER BY fetched_at, seq)"""


_QUOTE_BODIES = _parse_bodies_sql("quotes", "data object", "data IS NOT NULL")
_QUOTE_ENTRIES = parse_json_sql(
    f"""SELECT seq, fetched_at, unnest(['BTC', 'ETH', 'REN']) AS coin,
               unnest(json_extract(data, ['$."1"', '$."1027"', '$."2539"'])) AS entry
        FROM ({_QUOTE_BODIES}) WHERE readable""",
    "entry",
    "quote.USD.price number price, quote.USD.market_cap number market_cap, "
    "quote.USD.volume_24h number volume_24h, quote.USD.percent_change_24h number percentage",
)
_QUOTES = f"""
    SELECT *, ok AND percentage IS NOT NULL
        AND list_has_all(json_keys(entry, '$.quote.USD'), ['price', 'market_cap', 'volume_24h']) AS usable
    FROM ({_QUOTE_ENTRIES})"""
FETCH_COIN_QUOTES = f"""
    SELECT seq, coin, fetched_at AS ts, price, market_cap, volume_24h, percentage / 100 AS change_24h
    FROM ({_QUOTES}) WHERE usable"""

_MARKET_BODIES = _parse_bodies_sql("markets", "result object")
_MARKETS = f"""
    SELECT *, json_type(entry) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS usable
    FROM (
        SELECT seq, fetched_at, coin, upper(exchange[:3]) AS stock_market, json_extract(result,
            '$."market:' || exchange || ':' || lower(coin) || if(exchange = 'bitstamp', 'usd"', 'usdt"')) AS entry
        FROM (SELECT *, unnest(['binance', 'bitstamp', 'huobi', 'kraken', 'okex']) AS exchange
              FROM (SELECT *, unnest(['BTC', 'ETH']) AS coin FROM ({_MARKET_BODIES}) WHERE readable)))"""
FETCH_EXCHANGE_PRICES = f"""
    SELECT seq, coin, stock_market, fetched_at AS ts, TRY_CAST(entry ->> '$' AS DOUBLE) AS price
    FROM ({_MARKETS}) WHERE usable"""

_STATS_BODIES = _parse_bodies_sql(
    "btc_stats",
    "timestamp either millis, minutes_between_blocks either, nextretarget either, difficulty either, "
    "estimated_btc_sent either, miners_revenue_btc either, blocks_size either",
)
FETCH_BTC_NETWORK_STATS = f"""
    SELECT * FROM (
        SELECT seq, try(make_timestamptz(CAST({decimal_number("millis")} * 1000 AS BIGINT))) AS ts,
            {decimal_number("minutes_between_blocks")} AS block_time,
            {decimal_number("nextretarget")} AS next_retarget,
            {decimal_number("difficulty")} AS difficulty,
            {decimal_number("estimated_btc_sent")} AS estimated_sent,
            {decimal_number("miners_revenue_btc")} AS miners_revenue,
            TRY_CAST(trunc({decimal_number("blocks_size")}) AS BIGINT) AS block_size
        FROM ({_STATS_BODIES}) WHERE readable)
    WHERE COLUMNS(*) IS NOT NULL"""

_HEAD_BODIES = _parse_bodies_sql(
    "eth_head",
    "number integer identifier, size integer block_size, difficulty number, gasLimit number gas_limit, "
    "gasUsed number gas_used, transactions list",
    "identifier IS NOT NULL AND transactions IS NOT NULL "
    "AND list_has_all(['VARCHAR', 'NULL'], json_type(transactions, '$[*]'))",
)
FETCH_ETH_HEAD_BLOCKS = _changed_polls_sql(
    _HEAD_BODIES,
    "identifier",
    "seq, fetched_at AS ts, identifier, block_size, difficulty, gas_limit, gas_used, "
    "json_array_length(transactions)::BIGINT AS tx_count",
)

_GAS_BODIES = _parse_bodies_sql(
    "gas",
    "blockNum integer block_number, safeLow number safe_gas_price, block_time number",
    "block_number IS NOT NULL",
)
FETCH_GAS_QUOTES_STREAM = _changed_polls_sql(
    _GAS_BODIES, "block_number", "seq, block_number, safe_gas_price, block_time"
)

_TOKEN_BODIES = _parse_bodies_sql("tokens", "tokens list", "tokens IS NOT NULL")
_TOKEN_ENTRIES = parse_json_sql(
    _explode_entries_sql(_TOKEN_BODIES, "tokens"),
    "entry",
    "symbol text token, address text, name text token_name, holdersCount integer holders_count, "
    "issuancesCount integer issuances_count, txsCount integer txs_count, price.ts seconds priced_at, "
    "price.marketCapUsd number market_cap_usd, price.availableSupply number available_supply, "
    "price.rate number rate, price.volume24h number volume_24h",
)
_TOKENS = f"""
    SELECT *, ok
        AND list_has_all(json_keys(entry), ['symbol', 'address', 'name', 'holdersCount', 'issuancesCount', 'txsCount'])
        AND list_has_all(json_keys(entry, '$.price'), ['ts', 'marketCapUsd', 'availableSupply', 'rate', 'volume24h'])
        AS usable
    FROM ({_TOKEN_ENTRIES}) WHERE json_extract(entry, '$.price')::VARCHAR IS DISTINCT FROM 'false'"""
FETCH_TOKEN_METRICS = f"""
    SELECT seq, entry_no, to_timestamp(priced_at) AS ts, token, address, token_name, holders_count,
        issuances_count, txs_count, market_cap_usd, available_supply, rate, volume_24h
    FROM ({_TOKENS}) WHERE usable"""

_PEER_BODIES = _parse_bodies_sql(
    "btc_nodes",
    "timestamp seconds taken_at, total_nodes integer, nodes object peers",
    "taken_at IS NOT NULL AND total_nodes IS NOT NULL AND peers IS NOT NULL",
)
FETCH_BTC_NODE_CENSUS = f"""
    SELECT seq, peer ->> '$[7]' AS country, to_timestamp(taken_at) AS ts, count(*) AS nodes, total_nodes AS node_count
    FROM (SELECT seq, taken_at, total_nodes, unnest(json_extract(peers, '$.*')) AS peer
          FROM ({_PEER_BODIES}) WHERE readable)
    WHERE country IS NOT NULL GROUP BY ALL"""

_COUNTRY_BODIES = f"""
    SELECT *, coalesce(json_type(listed) = 'ARRAY', false) AS readable
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS listed FROM ({_responses_sql("eth_nodes")}))"""
_COUNTRIES = f"""
    SELECT *, ok AND code IS NOT NULL AND amount IS NOT NULL AS usable
    FROM ({parse_json_sql(_explode_entries_sql(_COUNTRY_BODIES, "listed"), "entry", "code text, value integer amount")})"""
FETCH_ETH_NODE_CENSUS = f"""
    SELECT seq, code AS country, fetched_at AS ts, amount AS nodes,
        (sum(amount) OVER (PARTITION BY seq))::BIGINT AS node_count
    FROM ({_COUNTRIES}) WHERE usable AND amount <> 0
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY seq, code)"""
NODE_SNAPSHOTS = f"""
    SELECT seq, 'BTC' AS coin, to_timestamp(taken_at) AS ts, total_nodes AS node_count
    FROM ({_PEER_BODIES}) WHERE readable
    UNION ALL
    SELECT seq, 'ETH', fetched_at, coalesce(node_count, 0) FROM ({_COUNTRY_BODIES})
    LEFT JOIN (SELECT DISTINCT seq, node_count FROM ({FETCH_ETH_NODE_CENSUS})) USING (seq) WHERE readable"""

_SOCIAL_BODIES = _parse_bodies_sql(
    "social:BTC.X social:ETH.X", "messages list", "messages IS NOT NULL"
)
_POST_ENTRIES = parse_json_sql(
    _explode_entries_sql(_SOCIAL_BODIES, "messages"),
    "entry",
    "id integer msg_id, body text, created_at time ts, entities object, entities.sentiment object declared, "
    "entities.sentiment.basic text label",
)
_POST_COPIES = f"""
    SELECT *, feed[8:10] AS coin, ok AND msg_id IS NOT NULL AND body IS NOT NULL AND ts IS NOT NULL AS usable
    FROM ({_POST_ENTRIES})"""
_POSTS = first_per_key_sql(
    f"SELECT * FROM ({_POST_COPIES}) WHERE usable",
    "coin, msg_id",
    "*",
    "fetched_at, seq, entry_no",
)

_NON_SPACE_PATTERN = r"[^\t-\r\x{85}\pZ]"
_NOISE_PATTERN = rf"#|\n|@{_NON_SPACE_PATTERN}+|https?://{_NON_SPACE_PATTERN}*|{_NON_SPACE_PATTERN}+@{_NON_SPACE_PATTERN}+|[^a-zA-Z ]+"
POST_CLEAN_TEXT = f"""
    SELECT coin, msg_id,
        regexp_replace(regexp_replace(body, '[0-9]+', 'number', 'g'), '{_NOISE_PATTERN}', '', 'g') AS clean_text
    FROM ({_POSTS})"""

POST_LEXICON_SCORE = f"""
    WITH posts AS (
        SELECT *, regexp_extract_all(clean_text, '[a-zA-Z]+') AS words FROM ({POST_CLEAN_TEXT})),
    words AS (
        SELECT coin, msg_id, clean_text <> upper(clean_text) AS mixed_case,
            unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM posts),
    rated AS (
        SELECT words.*, kind, coalesce(weight, 0) AS weight FROM words LEFT JOIN ({LEXICON}) ON token = lower(word)),
    hits AS (
        SELECT coin, msg_id,
            (weight + sign(weight) * if(mixed_case AND word = upper(word), 0.733, 0)
                    + sign(weight) * if(lag(kind) OVER post = 'degree', lag(weight) OVER post, 0))
            * if(bool_or(kind = 'negation') OVER (post ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), -0.74, 1)
            * coalesce(1 + 0.5 * sign(place - min(if(lower(word) = 'but', place, NULL))
                OVER (PARTITION BY coin, msg_id)), 1) AS valence
        FROM rated WINDOW post AS (PARTITION BY coin, msg_id ORDER BY place) QUALIFY kind = 'valence')
    SELECT coin, msg_id, count(valence) AS hits,
        coalesce(round(sum(valence) / sqrt(sum(valence) ** 2 + 15), 4), 0) AS sentiment_score
    FROM posts LEFT JOIN hits USING (coin, msg_id) GROUP BY ALL"""

FETCH_SOCIAL_SENTIMENT = f"""
    SELECT coin, msg_id, ts,
        CASE WHEN label = 'Bullish' THEN 1
             WHEN json_exists(declared, '$.basic') THEN -1 ELSE 0 END::BIGINT AS sentiment,
        sentiment_score, (sentiment + sentiment_score) / 2 AS weighted_score
    FROM ({_POSTS}) JOIN ({POST_LEXICON_SCORE}) USING (coin, msg_id)"""

FETCH_BTC_RICHEST_ACCOUNT = rf"""
    SELECT seq, fetched_at AS ts, 'BTC' AS coin, account_address, balance FROM (
        SELECT seq, fetched_at,
            regexp_extract(body, '(?s)<table[^>]*\sid="tblOne"[^>]*>(.*?)(?:</table>|$)', 1) AS listing,
            regexp_extract(regexp_extract(listing, '(?s)<tbody[^>]*>(.*?)(?:</tbody>|$)', 1),
                '(?s)<tr[^>]*>(.*?)(?:</tr>|$)', 1) AS first_row,
            regexp_extract(first_row, '(?s)<a(?:\s[^>]*)?>\s*(.*?)\s*</a>(.*)', ['label', 'rest']) AS link,
            link['label'] AS account_address,
            regexp_extract(link['rest'], '\sdata-val="([^"]*)"', 1) AS written,
            {decimal_number("written")} AS balance
        FROM ({_responses_sql("rich_list")}))
    WHERE account_address <> '' AND balance IS NOT NULL"""


def _failures_sql(topic: str, bodies_sql: str, entries_sql: str | None = None) -> str:
    invalid_bodies_sql = f"SELECT seq, '{topic}' AS topic, fetched_at FROM ({bodies_sql}) WHERE readable IS NOT TRUE"
    if entries_sql is None:
        return invalid_bodies_sql
    return f"{invalid_bodies_sql} UNION ALL SELECT seq, '{topic}', fetched_at FROM ({entries_sql}) WHERE usable IS NOT TRUE"


def _response_status_sql(feed: str, results_sql: str) -> str:
    return f"SELECT *, seq IN (SELECT seq FROM ({results_sql})) AS readable FROM ({_responses_sql(feed)})"


_FAILURE_QUERIES = (
    _failures_sql("RAW_G_PRICES", _QUOTE_BODIES, _QUOTES),
    _failures_sql("RAW_G_PRICE_VOLA", _MARKET_BODIES, _MARKETS),
    _failures_sql(
        "RAW_B_BLOCK", _response_status_sql("btc_stats", FETCH_BTC_NETWORK_STATS)
    ),
    _failures_sql("RAW_E_BLOCK", _HEAD_BODIES),
    _failures_sql("RAW_E_GASSTATION", _GAS_BODIES),
    _failures_sql("RAW_E_TOKEN", _TOKEN_BODIES, _TOKENS),
    _failures_sql("RAW_G_NODE_DISTRIBUTION", _PEER_BODIES),
    _failures_sql("RAW_G_NODE_DISTRIBUTION", _COUNTRY_BODIES, _COUNTRIES),
    _failures_sql("RAW_G_STOCKTWITS_FETCHER", _SOCIAL_BODIES, _POST_COPIES),
    _failures_sql(
        "RAW_G_RICH_ACC", _response_status_sql("rich_list", FETCH_BTC_RICHEST_ACCOUNT)
    ),
)
FETCH_ERROR_EVENTS = f"""
    SELECT seq, topic, fetched_at AS ts, count(*) AS failures FROM ({" UNION ALL ".join(_FAILURE_QUERIES)}) GROUP BY ALL"""

_QUERIES_BY_TOPIC = {
    "RAW_G_PRICES": FETCH_COIN_QUOTES,
    "RAW_G_PRICE_VOLA": FETCH_EXCHANGE_PRICES,
    "RAW_B_BLOCK": FETCH_BTC_NETWORK_STATS,
    "RAW_E_BLOCK": FETCH_ETH_HEAD_BLOCKS,
    "RAW_E_GASSTATION": FETCH_GAS_QUOTES_STREAM,
    "RAW_E_TOKEN": FETCH_TOKEN_METRICS,
    "RAW_G_NODE_DISTRIBUTION": f"FROM ({_PEER_BODIES} UNION ALL BY NAME {_COUNTRY_BODIES}) WHERE readable",
    "RAW_G_STOCKTWITS_FETCHER": _POSTS,
    "RAW_G_RICH_ACC": FETCH_BTC_RICHEST_ACCOUNT,
    "RAW_FETCH_ERRORS": " UNION ALL ".join(_FAILURE_QUERIES),
}
FETCH_ALL_FEEDS = " UNION ALL ".join(
    f"SELECT '{topic}' AS topic, count(*) AS messages FROM ({query}) HAVING count(*) > 0"
    for topic, query in _QUERIES_BY_TOPIC.items()
)
