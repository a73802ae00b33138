"""Normalisers that parse raw API responses into typed rows.

Each takes its own feed's ``seq, feed, fetched_at, body`` and returns *outcomes*: one row per result or
failure, keyed by ``seq`` and ``entry_no``. A result has a null ``failure``. An invalid entry does not affect
other entries, and a response ingested twice counts once. Deduplication happens after parsing, so response
bodies are never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.functions import html
from chainkpi.functions.json_fields import (
    ANYTHING,
    ENTRY_LIST,
    ENTRY_MAP,
    EPOCH_SECONDS,
    INTEGER,
    ISO_TIME,
    NUMBER,
    NUMBER_OR_TEXT,
    OBJECT,
    TEXT,
    TEXT_LIST,
    Field,
    variant_to_double,
    parse_variant,
    parse_list,
    parse_object,
)
from chainkpi.functions.text import decimal_string_or_empty, to_double
from chainkpi.operators.messages import encode, payload
from chainkpi.operators.ordered import with_lookback
from chainkpi.sources import topics
from chainkpi.sources.topics import FETCH_ERRORS, Topic

# The quote provider's coin ids.
COIN_IDS = {"BTC": "1", "ETH": "1027", "REN": "2539"}
# Each exchange's name in market keys, and the quote currency of its pairs.
EXCHANGES = {
    "BIN": ("binance", "usdt"),
    "BIT": ("bitstamp", "usd"),
    "HUO": ("huobi", "usdt"),
    "KRA": ("kraken", "usdt"),
    "OKE": ("okex", "usdt"),
}
EXCHANGE_COINS = ("BTC", "ETH")
SOCIAL_FEEDS = {"social:BTC.X": "BTC", "social:ETH.X": "ETH"}
COUNTRY_FIELD_INDEX = 7
RICH_LIST_TABLE_ID = "tblOne"

OUTCOME_COLUMNS = ("seq", "fetched_at", "entry_no", "failure")
POLL_ORDER = ("fetched_at", "seq")

# The first and last millisecond of the years 1 to 9999.
_VALID_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


class ErrorType(IntEnum):
    """Type codes for error messages."""

    FETCH = 1
    PROCESS = 2
    API_LIMIT = 3
    GENERAL = 4


def coin_quotes(responses: DataFrame) -> DataFrame:
    """Parse the USD quote of each tracked coin, with the 24-hour change as a fraction."""
    entry_structs = ", ".join(
        f"struct('{coin}' AS coin, data['{coin_id}'] AS entry)"
        for coin, coin_id in COIN_IDS.items()
    )
    bodies = _parse_bodies(
        responses, [Field("data", "data", ENTRY_MAP)], required=["data"]
    )
    fields = [
        Field(f"quote.USD.{name}", name, NUMBER)
        for name in ("price", "market_cap", "volume_24h")
    ]
    percentage_field = Field("quote.USD.percent_change_24h", "percentage", NUMBER)
    entries = parse_variant(
        _explode_fixed_entries(bodies, entry_structs),
        "entry",
        [*fields, percentage_field],
    )
    return _validate_and_deduplicate(
        entries,
        usable="well_formed AND complete AND percentage IS NOT NULL",
        complaint="'no usable quote for ' || coin",
        columns=[
            "coin",
            "fetched_at AS ts",
            "price",
            "market_cap",
            "volume_24h",
            "percentage / 100 AS change_24h",
        ],
    )


def exchange_prices(responses: DataFrame) -> DataFrame:
    """Parse the price of each tracked coin on each tracked exchange. An explicit null price is valid."""
    entry_structs = ", ".join(
        f"struct('{coin}' AS coin, '{code}' AS stock_market, result['market:{name}:{coin.lower()}{quote_currency}'] AS entry)"
        for code, (name, quote_currency) in EXCHANGES.items()
        for coin in EXCHANGE_COINS
    )
    bodies = _parse_bodies(responses, [Field("result", "result", ENTRY_MAP)])
    return _validate_and_deduplicate(
        _explode_fixed_entries(bodies, entry_structs).withColumn(
            "price", variant_to_double("entry")
        ),
        usable="price IS NOT NULL OR is_variant_null(entry)",
        complaint="'no price for ' || coin || ' on ' || stock_market",
        columns=["coin", "stock_market", "fetched_at AS ts", "price"],
    )


def btc_network_stats(responses: DataFrame) -> DataFrame:
    """Parse Bitcoin network statistics, using the provider's timestamp. Numbers may be quoted strings."""
    metric_columns = {
        "minutes_between_blocks": "block_time",
        "nextretarget": "next_retarget",
        "difficulty": "difficulty",
        "estimated_btc_sent": "estimated_sent",
        "miners_revenue_btc": "miners_revenue",
    }
    column_mapping = {"timestamp": "ts", **metric_columns, "blocks_size": "block_size"}
    bodies = _parse_bodies(
        responses,
        [
            Field(*path_and_column, NUMBER_OR_TEXT)
            for path_and_column in column_mapping.items()
        ],
    )
    millis = decimal_string_or_empty("ts").try_cast("decimal(18,3)")
    typed = bodies.withColumns(
        {
            "ts": F.when(
                millis.between(*_VALID_EPOCH_MILLIS_RANGE),
                F.timestamp_micros((millis * 1000).cast("bigint")),
            ),
            "block_size": decimal_string_or_empty("block_size")
            .try_cast("decimal(38,18)")
            .try_cast("bigint"),
            **{column: to_double(column) for column in metric_columns.values()},
        }
    )
    return _validate_and_deduplicate(
        typed,
        usable=" AND ".join(
            f"{column} IS NOT NULL" for column in column_mapping.values()
        ),
        complaint="'a statistic is missing or not a number'",
        columns=list(column_mapping.values()),
    )


def eth_head_blocks(responses: DataFrame) -> DataFrame:
    """Parse a summary of the latest Ethereum block in each poll, using the poll time as its timestamp."""
    fields = [
        Field("number", "identifier", INTEGER),
        Field("size", "block_size", INTEGER),
        Field("difficulty", "difficulty", NUMBER),
        Field("gasLimit", "gas_limit", NUMBER),
        Field("gasUsed", "gas_used", NUMBER),
    ]
    hashes_field = Field("transactions", "hashes", TEXT_LIST)
    bodies = _parse_bodies(
        responses, [*fields, hashes_field], required=["identifier", "hashes"]
    )
    passthrough_cols = [field.column for field in fields]
    return _validate_and_deduplicate(
        bodies,
        columns=[
            "fetched_at AS ts",
            *passthrough_cols,
            "CAST(size(hashes) AS bigint) AS tx_count",
        ],
    )


def gas_quotes(responses: DataFrame) -> DataFrame:
    """Parse the safe gas price of each poll, in tenths of a Gwei."""
    fields = [
        Field("blockNum", "block_number", INTEGER),
        Field("safeLow", "safe_gas_price", NUMBER),
        Field("block_time", "block_time", NUMBER),
    ]
    bodies = _parse_bodies(responses, fields, required=["block_number"])
    return _validate_and_deduplicate(bodies, columns=[field.column for field in fields])


def token_metrics(responses: DataFrame) -> DataFrame:
    """Parse one row per token, using its price timestamp. Tokens whose price is ``false`` are skipped."""
    fields = [
        Field("price.ts", "ts", EPOCH_SECONDS),
        Field("symbol", "token", TEXT),
        Field("address", "address", TEXT),
        Field("name", "token_name", TEXT),
        Field("holdersCount", "holders_count", INTEGER),
        Field("issuancesCount", "issuances_count", INTEGER),
        Field("txsCount", "txs_count", INTEGER),
        Field("price.marketCapUsd", "market_cap_usd", NUMBER),
        Field("price.availableSupply", "available_supply", NUMBER),
        Field("price.rate", "rate", NUMBER),
        Field("price.volume24h", "volume_24h", NUMBER),
    ]
    bodies = _parse_bodies(
        responses, [Field("tokens", "tokens", ENTRY_LIST)], required=["tokens"]
    )
    entries = parse_variant(
        _explode_entries(bodies, "tokens"),
        "entry",
        [*fields, Field("price", "price", ANYTHING)],
    )
    return _validate_and_deduplicate(
        entries.filter("complete OR NOT (to_json(price) <=> 'false')"),
        usable="well_formed AND complete",
        complaint="'token ' || entry_no || ' is malformed or incomplete'",
        columns=[field.column for field in fields],
    )


def btc_node_census(responses: DataFrame) -> DataFrame:
    """Parse one snapshot per response, with the provider's total and the geolocated peers counted by country."""
    fields = [
        Field("timestamp", "ts", EPOCH_SECONDS),
        Field("total_nodes", "node_count", INTEGER),
        Field("nodes", "peers", ENTRY_MAP),
    ]
    bodies = _parse_bodies(responses, fields, required=["ts", "node_count", "peers"])
    countries_expr = f"transform(map_values(peers), peer -> try_variant_get(peer, '$[{COUNTRY_FIELD_INDEX}]', 'string'))"
    snapshots = _validate_and_deduplicate(
        bodies, columns=["ts", "node_count", f"{countries_expr} AS located"]
    )
    snapshot_cols = [*OUTCOME_COLUMNS, "ts", "node_count"]
    return (
        snapshots.select(*snapshot_cols, F.explode_outer("located").alias("country"))
        .groupBy(*snapshot_cols, "country")
        .agg(F.count("*").alias("nodes"))
        .groupBy(*snapshot_cols)
        .agg(_country_map(), F.lit("BTC").alias("coin"))
    )


def eth_node_census(responses: DataFrame) -> DataFrame:
    """Parse one snapshot per response. A duplicate country keeps its last count, but all counts add to the total."""
    bodies = parse_list(responses, "body", "listed")
    fields = [Field("code", "country", TEXT), Field("value", "nodes", INTEGER)]
    # Append a null placeholder entry so that the snapshot is published even if it has no countries.
    entries = _explode_entries(
        bodies.withColumnRenamed("well_formed", "readable"),
        "array_append(listed, NULL)",
    )
    validated = _validate_and_deduplicate(
        parse_variant(entries, "entry", fields),
        usable="entry IS NULL OR well_formed AND country IS NOT NULL AND nodes IS NOT NULL",
        complaint="'country ' || entry_no || ' is malformed or incomplete'",
        columns=[
            "IF(failure IS NULL AND nodes <> 0, country, NULL) AS country",
            "nodes",
        ],
    )
    # Group all valid entries of a response into one outcome; each failure remains a separate outcome.
    rekeyed = validated.withColumns(
        {"place": F.col("entry_no"), "entry_no": F.expr("nvl2(failure, entry_no, 0)")}
    )
    return (
        rekeyed.groupBy(*OUTCOME_COLUMNS, "country")
        .agg(
            F.max_by("nodes", "place").alias("nodes"),
            F.expr("sum(CAST(nodes AS decimal(20,0))) AS listed"),
        )
        .groupBy(*OUTCOME_COLUMNS)
        .agg(
            _country_map(),
            F.expr(
                "try_cast(coalesce(sum(listed) FILTER (WHERE country IS NOT NULL), 0) AS bigint) AS node_count"
            ),
            F.col("fetched_at").alias("ts"),
            F.lit("ETH").alias("coin"),
        )
    )


def _country_map() -> Column:
    counts_expr = (
        "collect_list(struct(country, nodes)) FILTER (WHERE country IS NOT NULL)"
    )
    return F.expr(f"map_from_entries(sort_array({counts_expr})) AS countries")


def social_posts(responses: DataFrame) -> DataFrame:
    """Parse every post, including duplicates, with its ``text`` and author-declared sentiment.

    ``sentiment`` is 1 for the label Bullish, -1 for any other label (including null), and 0 if the label is absent.
    """
    fields = [
        Field("id", "msg_id", INTEGER),
        Field("body", "text", TEXT),
        Field("created_at", "ts", ISO_TIME),
        Field("entities", "entities", OBJECT),
        Field("entities.sentiment", "declared", OBJECT),
        Field("entities.sentiment.basic", "label", TEXT),
    ]
    bodies = _parse_bodies(
        responses, [Field("messages", "posts", ENTRY_LIST)], required=["posts"]
    )
    coin_cases = " ".join(
        f"WHEN '{feed}' THEN '{coin}'" for feed, coin in SOCIAL_FEEDS.items()
    )
    sentiment_expr = (
        "IF(label = 'Bullish', 1L, nvl2(try_variant_get(declared, '$.basic'), -1L, 0L))"
    )
    return _validate_rows(
        parse_variant(_explode_entries(bodies, "posts"), "entry", fields),
        usable="well_formed AND msg_id IS NOT NULL AND text IS NOT NULL AND ts IS NOT NULL",
        complaint="'post ' || entry_no || ' is malformed or incomplete'",
        columns=[
            f"CASE feed {coin_cases} END AS coin",
            "msg_id",
            "ts",
            f"{sentiment_expr} AS sentiment",
            "label",
            "text",
        ],
    )


def btc_richest_accounts(responses: DataFrame) -> DataFrame:
    """Parse the account in the first row of each rich-list page, with no fallback to other rows or tables."""
    table = html.extract_first_element(
        html.strip_comments("body"), "table", RICH_LIST_TABLE_ID
    )
    first_row = html.extract_first_element(
        html.extract_first_element(table, "tbody"), "tr"
    )
    pages = responses.withColumn("first_row", first_row)
    row_html = F.col("first_row")
    extracted = pages.withColumns(
        {
            "readable": F.col("body").isNotNull(),
            "account_address": html.strip_tags(
                html.extract_first_element(row_html, "a")
            ),
            "balance": to_double(
                html.extract_first_attribute(
                    html.extract_after_first_element(row_html, "a"), "data-val"
                )
            ),
        }
    )
    return _validate_and_deduplicate(
        extracted,
        usable="account_address <> '' AND balance IS NOT NULL",
        complaint="'the page names no account with a balance'",
        columns=["fetched_at AS ts", "'BTC' AS coin", "account_address", "balance"],
    )


@dataclass(frozen=True)
class Fetcher:
    """Maps responses from `feeds` to `topic` messages. If `changes_in` is set, emits only when that column changes."""

    feeds: tuple[str, ...]
    normalise: Callable[[DataFrame], DataFrame]
    topic: Topic
    changes_in: str | None = None

    @property
    def name(self) -> str:
        return self.normalise.__name__

    def outcomes(self, responses: DataFrame) -> DataFrame:
        return self.normalise(filter_by_fetchers(responses, [self]))


COIN_QUOTES_FETCHER = Fetcher(("quotes",), coin_quotes, topics.PRICES)
EXCHANGE_PRICES_FETCHER = Fetcher(("markets",), exchange_prices, topics.EXCHANGE_PRICES)
BTC_STATS_FETCHER = Fetcher(("btc_stats",), btc_network_stats, topics.BTC_BLOCKS)
ETH_HEAD_FETCHER = Fetcher(
    ("eth_head",), eth_head_blocks, topics.ETH_BLOCKS, changes_in="identifier"
)
GAS_FETCHER = Fetcher(("gas",), gas_quotes, topics.GAS, changes_in="block_number")
TOKENS_FETCHER = Fetcher(("tokens",), token_metrics, topics.TOKENS)
BTC_NODES_FETCHER = Fetcher(("btc_nodes",), btc_node_census, topics.NODE_SNAPSHOTS)
ETH_NODES_FETCHER = Fetcher(("eth_nodes",), eth_node_census, topics.NODE_SNAPSHOTS)
POSTS_FETCHER = Fetcher(tuple(SOCIAL_FEEDS), social_posts, topics.NEWS)
RICH_LIST_FETCHER = Fetcher(("rich_list",), btc_richest_accounts, topics.RICH_ACCOUNTS)
FETCHERS = (
    COIN_QUOTES_FETCHER,
    EXCHANGE_PRICES_FETCHER,
    BTC_STATS_FETCHER,
    ETH_HEAD_FETCHER,
    GAS_FETCHER,
    TOKENS_FETCHER,
    BTC_NODES_FETCHER,
    ETH_NODES_FETCHER,
    POSTS_FETCHER,
    RICH_LIST_FETCHER,
)


def filter_by_fetchers(
    responses: DataFrame, fetchers: Sequence[Fetcher] = FETCHERS
) -> DataFrame:
    return responses.filter(
        F.col("feed").isin([feed for fetcher in fetchers for feed in fetcher.feeds])
    )


def drop_consecutive_duplicates(sliced_outcomes: DataFrame, column: str) -> DataFrame:
    """Drop each result whose `column` equals that of the previously polled result.

    For example, 1, 1, 2, 1 becomes 1, 2, 1. Failures are kept and excluded from the comparison.
    The input must already be sliced by `POLL_ORDER`.
    """
    polls = sliced_outcomes.withColumn("failed", F.col("failure").isNotNull())
    with_previous = with_lookback(
        polls,
        ["failed"],
        POLL_ORDER,
        1,
        lambda window: {"before": F.lag(column).over(window)},
    )
    return with_previous.filter(f"failed OR NOT (before <=> {column})").drop(
        "failed", "before"
    )


def filter_successful(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("failure IS NULL").drop("failure")


def failures(outcomes: DataFrame, topic: Topic) -> DataFrame:
    """Return the failed outcomes of the feed for `topic`, projected to the error message columns."""
    columns = [
        f"{source_expr} AS {column}"
        for column, source_expr in _error_field_exprs(topic).items()
    ]
    return outcomes.filter("failure IS NOT NULL").selectExpr(
        "seq", "entry_no", *columns
    )


def message_id_columns() -> list[Column]:
    """Bit-pack an outcome's ``seq`` and ``entry_no`` into ``shard`` and ``log_offset``, preserving sort order."""
    offset_expr = "shiftleft(seq & 4294967295, 31) + entry_no"
    return [
        F.expr("CAST(shiftright(seq, 32) AS int) AS shard"),
        F.expr(f"{offset_expr} AS log_offset"),
    ]


def failures_to_messages(failures_df: DataFrame) -> DataFrame:
    """Encode the output of `failures` as the same error messages that `outcomes_to_messages` produces."""
    shard, log_offset = message_id_columns()
    return encode(
        failures_df,
        FETCH_ERRORS,
        shard=shard,
        log_offset=log_offset,
        sent_at=F.col("ts"),
    )


def outcomes_to_messages(outcomes: DataFrame, topic: Topic) -> DataFrame:
    """Encode each result as a `topic` message, and each failure as an error message that references `topic`.

    Message ids and timestamps are derived from the response, so republishing it only produces exact duplicates.
    """
    error_payload = payload(FETCH_ERRORS, **_error_field_exprs(topic))
    is_failure = F.col("failure").isNotNull()
    return outcomes.select(
        F.when(is_failure, FETCH_ERRORS.name).otherwise(topic.name).alias("topic"),
        *message_id_columns(),
        F.col("fetched_at").alias("ingest_ts"),
        F.when(is_failure, error_payload).otherwise(payload(topic)).alias("payload"),
    )


def _error_field_exprs(topic: Topic) -> dict[str, str]:
    return {
        "ts": "fetched_at",
        "api": f"'{topic.name}'",
        "message": "failure.text",
        "error_type": "failure.type",
    }


def _parse_bodies(
    responses: DataFrame, fields: Sequence[Field], required: Sequence[str] = ()
) -> DataFrame:
    """Parse response bodies. A body is ``readable`` if it is well-formed and all `required` columns are non-null."""
    is_readable = " AND ".join(
        ["well_formed", *(f"{column} IS NOT NULL" for column in required)]
    )
    return parse_object(responses, "body", fields).withColumn(
        "readable", F.expr(is_readable)
    )


def _explode_entries(bodies: DataFrame, array_expr: str) -> DataFrame:
    """Explode `array_expr` into one row per ``entry``. An unreadable body yields a single row."""
    entries = bodies.selectExpr(
        "seq",
        "feed",
        "fetched_at",
        "readable",
        f"posexplode_outer(IF(readable, {array_expr}, NULL)) AS (entry_no, entry)",
    )
    return entries.filter("entry_no IS NOT NULL OR NOT readable").fillna(0, "entry_no")


def _explode_fixed_entries(bodies: DataFrame, entry_structs: str) -> DataFrame:
    """Like `_explode_entries`, but for a fixed list of structs that each hold label fields and an ``entry``."""
    return (
        _explode_entries(bodies, f"array({entry_structs})")
        .withColumnRenamed("entry", "wanted")
        .select("*", "wanted.*")
    )


def _validate_rows(
    df: DataFrame, columns: Sequence[str], usable: str = "true", complaint: str = "''"
) -> DataFrame:
    """Return outcomes with `columns`. A row fails if its body is unreadable or it does not satisfy `usable`."""
    failure = F.expr(f"""CASE
        WHEN NOT readable THEN struct({ErrorType.FETCH} AS type, 'the response is unreadable' AS text)
        WHEN NOT coalesce({usable}, false) THEN struct({ErrorType.PROCESS} AS type, {complaint} AS text)
    END""")
    with_entry_no = (
        df if "entry_no" in df.columns else df.withColumn("entry_no", F.lit(0))
    )
    return with_entry_no.withColumn("failure", failure).selectExpr(
        *OUTCOME_COLUMNS, *columns
    )


def _validate_and_deduplicate(
    df: DataFrame, columns: Sequence[str], usable: str = "true", complaint: str = "''"
) -> DataFrame:
    return _validate_rows(df, columns, usable, complaint).distinct()
