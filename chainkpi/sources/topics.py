"""Topic definitions and their JSON message schemas, shared by publishers and loaders."""

from dataclasses import dataclass

from chainkpi.functions.json_fields import (
    DATE,
    EPOCH_SECONDS,
    INTEGER,
    NUMBER,
    NUMBER_OR_TEXT_MAP,
    OBJECT,
    PLAIN_NUMBER_OR_TEXT,
    TEXT,
    Field,
)

# The processor subscribes to every topic that matches this pattern, and loads those in `ROUTED_TOPICS`.
SUBSCRIBE_PATTERN = "(?i)RAW_"


@dataclass(frozen=True)
class Topic:
    """A message topic. Speed-layer topics are loaded on arrival, batch-layer topics periodically in bulk."""

    name: str
    layer: str
    fields: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


_TIMESTAMP_FIELD = Field("timestamp", "ts", EPOCH_SECONDS)
_COIN_FIELD = Field("coin", "coin", TEXT)

PRICES = Topic(
    "RAW_G_PRICES",
    "speed",
    (
        _TIMESTAMP_FIELD,
        _COIN_FIELD,
        Field("price", "price", NUMBER),
        Field("marketCap", "market_cap", NUMBER),
        Field("volume24h", "volume_24h", NUMBER),
        Field("change24h", "change_24h", NUMBER),
    ),
)
EXCHANGE_PRICES = Topic(
    "RAW_G_PRICE_VOLA",
    "speed",
    (
        _TIMESTAMP_FIELD,
        _COIN_FIELD,
        Field("stockMarket", "stock_market", TEXT),
        Field("price", "price", NUMBER),
    ),
)
ETH_BLOCKS = Topic(
    "RAW_E_BLOCK",
    "speed",
    (
        _TIMESTAMP_FIELD,
        Field("identifier", "identifier", INTEGER),
        Field("size", "block_size", INTEGER),
        Field("difficulty", "difficulty", NUMBER),
        Field("gasLimit", "gas_limit", NUMBER),
        Field("gasUsed", "gas_used", NUMBER),
        Field("noOfTransactions", "tx_count", INTEGER),
    ),
)
BTC_BLOCKS = Topic(
    "RAW_B_BLOCK",
    "speed",
    (
        _TIMESTAMP_FIELD,
        Field("blockTime", "block_time", NUMBER),
        Field("nextRetarget", "next_retarget", NUMBER),
        Field("difficulty", "difficulty", NUMBER),
        Field("estimatedSent", "estimated_sent", NUMBER),
        Field("minersRevenue", "miners_revenue", NUMBER),
        Field("blockSize", "block_size", INTEGER),
    ),
)
RICH_ACCOUNTS = Topic(
    "RAW_G_RICH_ACC",
    "speed",
    (
        _TIMESTAMP_FIELD,
        _COIN_FIELD,
        Field("accountAddress", "account_address", TEXT),
        Field("balance", "balance", NUMBER),
    ),
)
NODE_TOTALS = Topic(
    "RAW_G_N_PER_TIME",
    "speed",
    (_TIMESTAMP_FIELD, _COIN_FIELD, Field("numOfNodes", "num_of_nodes", INTEGER)),
)
GINI = Topic(
    "RAW_G_GINI",
    "speed",
    (Field("date", "date", DATE), _COIN_FIELD, Field("gini", "gini", NUMBER)),
)
SPECIAL_EVENTS = Topic(
    "RAW_B_SPECIAL_EVT",
    "speed",
    (_TIMESTAMP_FIELD, Field("event_name", "event_name", TEXT)),
)
RECOMMENDATIONS = Topic(
    "RAW_G_RECOMM",
    "speed",
    (
        _TIMESTAMP_FIELD,
        Field("token", "token", TEXT),
        Field("score", "score", NUMBER),
        Field("price", "price", NUMBER),
    ),
)
# The target table no longer exists, so every message goes to the error log.
CREDITS = Topic("RAW_G_CREDITS", "speed")

TOKENS = Topic(
    "RAW_E_TOKEN",
    "batch",
    (
        _TIMESTAMP_FIELD,
        Field("token", "token", TEXT),
        Field("address", "address", TEXT),
        Field("name", "token_name", TEXT),
        Field("holdersCount", "holders_count", INTEGER),
        Field("issuancesCount", "issuances_count", INTEGER),
        Field("txsCount", "txs_count", INTEGER),
        Field("marketCapUsd", "market_cap_usd", NUMBER),
        Field("availableSupply", "available_supply", NUMBER),
        Field("rate", "rate", NUMBER),
        Field("volume24h", "volume_24h", NUMBER),
    ),
)
NODE_SNAPSHOTS = Topic(
    "RAW_G_NODE_DISTRIBUTION",
    "batch",
    (
        _TIMESTAMP_FIELD,
        _COIN_FIELD,
        Field("nodeCount", "node_count", PLAIN_NUMBER_OR_TEXT),
        Field("countries", "countries", NUMBER_OR_TEXT_MAP),
    ),
)
NEWS = Topic(
    "RAW_G_STOCKTWITS_FETCHER",
    "batch",
    (
        _TIMESTAMP_FIELD,
        Field("msgId", "msg_id", INTEGER),
        _COIN_FIELD,
        Field("sentiment", "sentiment", INTEGER),
        Field("sentimentScore", "sentiment_score", NUMBER),
        Field("weightedScore", "weighted_score", NUMBER),
    ),
)
GAS = Topic(
    "RAW_E_GASSTATION",
    "batch",
    (
        Field("blockNumber", "block_number", INTEGER),
        Field("safeGasPrice", "safe_gas_price", NUMBER),
        Field("blockTime", "block_time", NUMBER),
    ),
)

# A heartbeat payload is a quoted fetcher name rather than a JSON object.
HEARTBEATS = Topic("RAW_HEALTH_CHECKS", "health")
FETCH_ERRORS = Topic(
    "RAW_FETCH_ERRORS",
    "error",
    (
        _TIMESTAMP_FIELD,
        Field("topic", "api", TEXT),
        Field("error", "message", TEXT),
        Field("type", "error_type", INTEGER),
    ),
)

# These topics are published for other consumers and have no warehouse table.
_BUCKET_START_FIELD = Field("timestamp", "bucket_start", EPOCH_SECONDS)
TRANSACTIONS = Topic(
    "RAW_G_T_PER_TIME",
    "ignored",
    (_BUCKET_START_FIELD, _COIN_FIELD, Field("txCount", "tx_count", INTEGER)),
)
VOLUME = Topic(
    "RAW_G_VOLUME",
    "ignored",
    (_BUCKET_START_FIELD, _COIN_FIELD, Field("volume", "volume", NUMBER)),
)
CONTRACT_EXECUTIONS = Topic(
    "RAW_E_SMART_EXEC",
    "ignored",
    (_BUCKET_START_FIELD, _COIN_FIELD, Field("contractTxs", "contract_txs", INTEGER)),
)
FEE_SHARE = Topic(
    "RAW_G_FEE_SHARE",
    "ignored",
    (
        Field("date", "day", DATE),
        _COIN_FIELD,
        Field("txCount", "tx_count", INTEGER),
        Field("inputSat", "input_sat", NUMBER),
        Field("totalFeeSat", "total_fee_sat", NUMBER),
        Field("medianFeeSat", "median_fee_sat", NUMBER),
        Field("feeShare", "fee_share", NUMBER),
    ),
)

ADMIN_CHANGES = Topic(
    "ADMIN_CHANGES",
    "admin",
    (
        Field("entity", "entity", TEXT),
        Field("action", "action", TEXT),
        Field("id", "row_key", TEXT),
        Field("row", "new_row", OBJECT),
    ),
)

ROUTED_TOPICS = (
    PRICES,
    EXCHANGE_PRICES,
    ETH_BLOCKS,
    BTC_BLOCKS,
    RICH_ACCOUNTS,
    NODE_TOTALS,
    GINI,
    SPECIAL_EVENTS,
    RECOMMENDATIONS,
    CREDITS,
    TOKENS,
    NODE_SNAPSHOTS,
    NEWS,
    GAS,
    HEARTBEATS,
    FETCH_ERRORS,
)
