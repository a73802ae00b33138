"""Warehouse table definitions: schemas, primary keys and length limits for code columns."""

from dataclasses import dataclass, field

# Identifies a row's source message and sorts in arrival order. It is null, and therefore
# sorts first, for rows that were imported or produced by compaction.
ARRIVAL_COL = "arrival"
ARRIVAL_TYPE = "struct<ingest_ts:timestamp,shard:int,log_offset:bigint,topic:string>"
# The partition column, which appears in a table's partition directory names.
PARTITION_COL = "part"


@dataclass(frozen=True, eq=False)
class Table:
    """A table with a primary key, partitioned on its first key column either by day or into hash `buckets`.

    With `tracks_arrival`, the table can detect a message that arrived before the stored row with the same key.
    The superseded row then goes to the error log, which is why `keeps_payload` stores the raw payload.
    Compaction discards both the arrival metadata and the payload.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)
    tracks_arrival: bool = True
    keeps_payload: bool = True
    buckets: int = 256

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.types if column not in self.key]

    @property
    def stored_types(self) -> dict[str, str]:
        metadata_types = {ARRIVAL_COL: ARRIVAL_TYPE} | (
            {"payload": "string"} if self.keeps_payload else {}
        )
        return self.types | metadata_types if self.tracks_arrival else self.types

    @property
    def stored_schema(self) -> str:
        return ", ".join(
            f"{name} {spark_type}" for name, spark_type in self.stored_types.items()
        )

    @property
    def is_daily(self) -> bool:
        return self.types[self.key[0]] in ("timestamp", "date")

    @property
    def partition(self) -> str:
        """The SQL expression that computes a row's partition value as a string."""
        key_col = self.key[0]
        partition_expr = {
            "timestamp": f"date_from_unix_date(floor(unix_seconds({key_col}) / 86400))",
            "string": f"pmod(xxhash64({key_col}), {self.buckets})",
            # IDs are mostly increasing. Nearby IDs share a bucket, so a batch touches only a few partitions.
            "bigint": f"pmod(shiftright({key_col}, 16), {self.buckets})",
        }.get(self.types[key_col], key_col)
        return f"CAST({partition_expr} AS string)"

    @property
    def first_partition(self) -> str:
        """The placeholder partition that holds an empty table's schema-only file."""
        return "1970-01-01" if self.is_daily else "0"


def message_id_table(name: str) -> Table:
    """Define a table of message IDs, partitioned by ingestion date."""
    schema = "ingest_ts timestamp, topic string, shard int, log_offset bigint"
    return Table(
        name,
        schema,
        key=("ingest_ts", "topic", "shard", "log_offset"),
        tracks_arrival=False,
    )


def _lookup_table(name: str, schema: str, max_key_length: int | None = None) -> Table:
    key_col = schema.split()[0]
    max_lengths = {key_col: max_key_length} if max_key_length else {}
    return Table(name, schema, (key_col,), max_lengths, tracks_arrival=False, buckets=1)


PRICES = Table(
    "kpi_prices",
    "ts timestamp, coin string, price double, market_cap double, volume_24h double, change_24h double",
    key=("ts", "coin"),
    max_lengths={"coin": 3},
)
EXCHANGE_PRICES = Table(
    "kpi_exchange_prices",
    "ts timestamp, coin string, stock_market string, price double",
    key=("ts", "coin", "stock_market"),
    max_lengths={"coin": 3, "stock_market": 3},
)
ETH_BLOCKS = Table(
    "kpi_eth_blocks",
    "ts timestamp, identifier bigint, block_size bigint, difficulty double, gas_limit double, "
    "gas_used double, tx_count bigint",
    key=("ts",),
    keeps_payload=False,
)
BTC_BLOCKS = Table(
    "kpi_btc_blocks",
    "ts timestamp, block_time double, next_retarget double, difficulty double, "
    "estimated_sent double, miners_revenue double, block_size bigint",
    key=("ts",),
)
NODES = Table(
    "kpi_nodes",
    "ts timestamp, country string, coin string, nodes bigint",
    key=("ts", "country", "coin"),
    max_lengths={"country": 3, "coin": 3},
)
NODE_TOTALS = Table(
    "kpi_node_totals",
    "ts timestamp, coin string, num_of_nodes bigint",
    key=("ts", "coin"),
    max_lengths={"coin": 3},
)
RICH_ACCOUNTS = Table(
    "kpi_rich_accounts",
    "ts timestamp, coin string, account_address string, balance double",
    key=("ts", "coin"),
    max_lengths={"coin": 3},
)
GINI = Table(
    "kpi_gini",
    "date date, coin string, gini double",
    key=("date", "coin"),
    max_lengths={"coin": 3},
)
SPECIAL_EVENTS = Table(
    "kpi_special_events", "ts timestamp, event_name string", key=("ts",)
)
RECOMMENDATIONS = Table(
    "kpi_recommendations",
    "ts timestamp, token string, score double, price double",
    key=("ts",),
)
TOKENS = Table(
    "kpi_tokens",
    "ts timestamp, token string, holders_count bigint, issuances_count bigint, txs_count bigint, "
    "market_cap_usd double, available_supply double, rate double, volume_24h double",
    key=("ts", "token"),
)
NEWS = Table(
    "kpi_news",
    "msg_id bigint, coin string, ts timestamp, sentiment bigint, sentiment_score double, "
    "weighted_score double",
    key=("msg_id", "coin"),
    max_lengths={"coin": 3},
)
GAS = Table(
    "kpi_gas",
    "block_number bigint, safe_gas_price double, block_time double",
    key=("block_number",),
    keeps_payload=False,
)

TOKEN_SYMBOLS = Table(
    "dim_tokens",
    "symbol string, address string, token_name string",
    key=("symbol",),
    keeps_payload=False,
    buckets=16,
)

HEALTH_LOG = Table(
    "log_health",
    "api string, last_ping timestamp",
    key=("api",),
    tracks_arrival=False,
    buckets=4,
)
# `reason` and `payload` are set for rejected rows. `subject` distinguishes multiple rejections from one message.
ERROR_LOG = Table(
    "log_errors",
    "api string, ts timestamp, message string, reason string, payload string, "
    "topic string, shard int, log_offset bigint, subject string",
    key=("ts", "topic", "shard", "log_offset", "subject"),
    tracks_arrival=False,
)

COINS = _lookup_table(
    "coins", "short_name string, long_name string, description string", max_key_length=3
)
EXCHANGES = _lookup_table(
    "exchanges", "short_name string, long_name string, url string", max_key_length=3
)
EVENTS = _lookup_table("events", "event_name string, description string")
COUNTRIES = _lookup_table(
    "countries",
    "iso_code string, latitude double, longitude double, country_name string",
    max_key_length=2,
)
TOPIC_CONFIG = _lookup_table(
    "topics",
    "topic string, aggregation_interval bigint, fetch_interval bigint, alert_type string, "
    "alert_lower double, alert_upper double",
)
SETTINGS = _lookup_table("settings", "setting string, setting_value string")
LEXICON = _lookup_table("lexicon", "token string, kind string, weight double")

# Tables whose history is backfilled from input files.
HISTORY_TABLES = (PRICES, EXCHANGE_PRICES, ETH_BLOCKS, BTC_BLOCKS, NODES)
KPI_TABLES = (
    *HISTORY_TABLES,
    NODE_TOTALS,
    RICH_ACCOUNTS,
    GINI,
    SPECIAL_EVENTS,
    RECOMMENDATIONS,
    TOKENS,
    NEWS,
    GAS,
)
LOADED_TABLES = (*KPI_TABLES, TOKEN_SYMBOLS, HEALTH_LOG, ERROR_LOG)
WRITABLE_LOOKUPS = (COINS, EXCHANGES, EVENTS, TOPIC_CONFIG, SETTINGS)
LOOKUP_TABLES = (*WRITABLE_LOOKUPS, COUNTRIES, LEXICON)
