"""Route messages to their target tables and validate the resulting candidate rows."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.functions.text import leading_integer
from chainkpi.functions.times import timestamp_literal, truncate_to_second
from chainkpi.operators.blocks import resolve_block_conflicts
from chainkpi.operators.keyed import (
    TARGET,
    first_per_key,
    key_violation_reason,
    union_all,
)
from chainkpi.operators.messages import MESSAGE_ID_COLUMNS, decode, layer_for_topic
from chainkpi.sources import tables, topics
from chainkpi.sources.tables import ARRIVAL_COL, Table
from chainkpi.sources.topics import Topic


def _identity(decoded: DataFrame) -> DataFrame:
    return decoded


def _reshape_token_metrics(decoded: DataFrame) -> DataFrame:
    return decoded.fillna(0.0, ["market_cap_usd", "available_supply"])


def _reshape_token_symbols(decoded: DataFrame) -> DataFrame:
    return decoded.withColumnRenamed("token", "symbol")


def _reshape_snapshot_total(decoded: DataFrame) -> DataFrame:
    return decoded.withColumns(
        {
            "num_of_nodes": leading_integer("node_count"),
            "well_formed": F.expr("well_formed AND countries IS NOT NULL"),
        }
    )


def _explode_snapshot_countries(decoded: DataFrame) -> DataFrame:
    """Explode snapshots into one row per country. An invalid snapshot yields a single row with an empty country."""
    is_valid = F.col("well_formed") & key_violation_reason(tables.NODE_TOTALS).isNull()
    country_map = F.when(is_valid, F.col("countries")).otherwise(F.expr("map('', '')"))
    countries = _reshape_snapshot_total(decoded).select(
        "*", F.explode(country_map).alias("country", "nodes")
    )
    # Log only the map entry of a rejected country, to avoid repeating the whole snapshot payload.
    country_payload = F.expr(
        "IF(country = '', payload, concat_ws(': ', country, nodes))"
    )
    return countries.withColumns(
        {"payload": country_payload, "nodes": leading_integer("nodes")}
    )


def _reshape_heartbeat(decoded: DataFrame) -> DataFrame:
    return decoded.withColumns(
        {
            "api": F.translate("payload", '"', ""),
            "last_ping": truncate_to_second(f"{ARRIVAL_COL}.ingest_ts"),
        }
    )


def _reshape_fetch_error(decoded: DataFrame) -> DataFrame:
    return decoded.drop("payload").selectExpr(
        "*",
        *(f"{ARRIVAL_COL}.{field}" for field in MESSAGE_ID_COLUMNS),
        "'' AS subject",
        "CAST(NULL AS string) AS payload",
    )


@dataclass(frozen=True)
class Route:
    """A mapping from `topic` to `table`. `reshape` transforms the decoded messages to provide the table's columns."""

    topic: Topic
    table: Table
    reshape: Callable[[DataFrame], DataFrame] = _identity

    def candidates(self, messages: DataFrame) -> DataFrame:
        """Decode `messages` into candidate rows for the table, with a rejection ``reason`` on invalid rows."""
        decoded = decode(messages, self.topic)
        if self.table is REMOVED_CREDITS:
            return decoded.withColumn("reason", F.lit("no_table"))
        reason = F.when(~F.col("well_formed"), "malformed").otherwise(
            key_violation_reason(self.table)
        )
        columns = dict.fromkeys([*self.table.columns, ARRIVAL_COL, "payload", "reason"])
        return self.reshape(decoded).withColumn("reason", reason).selectExpr(*columns)


REMOVED_CREDITS = Table("kpi_credits", "payload string", key=())

ROUTES = (
    Route(topics.PRICES, tables.PRICES),
    Route(topics.EXCHANGE_PRICES, tables.EXCHANGE_PRICES),
    Route(topics.ETH_BLOCKS, tables.ETH_BLOCKS),
    Route(topics.BTC_BLOCKS, tables.BTC_BLOCKS),
    Route(topics.RICH_ACCOUNTS, tables.RICH_ACCOUNTS),
    Route(topics.NODE_TOTALS, tables.NODE_TOTALS),
    Route(topics.GINI, tables.GINI),
    Route(topics.SPECIAL_EVENTS, tables.SPECIAL_EVENTS),
    Route(topics.RECOMMENDATIONS, tables.RECOMMENDATIONS),
    Route(topics.CREDITS, REMOVED_CREDITS),
    Route(topics.TOKENS, tables.TOKENS, _reshape_token_metrics),
    Route(topics.TOKENS, tables.TOKEN_SYMBOLS, _reshape_token_symbols),
    Route(topics.NODE_SNAPSHOTS, tables.NODES, _explode_snapshot_countries),
    Route(topics.NODE_SNAPSHOTS, tables.NODE_TOTALS, _reshape_snapshot_total),
    Route(topics.NEWS, tables.NEWS),
    Route(topics.GAS, tables.GAS),
    Route(topics.HEARTBEATS, tables.HEALTH_LOG, _reshape_heartbeat),
    Route(topics.FETCH_ERRORS, tables.ERROR_LOG, _reshape_fetch_error),
)


def routes_for_tables(*target_tables: Table) -> list[Route]:
    return [route for route in ROUTES if route.table in target_tables]


def routes_for_layers(layers: Collection[str]) -> list[Route]:
    return [route for route in ROUTES if route.topic.layer in layers]


def get_target_tables(routes: Sequence[Route]) -> list[Table]:
    return list(dict.fromkeys(route.table for route in routes))


def candidates_from_messages(
    messages: DataFrame, table: Table, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Union the `Route.candidates` of all `routes` that target `table`."""
    return union_all(
        [route.candidates(messages) for route in routes if route.table is table]
    )


def candidates_from_rows(df: DataFrame, table: Table, sent_at: datetime) -> DataFrame:
    """Build candidates for `table` from `df`, treating each row as a message sent at `sent_at`.

    A null ``ts`` defaults to `sent_at`. Rows are identified by a content hash, so reloading the same rows
    with the same `sent_at` is idempotent.
    """
    payload = F.to_json(F.struct(*table.columns), {"timeZone": "UTC"})
    candidates = df.select(
        *table.columns,
        payload.alias("payload"),
        timestamp_literal(sent_at).alias("ingest_ts"),
    )
    if "ts" in table.columns:
        candidates = candidates.withColumn(
            "ts", truncate_to_second(F.coalesce("ts", "ingest_ts"))
        )
    arrival = F.expr(
        "struct(ingest_ts, 0 AS shard, xxhash64(payload) AS log_offset, '' AS topic)"
    )
    return candidates.withColumns(
        {ARRIVAL_COL: arrival, "reason": key_violation_reason(table)}
    ).drop("ingest_ts")


def extract_valid_rows(messages: DataFrame, table: Table) -> DataFrame:
    """Return the valid rows for `table` from `messages`, with their arrival metadata. Keys are not deduplicated."""
    return (
        candidates_from_messages(messages, table)
        .filter("reason IS NULL")
        .select(*table.columns, ARRIVAL_COL)
    )


def preview_load(
    messages: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the contents `table` would have after loading `messages` on top of `existing_df`, without writing."""
    df = extract_valid_rows(messages, table)
    if existing_df is not None:
        df = df.unionByName(existing_df, allowMissingColumns=True)
    if table is tables.HEALTH_LOG:
        return df.groupBy("api").agg(last_ping())
    deduplicated = (
        resolve_block_conflicts(df)
        if table is tables.ETH_BLOCKS
        else first_per_key(df, table.key, [ARRIVAL_COL])
    )
    return deduplicated.select(*table.columns)


def last_ping() -> Column:
    return F.max("last_ping").alias("last_ping")


def to_rejection_log_rows(rejected_df: DataFrame) -> DataFrame:
    """Convert rejected rows with ``target, reason, payload, arrival`` to the error log schema."""
    subject = (
        f"concat_ws(' ', {TARGET}, country)"
        if "country" in rejected_df.columns
        else TARGET
    )
    df = rejected_df.selectExpr(
        f"{TARGET} AS api",
        f"{subject} AS subject",
        "reason",
        "payload",
        f"{ARRIVAL_COL}.*",
    )
    prefix = F.when(
        layer_for_topic("topic") == "batch", "Batch insert error: "
    ).otherwise("Insert error: ")
    log_df = df.withColumns(
        {"ts": truncate_to_second("ingest_ts"), "message": F.concat(prefix, "reason")}
    )
    return log_df.selectExpr(*tables.ERROR_LOG.columns)
