"""DuckDB SQL equivalents of the admin jobs."""

from chainkpi.plans import shared_sql
from chainkpi.plans.ingest_sql import INGEST_HEARTBEATS, STREAM_PROCESSOR_RUN
from chainkpi.plans.shared_sql import (
    AS_OF,
    TOPIC_CONFIG,
    first_per_key_sql,
    messages,
    setting,
)


def _unpivot_lookup_sql(
    file_name: str,
    source_sql: str,
    key: str,
    text_columns: str,
    numeric_columns: str = "",
) -> str:
    value_exprs = {name: f"{name}, NULL::DOUBLE" for name in text_columns.split()}
    value_exprs |= {
        name: f"NULL::VARCHAR, {name}::DOUBLE" for name in numeric_columns.split()
    }
    selects = [
        f"SELECT '{file_name}', {key}, '{name}', {expr} FROM ({source_sql})"
        for name, expr in value_exprs.items()
    ]
    return " UNION ALL ".join(selects)


_TOPIC_NUMERIC_COLUMNS = "aggregation_interval fetch_interval alert_lower alert_upper"
_UNPIVOTED_LOOKUPS = (
    _unpivot_lookup_sql(
        "coins.csv", shared_sql.COINS, "short_name", "long_name description"
    ),
    _unpivot_lookup_sql(
        "exchanges.csv", shared_sql.EXCHANGES, "short_name", "long_name url"
    ),
    _unpivot_lookup_sql("events.csv", shared_sql.EVENTS, "event_name", "description"),
    _unpivot_lookup_sql(
        "countries.csv",
        shared_sql.COUNTRIES,
        "iso_code",
        "country_name",
        "latitude longitude",
    ),
    _unpivot_lookup_sql(
        "topics.csv", TOPIC_CONFIG, "topic", "alert_type", _TOPIC_NUMERIC_COLUMNS
    ),
    _unpivot_lookup_sql(
        "settings.csv", shared_sql.SETTINGS, "setting", "setting_value"
    ),
    _unpivot_lookup_sql("lexicon.csv", shared_sql.LEXICON, "token", "kind", "weight"),
)
WAREHOUSE_BOOTSTRAP = f"""
    SELECT * FROM ({" UNION ALL ".join(_UNPIVOTED_LOOKUPS)}) cells(file_name, row_key, column_name, text_value, number_value)"""


def apply_changes_sql(
    entity: str,
    lookup_sql: str,
    key: str,
    fields: str,
    max_key_length: int | None = None,
) -> str:
    """Build SQL that merges the changes to `entity` into a lookup. `fields` lists non-key columns as ``name type``."""
    field_specs = [field.split() for field in fields.split(", ")]
    row_fields = ", ".join(
        f"row.{name} {field_type} {name}" for name, field_type in field_specs
    )
    changes = messages(
        "ADMIN_CHANGES",
        f"entity text, action text, id text, row object new_row, {row_fields}",
    )
    latest_versions = first_per_key_sql(
        f"""SELECT * EXCLUDE (topic), id AS {key} FROM ({changes})
            WHERE ok AND entity = '{entity}' AND action IN ('insert', 'update', 'delete')
                AND {f"length(id) <= {max_key_length}" if max_key_length else "id IS NOT NULL"}
            UNION ALL BY NAME SELECT *, 'insert' AS action FROM ({lookup_sql})""",
        key,
        "*",
        "ingest_ts DESC NULLS LAST, shard DESC, log_offset DESC",
    )
    return f"SELECT {key}, {', '.join(name for name, _ in field_specs)} FROM ({latest_versions}) WHERE action <> 'delete'"


def freshness(config_sql: str) -> str:
    return f"""
    SELECT topic, last_ts, if(epoch({AS_OF}) - epoch(last_ts) > fetch_interval, 'late', 'on-time') AS status
    FROM ({STREAM_PROCESSOR_RUN})
    JOIN (VALUES
        ('kpi_prices', 'RAW_G_PRICES'), ('kpi_exchange_prices', 'RAW_G_PRICE_VOLA'),
        ('kpi_eth_blocks', 'RAW_E_BLOCK'), ('kpi_btc_blocks', 'RAW_B_BLOCK'),
        ('kpi_nodes', 'RAW_G_NODE_DISTRIBUTION'), ('kpi_node_totals', 'RAW_G_N_PER_TIME'),
        ('kpi_rich_accounts', 'RAW_G_RICH_ACC'), ('kpi_tokens', 'RAW_E_TOKEN'),
        ('kpi_news', 'RAW_G_NEWS'), ('kpi_gini', 'RAW_G_GINI')) labels(table_name, topic) USING (table_name)
    JOIN ({config_sql}) USING (topic)"""


def health(settings_sql: str) -> str:
    is_ping_overdue = f"epoch({AS_OF}) - epoch(last_ping) > {setting('health_ping_interval', settings_sql)}"
    return f"SELECT *, if({is_ping_overdue}, 'down', 'up') AS status FROM ({INGEST_HEARTBEATS})"


ADMIN_CHANGES_MERGE = apply_changes_sql(
    "topics",
    TOPIC_CONFIG,
    "topic",
    "aggregation_interval integer, fetch_interval integer, alert_type text, alert_lower number, alert_upper number",
)
DATA_FRESHNESS = freshness(TOPIC_CONFIG)
FETCHER_HEALTH_STATUS = health(shared_sql.SETTINGS)

FEED_POLL_GAPS = f"""
    SELECT feed, fetched_at::DATE AS day, count(*) AS polls, max(gap) / 1e6 AS longest_gap,
        sum(greatest(gap // (fetch_interval * 1000000), 1) - 1) FILTER (WHERE fetch_interval > 0)::BIGINT
            AS missed_polls
    FROM (
        SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY feed ORDER BY fetched_at) AS gap
        FROM (SELECT DISTINCT seq, feed, fetched_at FROM api_responses))
    JOIN (VALUES
        ('quotes', 'RAW_G_PRICES'), ('markets', 'RAW_G_PRICE_VOLA'), ('btc_stats', 'RAW_B_BLOCK'),
        ('eth_head', 'RAW_E_BLOCK'), ('gas', 'RAW_E_GASSTATION'), ('tokens', 'RAW_E_TOKEN'),
        ('btc_nodes', 'RAW_G_NODE_DISTRIBUTION'), ('eth_nodes', 'RAW_G_NODE_DISTRIBUTION'),
        ('social:BTC.X', 'RAW_G_STOCKTWITS_FETCHER'), ('social:ETH.X', 'RAW_G_STOCKTWITS_FETCHER'),
        ('rich_list', 'RAW_G_RICH_ACC')) feeds(feed, topic) USING (feed)
    LEFT JOIN ({TOPIC_CONFIG}) USING (topic)
    GROUP BY ALL"""

TOPICS_NEEDING_AGGREGATION = f"""
    SELECT topic, aggregation_interval FROM ({TOPIC_CONFIG}) WHERE aggregation_interval <> fetch_interval"""
