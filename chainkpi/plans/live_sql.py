"""DuckDB SQL for the final results of the streaming aggregations."""

from chainkpi.plans.ingest_sql import INGEST_NEWS, HEARTBEATS
from chainkpi.plans.wealth_sql import BTC_LEDGER_ENTRIES

STREAM_PRICE_BUCKETS = """
    SELECT coin, to_timestamp(floor(epoch(ts) / 600) * 600) AS bucket_start, count(price) AS quotes,
        min(price) AS minimum, max(price) AS maximum, avg(price) AS average
    FROM kpi_exchange_prices GROUP BY ALL"""

STREAM_HOURLY_SENTIMENT = f"""
    SELECT coin, date_trunc('hour', ts) AS hour_start, count(*) AS posts,
        count(*) FILTER (WHERE sentiment = 1) AS bullish, count(*) FILTER (WHERE sentiment = -1) AS bearish,
        avg(weighted_score) AS mean_score
    FROM ({INGEST_NEWS}) GROUP BY ALL"""

STREAM_BTC_BALANCES = f"""
    SELECT account, sum(if(side = 'output', value_sat, 0)) AS received_sat,
        sum(if(side = 'input', -value_sat, 0)) AS sent_sat, sum(value_sat) AS balance_sat,
        max(block_timestamp) AS last_ts
    FROM ({BTC_LEDGER_ENTRIES}) GROUP BY ALL"""

STREAM_FETCHER_UPTIME = f"""
    WITH seconds AS (SELECT api, ping, count(*) AS pings FROM ({HEARTBEATS}) GROUP BY ALL),
    gaps AS (SELECT *, epoch(ping) - epoch(lag(ping) OVER (PARTITION BY api ORDER BY ping)) AS gap FROM seconds),
    spells AS (SELECT *, sum(if(gap <= 60, 0, 1)) OVER (PARTITION BY api ORDER BY ping) AS spell FROM gaps)
    SELECT api, min(ping) AS first_ping, max(ping) AS last_ping, sum(pings)::BIGINT AS pings
    FROM spells GROUP BY api, spell"""

TOPIC_ROUTING_REPORT = """
    SELECT topic, CASE
            WHEN topic IN ('RAW_G_PRICES', 'RAW_G_PRICE_VOLA', 'RAW_E_BLOCK', 'RAW_B_BLOCK', 'RAW_G_RICH_ACC',
                'RAW_G_N_PER_TIME', 'RAW_G_GINI', 'RAW_B_SPECIAL_EVT', 'RAW_G_RECOMM', 'RAW_G_CREDITS') THEN 'speed'
            WHEN topic IN ('RAW_E_TOKEN', 'RAW_G_NODE_DISTRIBUTION', 'RAW_G_STOCKTWITS_FETCHER',
                'RAW_E_GASSTATION') THEN 'batch'
            WHEN topic = 'RAW_HEALTH_CHECKS' THEN 'health'
            WHEN topic = 'RAW_FETCH_ERRORS' THEN 'error'
            ELSE 'ignored'
        END AS layer,
        count(DISTINCT (shard, log_offset)) AS messages,
        min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
    FROM topic_messages WHERE contains(upper(topic), 'RAW_') GROUP BY ALL"""
