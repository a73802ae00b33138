"""DuckDB SQL equivalents of the deterministic research jobs, and exact baselines for the approximate ones."""

from chainkpi.plans.ingest_sql import INGEST_NEWS
from chainkpi.plans.shared_sql import AS_OF
from chainkpi.plans.wealth_sql import (
    BTC_ENTRIES,
    ETH_LEDGER,
    ETH_RICHEST_ACCOUNT,
    VALUE_TRACES,
    daily_balances_sql,
    gini,
)

_METRICS = (
    "price",
    "volume_24h",
    "spread",
    "difficulty",
    "nodes",
    "sentiment",
    "chain_txs",
)
_DAILY_METRICS = f"""
    SELECT coin, ts::DATE AS day, metric, if(metric = 'chain_txs', count(*), avg(reading)) AS reading FROM (
        SELECT coin, ts, 'price' AS metric, price AS reading FROM kpi_prices
        UNION ALL SELECT coin, ts, 'volume_24h', volume_24h FROM kpi_prices
        UNION ALL SELECT coin, ts, 'spread', max(price) - min(price) FROM kpi_exchange_prices GROUP BY coin, ts
        UNION ALL SELECT 'BTC', ts, 'difficulty', difficulty FROM kpi_btc_blocks
        UNION ALL SELECT 'ETH', ts, 'difficulty', difficulty FROM kpi_eth_blocks
        UNION ALL SELECT coin, ts, 'nodes', sum(nodes) FROM kpi_nodes GROUP BY coin, ts
        UNION ALL SELECT coin, ts, 'sentiment', weighted_score FROM ({INGEST_NEWS})
        UNION ALL SELECT 'BTC', block_timestamp, 'chain_txs', 1 FROM btc_transactions
        UNION ALL SELECT 'ETH', block_timestamp, 'chain_txs', 1 FROM eth_transactions)
    WHERE coin IN ('BTC', 'ETH') GROUP BY coin, day, metric"""

KPI_DAILY_PANEL = f"""
    SELECT * REPLACE (chain_txs::BIGINT AS chain_txs)
    FROM (PIVOT ({_DAILY_METRICS}) ON metric IN {_METRICS} USING max(reading) GROUP BY coin, day)"""

KPI_CORRELATIONS = f"""
    WITH readings AS (SELECT * FROM ({_DAILY_METRICS}) WHERE reading IS NOT NULL),
    wanted AS (
        SELECT *, unnest([0, 1, 7]) AS lag_days FROM (
            SELECT *, unnest({list(_METRICS)}) AS metric_b FROM (
                SELECT *, unnest({list(_METRICS)}) AS metric_a FROM (SELECT unnest(['BTC', 'ETH']) AS coin)))
        WHERE metric_a <> metric_b),
    paired AS (
        SELECT wanted.*, a.reading AS x, b.reading AS y FROM wanted
        JOIN readings a ON a.coin = wanted.coin AND a.metric = metric_a
        JOIN readings b ON b.coin = wanted.coin AND b.metric = metric_b AND b.day = a.day + lag_days)
    SELECT coin, metric_a, metric_b, lag_days, count(x) AS pairs,
        CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM wanted LEFT JOIN paired USING (coin, metric_a, metric_b, lag_days) GROUP BY ALL"""

SENTIMENT_PRICE_FORECAST = f"""
    SELECT coin, day, count(*) OVER past AS examples, sentiment,
        regr_intercept(actual_return, sentiment) OVER past
            + sentiment * regr_slope(actual_return, sentiment) OVER past AS predicted_return,
        actual_return
    FROM (SELECT *, ln(lead(price) OVER (PARTITION BY coin ORDER BY day) / price) AS actual_return
          FROM ({KPI_DAILY_PANEL}) WHERE price > 0 AND sentiment IS NOT NULL)
    WINDOW past AS (PARTITION BY coin ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY examples >= 5 AND min(sentiment) OVER past < max(sentiment) OVER past"""

_BTC_ADDRESSES = f"""
    SELECT * FROM (SELECT tx_hash, side, block_timestamp, unnest(addresses) AS address FROM ({BTC_ENTRIES}))
    WHERE address IS NOT NULL"""

BTC_ADDRESS_CLUSTERS = f"""
    WITH RECURSIVE spent AS (SELECT DISTINCT tx_hash, address FROM ({_BTC_ADDRESSES}) WHERE side = 'input'),
    labels(address, cluster_id) USING KEY (address) AS (
        SELECT DISTINCT address, address FROM ({_BTC_ADDRESSES})
        UNION ALL
        SELECT spent.address, min(offer)
        FROM (SELECT tx_hash, min(cluster_id) AS offer FROM labels JOIN spent USING (address) GROUP BY ALL)
        JOIN spent USING (tx_hash) JOIN recurring.labels known ON known.address = spent.address
        WHERE offer < known.cluster_id GROUP BY ALL)
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels"""

_OWNER_LEDGER = f"""
    SELECT cluster_id AS account, value_sat AS amount, block_timestamp
    FROM ({BTC_ENTRIES}) JOIN ({BTC_ADDRESS_CLUSTERS}) ON address = list_any_value(addresses)"""
BTC_ENTITY_GINI = f"""
    SELECT day, holders AS owners, largest AS largest_sat, gini
    FROM ({gini(f"SELECT * FROM ({daily_balances_sql(_OWNER_LEDGER)}) WHERE balance > 100000000")})"""

ETH_RICHEST_FLOW_HOPS = f"""
    WITH RECURSIVE transfers AS (
        SELECT DISTINCT from_address, to_address FROM ({VALUE_TRACES})
        WHERE value_wei > 0 AND to_address IS NOT NULL AND block_timestamp <= {AS_OF}),
    reached(address, hops, via_address) USING KEY (address) AS (
        SELECT account_address, 0, NULL::VARCHAR FROM ({ETH_RICHEST_ACCOUNT})
        UNION ALL
        SELECT to_address, hops + 1, min(from_address) FROM reached JOIN transfers ON address = from_address
        WHERE to_address NOT IN (SELECT address FROM recurring.reached) GROUP BY ALL)
    SELECT * FROM reached"""

EXACT_ACTIVE_ADDRESSES = f"""
    SELECT coin, block_timestamp::DATE + age AS day,
        count(DISTINCT address) FILTER (WHERE age = 0) AS active_1d, count(DISTINCT address) AS active_7d
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS age FROM (
        SELECT 'BTC' AS coin, block_timestamp, address FROM ({_BTC_ADDRESSES})
        UNION ALL SELECT 'ETH', block_timestamp, unnest([from_address, to_address]) FROM eth_traces))
    GROUP BY ALL HAVING active_1d > 0"""

EXACT_ETH_GINI_ALL_HOLDERS = f"""
    SELECT day, holders, gini FROM ({gini(f"SELECT * FROM ({daily_balances_sql(ETH_LEDGER)}) WHERE balance > 0")})"""
