"""DuckDB SQL reference queries for the blockchain jobs."""

from chainkpi.plans.fetch_sql import FETCH_BTC_RICHEST_ACCOUNT
from chainkpi.plans.shared_sql import AS_OF

VALUE_TRACES = """
    SELECT * REPLACE (coalesce(value_wei, 0) AS value_wei) FROM eth_traces
    WHERE status = 1 AND coalesce(call_type, '') NOT IN ('delegatecall', 'callcode', 'staticcall')"""
_FEES = """
    SELECT *, coalesce(receipt_gas_used::HUGEINT * gas_price, 0)::DECIMAL(38, 0) AS fee
    FROM eth_transactions LEFT JOIN eth_blocks USING (block_number)"""

ETH_LEDGER_ENTRIES = f"""
    SELECT * FROM (
        SELECT unnest([to_address, from_address]) AS address, unnest(['received', 'sent']) AS leg,
            unnest([value_wei, -value_wei]) AS value_wei, block_timestamp
        FROM ({VALUE_TRACES})
        UNION ALL SELECT from_address, 'fee_paid', -fee, block_timestamp FROM ({_FEES})
        UNION ALL SELECT miner, 'fee_earned', sum(fee), block_timestamp FROM ({_FEES}) GROUP BY ALL)
    WHERE address IS NOT NULL"""

BTC_ENTRIES = " UNION ALL ".join(
    f"""SELECT tx_hash, '{side}' AS side, entry_no, entry.addresses,
            ({sign} * coalesce(entry.value_sat, 0)::HUGEINT)::DECIMAL(38, 0) AS value_sat, block_timestamp
        FROM (SELECT *, unnest({side}s) AS entry, generate_subscripts({side}s, 1)::INT - 1 AS entry_no
              FROM btc_transactions)""" for side, sign in (("input", -1), ("output", 1))
)
BTC_LEDGER_ENTRIES = f"""
    SELECT tx_hash, side, entry_no, coalesce(array_to_string(addresses, ','), '') AS account, value_sat, block_timestamp
    FROM ({BTC_ENTRIES})"""

ETH_LEDGER = f"SELECT address AS account, value_wei AS amount, block_timestamp FROM ({ETH_LEDGER_ENTRIES})"
BTC_LEDGER = (
    f"SELECT account, value_sat AS amount, block_timestamp FROM ({BTC_LEDGER_ENTRIES})"
)


def daily_balances_sql(
    ledger: str,
    first_day: str = "DATE '2024-01-24'",
    last_day: str = "DATE '2024-01-30'",
) -> str:
    """Build SQL for daily balances by exploding each ledger entry to every day on or after its date and summing."""
    date_series = f"generate_series(greatest(block_timestamp::DATE, {first_day}), {last_day}, INTERVAL 1 DAY)"
    return f"""
        SELECT day::DATE AS day, account, sum(amount) AS balance
        FROM (SELECT *, unnest({date_series}) AS day FROM ({ledger})) GROUP BY ALL"""


def gini(balances: str) -> str:
    """Build SQL for the daily Gini coefficient using ascending ranks: ``sum((2i - n - 1) * x) / (n * sum(x))``."""
    return f"""
        SELECT day, n AS holders, max(balance) AS largest,
            fsum((2 * i - n - 1) * balance::DOUBLE) / n / sum(balance)::DOUBLE AS gini
        FROM (SELECT day, balance, count(*) OVER (PARTITION BY day) AS n,
                  row_number() OVER (PARTITION BY day ORDER BY balance) AS i
              FROM ({balances}))
        GROUP BY day, n"""


def _significant_holders_sql(balances: str) -> str:
    return f"""
        SELECT *, sum(balance) OVER (PARTITION BY day) AS supply FROM ({balances})
        QUALIFY supply <> 0 AND sign(supply) * balance::HUGEINT >= (abs(supply)::HUGEINT + 9999) // 10000"""


def _balances_as_of_sql(ledger: str) -> str:
    return f"SELECT account, sum(amount) AS total FROM ({ledger}) WHERE block_timestamp <= {AS_OF} GROUP BY ALL"


ETH_MINER_FEES = f"""
    SELECT miner, count(DISTINCT block_number) AS blocks, count(*) AS tx_count, sum(fee) AS fees_wei
    FROM ({_FEES}) WHERE miner IS NOT NULL GROUP BY ALL"""

ETH_BALANCE_HISTORY = f"""
    SELECT *, sum(net_flow_wei) OVER history AS balance_wei, lead(day, 1, {AS_OF}::DATE) OVER history AS next_day
    FROM (SELECT account AS address, block_timestamp::DATE AS day, sum(amount) AS net_flow_wei
          FROM ({ETH_LEDGER}) WHERE block_timestamp < {AS_OF} GROUP BY ALL)
    WINDOW history AS (PARTITION BY address ORDER BY day)"""

BTC_DAILY_BALANCES = f"SELECT day, account, balance AS balance_sat FROM ({daily_balances_sql(BTC_LEDGER)})"

ETH_SIGNIFICANT_HOLDERS = f"""
    SELECT day, account AS address, balance AS balance_wei, supply AS supply_wei,
        row_number() OVER (PARTITION BY day ORDER BY balance DESC, account) AS holder_rank
    FROM ({_significant_holders_sql(daily_balances_sql(ETH_LEDGER))})"""

BTC_HOLDER_SAMPLE = f"""
    SELECT * FROM (
        SELECT unnest([100, 10000]) AS target, * FROM (
            SELECT *, count(*) OVER (PARTITION BY day) AS holders
            FROM ({BTC_DAILY_BALANCES}) WHERE balance_sat > 100000000))
    WHERE ('0x' || md5(account)[:15])::BIGINT % 100000000 * holders <= target::BIGINT * 100000000"""

ETH_GINI_DAILY = f"SELECT day, 'ETH' AS coin, holders, gini FROM ({gini(_significant_holders_sql(daily_balances_sql(ETH_LEDGER)))})"
ETH_GINI_BACKFILL = f"SELECT day, holders, gini FROM ({gini(_significant_holders_sql(daily_balances_sql(ETH_LEDGER, 'NULL')))})"

BTC_GINI_DAILY = f"""
    WITH drawn AS (SELECT day, holders, balance_sat AS balance FROM ({BTC_HOLDER_SAMPLE}) WHERE target = 10000)
    SELECT DISTINCT day, 'BTC' AS coin, drawn.holders, series.holders AS sampled, gini
    FROM ({gini("FROM drawn")}) series JOIN drawn USING (day)"""

ETH_RICHEST_ACCOUNT = f"""
    SELECT {AS_OF} AS ts, 'ETH' AS coin, account AS account_address, total::DOUBLE AS balance
    FROM ({_balances_as_of_sql(ETH_LEDGER)}) ORDER BY total DESC, account LIMIT 1"""

WEEKLY_WEALTH_RUN = f"""
    SELECT 'RAW_G_GINI' AS topic, coin, day::TIMESTAMPTZ AS ts, NULL AS account_address, gini AS kpi_value
    FROM (({ETH_GINI_DAILY}) UNION ALL BY NAME ({BTC_GINI_DAILY}))
    UNION ALL
    SELECT 'RAW_G_RICH_ACC', coin, {AS_OF}, account_address, balance
    FROM (({ETH_RICHEST_ACCOUNT}) UNION ALL BY NAME
          (SELECT * FROM ({FETCH_BTC_RICHEST_ACCOUNT}) WHERE ts <= {AS_OF} ORDER BY ts DESC, seq DESC LIMIT 1))"""

BTC_GINI_ALL_HOLDERS = f"""
    WITH funded AS (SELECT * FROM ({daily_balances_sql(BTC_LEDGER)}) WHERE balance > 0),
    ranked AS (
        SELECT day, balance, row_number() OVER downwards AS place, sum(balance) OVER downwards AS held,
            sum(balance) OVER (PARTITION BY day) AS total
        FROM funded WINDOW downwards AS (PARTITION BY day ORDER BY balance DESC, account))
    SELECT day, holders, gini,
        max(held::DOUBLE / total::DOUBLE) FILTER (WHERE place = ceil(holders / 100)) AS top_percent_share,
        min(place) FILTER (WHERE held > total - held) AS majority_holders
    FROM ranked JOIN ({gini("FROM funded")}) USING (day) GROUP BY day, holders, gini"""

BTC_RICH_LIST = f"""
    SELECT row_number() OVER (ORDER BY total DESC, account) AS holder_rank, account, total AS balance_sat,
        total::DOUBLE / (sum(total) OVER ())::DOUBLE AS share
    FROM ({_balances_as_of_sql(BTC_LEDGER)}) WHERE account <> '' AND total > 0 QUALIFY holder_rank <= 100"""

ETH_BALANCES_DAILY_MERGE = f"""
    SELECT account AS address, sum(amount) AS balance_wei, max(block_timestamp)::DATE AS last_day
    FROM ({ETH_LEDGER}) WHERE block_timestamp < {AS_OF} GROUP BY ALL"""

ETH_SUPPLY_RECONCILIATION = f"""
    WITH entries AS ({ETH_LEDGER}),
    days AS (
        SELECT day, sum(balance) AS supply_wei, count(*) FILTER (WHERE balance < 0) AS negative_accounts
        FROM ({daily_balances_sql("FROM entries", "NULL", "(SELECT max(block_timestamp)::DATE FROM entries)")})
        WHERE day IN (SELECT block_timestamp::DATE FROM entries) GROUP BY ALL),
    traced AS (
        SELECT block_timestamp::DATE AS day,
            sum(value_wei) FILTER (WHERE from_address IS NULL AND to_address IS NOT NULL) AS issued,
            sum(value_wei) FILTER (WHERE from_address IS NOT NULL AND to_address IS NULL) AS destroyed
        FROM ({VALUE_TRACES}) GROUP BY ALL),
    unlisted AS (SELECT block_timestamp::DATE AS day, sum(fee) AS lost FROM ({_FEES}) WHERE miner IS NULL GROUP BY ALL)
    SELECT day, coalesce(issued, 0) AS issued_wei, coalesce(destroyed, 0) AS destroyed_wei,
        coalesce(lost, 0) AS lost_fees_wei, supply_wei, negative_accounts
    FROM days LEFT JOIN traced USING (day) LEFT JOIN unlisted USING (day)"""
