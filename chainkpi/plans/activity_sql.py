"""DuckDB SQL reference queries for the chain activity jobs."""


def _sum_entries_sql(entries_col: str) -> str:
    return f"coalesce(list_sum(list_transform({entries_col}, lambda entry: entry.value_sat)), 0)"


BTC_DAILY_FEES = f"""
    SELECT block_timestamp::DATE AS day, count(*) AS tx_count, sum(spent) AS input_sat, sum(fee) AS total_fee_sat,
        median(fee::DOUBLE) AS median_fee_sat, total_fee_sat::DOUBLE / nullif(input_sat, 0)::DOUBLE AS fee_share
    FROM (SELECT *, {_sum_entries_sql("inputs")} AS spent, spent - {_sum_entries_sql("outputs")} AS fee FROM btc_transactions)
    WHERE len(inputs) > 0 GROUP BY day"""

CHAIN_ACTIVITY_KPIS = f"""
    SELECT coin, to_timestamp(floor(epoch(block_timestamp) / 120) * 120) AS bucket_start,
        sum(counted)::BIGINT AS tx_count, sum(coalesce(moved, 0)) AS volume, sum(called)::BIGINT AS contract_txs
    FROM (
        SELECT 'BTC' AS coin, block_timestamp, 1 AS counted, if(len(inputs) > 0, {_sum_entries_sql("outputs")}, 0) AS moved,
            NULL AS called
        FROM btc_transactions
        UNION ALL
        SELECT 'ETH', block_timestamp, 1, 0, (
            SELECT (count(*) > 1)::INT FROM eth_traces calls
            WHERE calls.block_number = paid.block_number AND calls.tx_index = paid.tx_index)
        FROM eth_transactions paid
        UNION ALL
        SELECT 'ETH', block_timestamp, 0, if(status = 1 AND from_address IS NOT NULL
            AND coalesce(call_type, '') NOT IN ('delegatecall', 'callcode', 'staticcall'), value_wei, 0), 0
        FROM eth_traces)
    GROUP BY ALL"""

BTC_CHAIN_EVENTS = """
    WITH RECURSIVE blocks AS (SELECT *, mined_at AS ts, reward_sat - fees_sat AS subsidy FROM btc_block_headers),
    walks AS (
        SELECT block_id AS ending, block_id AS opening, parent_id, subsidy AS own, subsidy AS peak, 1 AS n FROM blocks
        UNION ALL
        SELECT ending, block_id, blocks.parent_id, own, greatest(peak, subsidy), n + 1
        FROM walks JOIN blocks ON walks.parent_id = block_id WHERE n < 16),
    runs AS (FROM walks WHERE n = 16),
    confirmed AS (SELECT opening, parent_id, max(peak) AS subsidy_sat FROM runs GROUP BY ALL)
    SELECT event_name, block_id, height, ts, branches, subsidy_sat FROM (
        SELECT 'Chain split' AS event_name, parent_id AS block_id, count(*) AS branches
        FROM confirmed GROUP BY parent_id HAVING branches > 1
        UNION ALL BY NAME
        SELECT 'Reward cut' AS event_name, confirmed.opening AS block_id, subsidy_sat
        FROM confirmed JOIN runs ON confirmed.parent_id = ending
        WHERE own > 0.6 * peak::DOUBLE AND subsidy_sat / peak BETWEEN 0.4 AND 0.6)
    JOIN blocks USING (block_id)"""
