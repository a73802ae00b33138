"""Build ledgers of signed balance changes from blockchain exports.

A ledger has the columns ``account, value, block_timestamp``. Values are exact ``decimal(38,0)`` amounts in the
chain's smallest unit (wei or satoshi). Amounts missing from the export are treated as 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.functions.times import utc_day
from chainkpi.operators.keyed import union_all
from chainkpi.sources.inputs import EthChain

SATOSHI_PER_BTC = 10**8
WEI_PER_ETH = 10**18

# These call types execute another account's code without transferring funds, regardless of the reported value.
NON_TRANSFER_CALLS = ("delegatecall", "callcode", "staticcall")

# Cast both operands to decimal first, because the product can overflow 64 bits.
_FEE_EXPR = "coalesce(CAST(receipt_gas_used AS decimal(19,0)) * CAST(gas_price AS decimal(19,0)), 0)"
# Negate amounts as `0 - x`, because unary minus preserves only 34 digits of precision.
_BTC_SIDE_SIGNS = {"output": "0 +", "input": "0 -"}


def filter_value_traces(traces: DataFrame) -> DataFrame:
    """Keep the successful value-transfer traces and add a non-null ``value`` column."""
    is_transfer = F.col("call_type").isNull() | ~F.col("call_type").isin(
        *NON_TRANSFER_CALLS
    )
    return traces.filter((F.col("status") == 1) & is_transfer).selectExpr(
        "*", "coalesce(value_wei, 0) AS value"
    )


def aggregate_block_fees(transactions: DataFrame, by_time: bool = True) -> DataFrame:
    """Sum the fees per block. Aggregating before joining avoids skew from blocks with many transactions."""
    group_cols = ["block_number", "block_timestamp"] if by_time else ["block_number"]
    return transactions.groupBy(*group_cols).agg(
        F.count("*").alias("tx_count"), F.expr(f"sum({_FEE_EXPR}) AS fees")
    )


def aggregate_miner_fees(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each miner's total fees and the number of blocks and transactions they came from."""
    return (
        aggregate_block_fees(transactions, by_time=False)
        .join(blocks, "block_number")
        .groupBy("miner")
        .agg(
            F.count("*").alias("blocks"),
            F.sum("tx_count").alias("tx_count"),
            F.sum("fees").alias("fees_wei"),
        )
    )


def build_eth_ledger(chain: EthChain) -> DataFrame:
    """Build the Ethereum ledger. ``leg`` is one of received, sent, fee_paid or fee_earned.

    Fees are debited regardless of transaction status, but credited only if the block is in ``chain.blocks``.
    """
    transfers = filter_value_traces(chain.traces).selectExpr(
        """inline(array(
            struct(to_address AS account, 'received' AS leg, value AS value),
            struct(from_address AS account, 'sent' AS leg, 0 - value AS value)))""",
        "block_timestamp",
    )
    fees_paid = chain.transactions.selectExpr(
        "from_address AS account",
        "'fee_paid' AS leg",
        f"0 - {_FEE_EXPR} AS value",
        "block_timestamp",
    )
    fees_earned = (
        aggregate_block_fees(chain.transactions)
        .join(chain.blocks, "block_number")
        .groupBy(F.col("miner").alias("account"), "block_timestamp")
        .agg(F.lit("fee_earned").alias("leg"), F.sum("fees").alias("value"))
    )
    return union_all([transfers.filter("account IS NOT NULL"), fees_paid, fees_earned])


def compute_eth_supply_changes(chain: EthChain) -> DataFrame:
    """Compute the daily wei issued, destroyed and lost as uncredited fees, independently of the ledger."""
    one_sided_traces = filter_value_traces(chain.traces).filter(
        "(from_address IS NULL) <> (to_address IS NULL)"
    )
    supply_changes = one_sided_traces.selectExpr(
        "block_timestamp",
        "IF(from_address IS NULL, value, NULL) AS issued_wei",
        "IF(to_address IS NULL, value, NULL) AS destroyed_wei",
    )
    block_fees = aggregate_block_fees(chain.transactions).join(
        chain.blocks, "block_number", "left"
    )
    lost_fees = block_fees.filter("miner IS NULL").selectExpr(
        "block_timestamp", "fees AS lost_fees_wei"
    )
    totals = [
        F.sum(column).alias(column)
        for column in ("issued_wei", "destroyed_wei", "lost_fees_wei")
    ]
    return (
        supply_changes.unionByName(lost_fees, allowMissingColumns=True)
        .groupBy(entry_day_col())
        .agg(*totals)
    )


def build_btc_ledger(transactions: DataFrame) -> DataFrame:
    """Build the Bitcoin ledger, with one entry per input and output and its ``side``, ``entry_no`` and ``addresses``.

    An entry with multiple addresses belongs to a single account, identified by concatenating them in source order.
    """
    side_dfs = [
        transactions.selectExpr(
            "tx_hash", "block_timestamp", f"posexplode({side}s) AS (entry_no, entry)"
        ).selectExpr(
            "tx_hash",
            f"'{side}' AS side",
            "entry_no",
            "entry.addresses",
            "concat_ws(',', entry.addresses) AS account",
            f"{sign_prefix} coalesce(entry.value_sat, 0) AS value",
            "block_timestamp",
        )
        for side, sign_prefix in _BTC_SIDE_SIGNS.items()
    ]
    return union_all(side_dfs)


def entry_day_col() -> Column:
    return utc_day("block_timestamp").alias("day")
