"""On-chain activity metrics: transaction counts, transfer volume, contract executions and fees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.functions.times import truncate_to_interval
from chainkpi.operators.keyed import union_all
from chainkpi.operators.ledger import entry_day_col, filter_value_traces
from chainkpi.operators.ordered import slice_by_range, with_row_number
from chainkpi.session import materialize

_AMOUNT_TYPE = "decimal(38,0)"
# A transaction without inputs is a coinbase transaction, which issues new coins.
_HAS_INPUTS = "array_size(inputs) > 0"


def btc_fees_per_day(transactions: DataFrame) -> DataFrame:
    """Compute the daily count, input value, total fee, exact median fee and fee share of non-coinbase transactions.

    The median is found by ranking fees across range partitions, so no task has to hold a full day.
    """
    non_coinbase = transactions.filter(_HAS_INPUTS).select(
        entry_day_col(), "inputs", "outputs"
    )
    fees = materialize(
        non_coinbase.selectExpr(
            "day",
            f"{_sum_satoshis_expr('inputs')} AS input_sat",
            f"input_sat - {_sum_satoshis_expr('outputs')} AS fee",
        )
    )
    # The tiebreaker in the sort key avoids skew when many transactions have the same fee.
    sliced = slice_by_range(
        fees.withColumn("tie", F.monotonically_increasing_id()), ["day", "fee", "tie"]
    )
    daily_totals = materialize(
        fees.groupBy("day").agg(
            F.count("*").alias("tx_count"),
            F.sum("input_sat").alias("input_sat"),
            F.sum("fee").alias("total_fee_sat"),
        )
    )
    # The totals are safe to broadcast, as they have only one row per calendar day.
    ranked = with_row_number(
        sliced.drop("input_sat", "tie"), ["day"], ["fee"], "place"
    ).join(F.broadcast(daily_totals), "day")
    median_rows = ranked.filter("2 * place - tx_count BETWEEN 0 AND 2").groupBy(
        *daily_totals.columns
    )
    return median_rows.agg(
        F.expr("CAST(sum(fee) AS double) / count(*) AS median_fee_sat")
    ).selectExpr(
        "*",
        "try_divide(CAST(total_fee_sat AS double), CAST(input_sat AS double)) AS fee_share",
    )


def btc_activity(transactions: DataFrame, interval_seconds: int) -> DataFrame:
    """Compute the transaction count and non-coinbase output volume, including change, per time bucket."""
    return transactions.groupBy(
        truncate_to_interval("block_timestamp", interval_seconds).alias("bucket_start")
    ).agg(
        F.count("*").alias("tx_count"),
        F.expr(f"sum(IF({_HAS_INPUTS}, {_sum_satoshis_expr('outputs')}, 0)) AS volume"),
        F.lit(None).cast("bigint").alias("contract_txs"),
    )


def eth_activity(
    traces: DataFrame, transactions: DataFrame, interval_seconds: int
) -> DataFrame:
    """Compute the transaction count, wei sent by accounts, and transactions with internal calls per time bucket."""
    tx_key = ["block_number", "tx_index"]
    txs_with_calls = traces.groupBy(*tx_key).count().filter("count > 1")
    transfers = filter_value_traces(traces).selectExpr(
        "block_timestamp", "nvl2(from_address, value, 0) AS value"
    )
    tx_trace_counts = transactions.join(txs_with_calls, tx_key, "left").select(
        "block_timestamp", "tx_index", "count"
    )
    combined = union_all(
        [tx_trace_counts, transfers, traces.select("block_timestamp")],
        allow_missing=True,
    )
    return combined.groupBy(
        truncate_to_interval("block_timestamp", interval_seconds).alias("bucket_start")
    ).agg(
        F.count("tx_index").alias("tx_count"),
        F.expr("coalesce(sum(value), 0) AS volume"),
        F.count("count").alias("contract_txs"),
    )


def _sum_satoshis_expr(array_col: str) -> str:
    merge_expr = "(total, value) -> total + coalesce(value, 0)"
    return f"coalesce(aggregate({array_col}.value_sat, CAST(0 AS {_AMOUNT_TYPE}), {merge_expr}), 0)"
