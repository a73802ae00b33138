"""Daily wealth inequality metrics, computed from rows of ``day, balance``.

The Gini coefficient is ``1 - 2 * S / (n * B)`` for n balances that sum to B, where S is the sum of
``balance * (rank - 0.5)`` and rank 1 is the largest balance.

Ranking a whole day would sort it in a single task. Instead, equal balances are grouped and the distinct
values are assigned to narrow logarithmic buckets (the ``band`` column). The global rank is the rank within
the bucket plus the number of holders in all higher buckets. Buckets stay small because low buckets span few
integers and total supply limits the number of large balances: even at the maximum satoshi supply, a bucket
has fewer than 1.5 million distinct balances.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Balances in the same bucket have a relative difference below 1 / _BUCKET_RESOLUTION.
_BUCKET_RESOLUTION = 1024


def gini(balances: DataFrame) -> DataFrame:
    """Compute the exact ``gini``, the number of ``holders`` and the ``largest`` balance for each day."""
    buckets = (
        _group_by_balance(balances)
        .groupBy("day", "band")
        .agg(*_bucket_aggregates(), _rank_weighted_sum("richer_in_band"))
    )
    return _gini_from_buckets(buckets)


def approx_gini(balances: DataFrame) -> DataFrame:
    """Approximate `gini` for positive balances to within 0.001, using a histogram aggregated map-side.

    All balances in a bucket are treated as equal, so only the bucket totals are shuffled.
    """
    bucketed = balances.select(
        "day",
        _balance_bucket(),
        "balance",
        F.lit(1).alias("holders"),
        F.col("balance").alias("wealth"),
    )
    buckets = bucketed.groupBy("day", "band").agg(*_bucket_aggregates())
    estimates = _gini_from_buckets(
        buckets.selectExpr("*", "CAST(wealth AS double) * holders / 2 AS moment")
    )
    return estimates.withColumn("gini", F.greatest("gini", F.lit(0.0)))


def concentration_metrics(balances: DataFrame) -> DataFrame:
    """Compute daily ``holders``, exact ``gini`` and two concentration metrics for positive balances.

    ``top_percent_share`` is the share of wealth held by the top 1% of holders, with the holder count rounded up.
    ``majority_holders`` is the minimum number of holders that together own more than half.
    """
    balance_groups = _group_by_balance(balances)
    day_window = Window.partitionBy("day")
    buckets = balance_groups.groupBy("day", "band").agg(*_bucket_aggregates())
    bucket_totals = buckets.select(
        "day",
        "band",
        _cumulative_sum_above("holders", "band").alias("richer_bands"),
        _cumulative_sum_above("wealth", "band").alias("wealth_of_richer_bands"),
        F.sum("holders").over(day_window).alias("all_holders"),
        F.sum("wealth").over(day_window).alias("all_wealth"),
    )
    ranked = balance_groups.join(bucket_totals, ["day", "band"]).selectExpr(
        "*",
        "richer_bands + richer_in_band AS richer",
        "least(holders, greatest((all_holders + 99) DIV 100 - richer, 0)) AS in_top_percent",
        # Gap between the wealth of higher-ranked holders and half the total, doubled to keep it an integer.
        "all_wealth - 2 * (wealth_of_richer_bands + wealth_of_richer_in_band) AS shortfall",
        "IF(shortfall >= 0 AND shortfall < 2 * wealth, richer + shortfall DIV (2 * balance) + 1, NULL) AS majority",
    )
    daily_totals = ranked.groupBy("day").agg(
        *_bucket_aggregates(),
        _rank_weighted_sum("richer"),
        F.expr("CAST(sum(balance * in_top_percent) AS double) AS top_wealth"),
        F.max("majority").alias("majority_holders"),
    )
    top_share = F.expr("top_wealth / CAST(wealth AS double) AS top_percent_share")
    return daily_totals.select(
        "day", "holders", _gini_coefficient(), top_share, "majority_holders"
    )


def _balance_bucket() -> Column:
    magnitude = f"ceil(log1p(abs(CAST(balance AS double))) * {_BUCKET_RESOLUTION})"
    return F.expr(f"coalesce(IF(balance < 0, -1, 1) * {magnitude}, 0) AS band")


def _group_by_balance(balances: DataFrame) -> DataFrame:
    """Aggregate ``holders`` and ``wealth`` per day and balance, with totals for higher balances in the same bucket."""
    holder_counts = balances.groupBy("day", "balance").agg(
        F.count("*").alias("holders")
    )
    return holder_counts.select(
        "*", _balance_bucket(), F.expr("balance * holders AS wealth")
    ).withColumns(
        {
            "richer_in_band": _cumulative_sum_above("holders", "balance", "band"),
            "wealth_of_richer_in_band": _cumulative_sum_above(
                "wealth", "balance", "band"
            ),
        }
    )


def _cumulative_sum_above(
    value_col: str, order_col: str, *partition_cols: str
) -> Column:
    """Sum `value_col` over the rows with a greater `order_col`, partitioned by day and `partition_cols`."""
    desc_window = Window.partitionBy("day", *partition_cols).orderBy(F.desc(order_col))
    return F.sum(value_col).over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(value_col)


def _bucket_aggregates() -> list[Column]:
    return [
        F.sum("holders").alias("holders"),
        F.sum("wealth").alias("wealth"),
        F.max("balance").alias("balance"),
    ]


def _rank_weighted_sum(rank_offset_col: str) -> Column:
    """Sum ``balance * (rank - 0.5)`` over balance groups, where `rank_offset_col` counts the higher-ranked holders."""
    return F.expr(
        f"sum(CAST(wealth AS double) * ({rank_offset_col} + holders / 2)) AS moment"
    )


def _gini_from_buckets(buckets: DataFrame) -> DataFrame:
    ranked = buckets.withColumn("richer", _cumulative_sum_above("holders", "band"))
    daily_totals = ranked.groupBy("day").agg(
        *_bucket_aggregates(),
        F.expr("sum(moment + CAST(wealth AS double) * richer) AS moment"),
    )
    return daily_totals.select(
        "day", "holders", F.col("balance").alias("largest"), _gini_coefficient()
    )


def _gini_coefficient() -> Column:
    return F.expr("1 - 2 * moment / (holders * CAST(wealth AS double)) AS gini")
