"""Build a daily KPI panel and analyze it with correlations, a linear regression and a backtest."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, permutations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainkpi.functions.times import utc_day
from chainkpi.operators.keyed import union_all
from chainkpi.operators.views import MAIN_COINS
from chainkpi.sources import tables
from chainkpi.sources.inputs import create_empty_df
from chainkpi.sources.tables import Table

METRICS = (
    "price",
    "volume_24h",
    "spread",
    "difficulty",
    "nodes",
    "sentiment",
    "chain_txs",
)
_FIT_COLUMN_TYPES = {
    "term": "string",
    "coefficient": "double",
    "examples": "bigint",
    "r_squared": "double",
}
# Relative differences this small are treated as floating-point summation error.
_RELATIVE_TOLERANCE = 1e-13


def build_daily_panel(
    read_table: Callable[[Table], DataFrame],
    btc_transactions: DataFrame,
    eth_transactions: DataFrame,
) -> DataFrame:
    """Return one row per main coin and day with all `METRICS`. Missing values are not filled from other days."""
    spreads = (
        read_table(tables.EXCHANGE_PRICES)
        .groupBy("ts", "coin")
        .agg(F.expr("max(price) - min(price) AS spread"))
    )
    node_counts = (
        read_table(tables.NODES)
        .groupBy("ts", "coin")
        .agg(F.expr("sum(CAST(nodes AS double)) AS nodes"))
    )
    metric_dfs = [
        compute_daily_means(read_table(tables.PRICES), "price", "volume_24h"),
        compute_daily_means(spreads, "spread"),
        compute_daily_means(node_counts, "nodes"),
        compute_daily_sentiment(read_table(tables.NEWS)),
    ]
    chains = {
        "BTC": (tables.BTC_BLOCKS, btc_transactions),
        "ETH": (tables.ETH_BLOCKS, eth_transactions),
    }
    for coin, (blocks_table, transactions) in chains.items():
        metric_dfs.append(
            compute_daily_means(
                read_table(blocks_table).withColumn("coin", F.lit(coin)), "difficulty"
            )
        )
        txs_by_day = transactions.groupBy(utc_day("block_timestamp").alias("day"))
        metric_dfs.append(
            txs_by_day.agg(F.lit(coin).alias("coin"), F.count("*").alias("chain_txs"))
        )
    # Each input has one row per coin and day, so a union and one small shuffle replace the joins.
    unioned_df = union_all(metric_dfs, allow_missing=True)
    return unioned_df.groupBy("coin", "day").agg(
        *(F.max(metric).alias(metric) for metric in METRICS)
    )


def compute_daily_means(df: DataFrame, *columns: str) -> DataFrame:
    grouped = df.filter(F.col("coin").isin(*MAIN_COINS)).groupBy(
        "coin", utc_day("ts").alias("day")
    )
    return grouped.agg(*(F.avg(column).alias(column) for column in columns))


def compute_daily_sentiment(news: DataFrame) -> DataFrame:
    return compute_daily_means(
        news.selectExpr("coin", "ts", "weighted_score AS sentiment"), "sentiment"
    )


def compute_lagged_correlations(
    panel: DataFrame, lags: Sequence[int] = (0, 1, 7)
) -> DataFrame:
    """Correlate each metric with every other metric `lags` calendar days later, per main coin.

    The correlation is null if there are fewer than three pairs of values or either side is constant.
    """
    map_entries = ", ".join(
        f"'{metric}', CAST({metric} AS double)" for metric in METRICS
    )
    daily_df = panel.selectExpr(
        "coin", "unix_date(day) AS day", f"map({map_entries}) AS today"
    )
    # Add a placeholder row per coin so that coins without data still appear in the report.
    placeholder_df = panel.sparkSession.range(1).select(
        F.explode(F.lit(list(MAIN_COINS))).alias("coin")
    )
    day_window = Window.partitionBy("coin").orderBy("day")
    lead_structs = [
        F.struct(
            F.lit(lag).alias("lag_days"),
            F.first("today").over(day_window.rangeBetween(lag, lag)).alias("later"),
        )
        for lag in lags
    ]
    metric_pairs = ", ".join(
        f"struct('{a}' AS metric_a, '{b}' AS metric_b)"
        for a, b in permutations(METRICS, 2)
    )
    pairs_df = (
        daily_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("ahead", F.array(*lead_structs))
        .selectExpr("coin", "today", "inline(ahead)")
        .selectExpr("*", f"inline(array({metric_pairs}))")
        .selectExpr(
            "*",
            "nvl2(later[metric_b], today[metric_a], NULL) AS a",
            "nvl2(a, later[metric_b], NULL) AS b",
        )
    )
    is_valid = (
        (F.count("a") >= 3)
        & _has_variation(F.min("a"), F.max("a"))
        & _has_variation(F.min("b"), F.max("b"))
    )
    pearson = F.expr("covar_pop(a, b) / stddev_pop(a) / stddev_pop(b)")
    return pairs_df.groupBy("coin", "metric_a", "metric_b", "lag_days").agg(
        F.count("a").alias("pairs"), F.when(is_valid, pearson).alias("correlation")
    )


def fit_least_squares(
    training_df: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Regress `target` on `features` with an intercept, returning ``term, coefficient, examples, r_squared``.

    The fit needs only the means and covariances, which are collected in a single pass. The result is
    empty if the solution is not unique, and ``r_squared`` is null for a constant target.
    """
    columns = [*features, target]
    spark = training_df.sparkSession
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count, means, covariances = (
        training_df.dropna(subset=columns)
        .agg(
            F.count("*"),
            F.array(*(F.avg(column) for column in columns)),
            F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in index_pairs)),
        )
        .first()
    )
    if row_count <= len(features):
        return create_empty_df(spark, _FIT_COLUMN_TYPES)
    cov_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), covariance in zip(index_pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    slopes = _solve_standardised(cov_matrix[:-1, :-1], cov_matrix[:-1, -1])
    if slopes is None:
        return create_empty_df(spark, _FIT_COLUMN_TYPES)
    coefficients = {
        "intercept": means[-1] - slopes @ means[:-1],
        **dict(zip(features, slopes)),
    }
    r_squared = (
        float(slopes @ cov_matrix[:-1, -1] / cov_matrix[-1, -1])
        if cov_matrix[-1, -1] > 0
        else None
    )
    term_structs = [
        F.struct(
            F.lit(term),
            F.lit(float(value)),
            F.lit(row_count).cast("bigint"),
            F.lit(r_squared).cast("double"),
        )
        for term, value in coefficients.items()
    ]
    return (
        spark.range(1).select(F.inline(F.array(*term_structs))).toDF(*_FIT_COLUMN_TYPES)
    )


def _solve_standardised(
    feature_cov: np.ndarray, target_cov: np.ndarray
) -> np.ndarray | None:
    """Return the slopes, or None if any feature is constant or collinear. The check is scale-invariant."""
    stddevs = np.sqrt(np.diag(feature_cov))
    if not stddevs.all():
        return None
    correlations = feature_cov / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < 100 * _RELATIVE_TOLERANCE:
        return None
    return np.linalg.solve(correlations, target_cov / stddevs) / stddevs


def backtest_sentiment(
    prices: DataFrame, news: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Predict each day's next log return from its sentiment, using a linear regression fitted on prior days only."""
    daily_df = compute_daily_means(prices, "price").join(
        compute_daily_sentiment(news), ["coin", "day"]
    )
    day_window = Window.partitionBy("coin").orderBy("day")
    training_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    returns_df = daily_df.filter("price > 0 AND sentiment IS NOT NULL").withColumn(
        "actual_return", F.log(F.lead("price").over(day_window) / F.col("price"))
    )
    slope, intercept = (
        regr_fn("actual_return", "sentiment").over(training_window)
        for regr_fn in (F.regr_slope, F.regr_intercept)
    )
    predictions = returns_df.withColumns(
        {
            "examples": F.count("*").over(training_window),
            "informative": _has_variation(
                F.min("sentiment").over(training_window),
                F.max("sentiment").over(training_window),
            ),
            "predicted_return": intercept + slope * F.col("sentiment"),
        }
    )
    return predictions.filter(
        F.col("informative") & (F.col("examples") >= min_examples)
    ).select(
        "coin", "day", "examples", "sentiment", "predicted_return", "actual_return"
    )


def _has_variation(min_value: Column, max_value: Column) -> Column:
    return max_value - min_value > _RELATIVE_TOLERANCE * F.greatest(
        F.abs(min_value), F.abs(max_value)
    )
