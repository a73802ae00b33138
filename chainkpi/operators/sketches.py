"""Approximate aggregations using mergeable sketches, where an exact result would shuffle or sort every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainkpi.session import materialize

# 2^14 registers give a standard error of 0.8% in a sketch of at most 16 kB.
_HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000
# From this magnitude on, multiple integers round to the same double.
_MAX_EXACT_DOUBLE_INT = 2.0**53


def estimate_active_addresses(activity: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct addresses per day and over the trailing `window_days`, from ``coin, day, address`` rows.

    The rolling count is a union of the daily HyperLogLog sketches, so `activity` is scanned only once.
    """
    # Hash the addresses first, because the sketch would skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("address"), _HLL_LG_CONFIG_K).alias("sketch")
    daily_sketches = (
        activity.filter("address IS NOT NULL").groupBy("coin", "day").agg(sketch)
    )
    exploded_df = daily_sketches.selectExpr(
        "coin", "day", "sketch", f"explode(sequence(0, {window_days - 1})) AS age"
    )
    counts = exploded_df.groupBy("coin", F.date_add("day", "age").alias("day")).agg(
        F.expr("max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS active_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
            f"active_{window_days}d"
        ),
    )
    return counts.filter("active_1d IS NOT NULL")


def estimate_daily_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``day, pct, row_count`` and the approximate percentile of the integer `column`.

    Each estimate is a value that actually occurs on that day.
    """
    values_df = df.select("day", column).dropna()
    fractions = [percentile / 100 for percentile in percentiles]
    daily_df = values_df.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(
            F.col(column).cast("double"), fractions, _QUANTILE_ACCURACY
        ).alias("estimate"),
    )
    labeled_df = daily_df.withColumn("pct", F.lit(list(percentiles)))
    estimates = materialize(
        labeled_df.selectExpr("day", "row_count", "inline(arrays_zip(pct, estimate))")
    )
    is_exact = F.abs("estimate") < _MAX_EXACT_DOUBLE_INT
    typed_estimate = (
        F.col("estimate").cast(values_df.schema[column].dataType).alias(column)
    )
    exact_df = estimates.filter(is_exact).select(
        "day", "pct", "row_count", typed_estimate
    )
    inexact_df = estimates.filter(~is_exact)
    return (
        exact_df
        if inexact_df.isEmpty()
        else exact_df.unionByName(
            _refine_quantile_estimates(values_df, column, inexact_df)
        )
    )


def _refine_quantile_estimates(
    values_df: DataFrame, column: str, estimates: DataFrame
) -> DataFrame:
    """Among the integers that round to the same double as each estimate, pick the one closest to the target rank."""
    key_cols = ["day", "pct", "row_count"]
    as_double = F.col(column).cast("double")
    # Only a few estimates per calendar day, so the broadcast stays small.
    at_or_below_df = values_df.join(F.broadcast(estimates), "day").filter(
        as_double <= F.col("estimate")
    )
    value_counts = at_or_below_df.groupBy(
        *key_cols, F.when(as_double == F.col("estimate"), F.col(column)).alias("match")
    ).count()
    ranked_df = value_counts.withColumn(
        "rank", F.sum("count").over(Window.partitionBy(*key_cols).orderBy("match"))
    )
    nearest_value = F.expr(
        "coalesce(min(match) FILTER (WHERE rank * 100 >= row_count * pct), max(match))"
    )
    return ranked_df.groupBy(*key_cols).agg(nearest_value.alias(column))
