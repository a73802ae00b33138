"""Skew-resistant window operations that never process a whole series in one task.

A plain window sorts each series in a single task, and one series can make up most of a table. Here,
rows carry a ``slice`` column that is non-decreasing in sort order. Slices are sorted independently,
and only a few rows per slice are needed to handle slice boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chainkpi.functions.times import SECONDS_PER_DAY
from chainkpi.session import StageFn, materialize

SLICE_COL = "slice"


def slice_by_time(df: DataFrame, days: int = 1) -> DataFrame:
    """Assign slices of `days` days. Intended for series keyed by ``ts`` in seconds (at most 86,400 rows a day)."""
    return df.withColumn(
        SLICE_COL, F.floor(F.unix_seconds("ts") / (days * SECONDS_PER_DAY))
    )


def slice_by_range(
    df: DataFrame, order_by: Sequence[Column | str], stage: StageFn = materialize
) -> DataFrame:
    """Range-partition into slices of roughly equal size, for any total order and value distribution.

    The range boundaries are sampled, so `stage` materializes the result to give every consumer the same slices.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn(SLICE_COL, F.spark_partition_id())
    )


def with_lookback(
    sliced_df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add the columns from ``build_columns(window)``, which may look back up to `lookback_rows` rows in a series.

    Only the first `lookback_rows` rows of a slice depend on earlier slices. They are recomputed over the first
    and last `lookback_rows` rows of all slices, where they have the same predecessors as in the full series.
    """
    slice_window = Window.partitionBy(*partition_by, SLICE_COL).orderBy(*order_by)
    series_window = Window.partitionBy(*partition_by).orderBy(*order_by)
    flagged_df = sliced_df.withColumns(
        {
            "_opens": F.lag(SLICE_COL, lookback_rows).over(slice_window).isNull(),
            "_closes": F.lead(SLICE_COL, lookback_rows).over(slice_window).isNull(),
        }
    )
    interior_df = flagged_df.withColumns(build_columns(slice_window)).filter(
        "NOT _opens"
    )
    boundary_df = (
        flagged_df.filter("_opens OR _closes")
        .withColumns(build_columns(series_window))
        .filter("_opens")
    )
    return interior_df.unionByName(boundary_df).drop(SLICE_COL, "_opens", "_closes")


def with_row_number(
    sliced_df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each `partition_by` group, sorted by `order_by`."""
    slice_counts = sliced_df.groupBy(*partition_by, SLICE_COL).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(*partition_by).orderBy(SLICE_COL)
    ) - F.col("count")
    offsets = slice_counts.select(
        *partition_by, SLICE_COL, preceding_count.alias("_earlier")
    )
    slice_window = Window.partitionBy(*partition_by, SLICE_COL).orderBy(*order_by)
    return (
        sliced_df.join(offsets, [*partition_by, SLICE_COL])
        .withColumn(output_col, F.col("_earlier") + F.row_number().over(slice_window))
        .drop(SLICE_COL, "_earlier")
    )


def as_of_join(df: DataFrame, quotes: DataFrame, output_col: str) -> DataFrame:
    """Join each row of `df` to the latest of `quotes` at or before its ``ts``, as the struct column `output_col`.

    Both inputs are series keyed by ``ts``. They are unioned and forward-filled per day, with each day
    falling back to the last quote from earlier days.
    """
    quote_struct = F.struct(
        "ts", *(column for column in quotes.columns if column != "ts")
    )
    merged_df = slice_by_time(
        df.withColumn("_is_row", F.lit(True)).unionByName(
            quotes.select(
                "ts", F.lit(False).alias("_is_row"), quote_struct.alias(output_col)
            ),
            allowMissingColumns=True,
        )
    )
    # One row per calendar day, so both the unpartitioned window and the broadcast stay small.
    prior_days_window = Window.orderBy(SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closing_quotes = merged_df.groupBy(SLICE_COL).agg(
        F.max(output_col).alias("closing")
    )
    opening_quotes = closing_quotes.select(
        SLICE_COL, F.max("closing").over(prior_days_window).alias("_opening")
    )
    same_day_quote = F.last(output_col, ignorenulls=True).over(
        Window.partitionBy(SLICE_COL).orderBy("ts", "_is_row")
    )
    return (
        merged_df.withColumn(output_col, same_day_quote)
        .filter("_is_row")
        .join(F.broadcast(opening_quotes), SLICE_COL)
        .select(*df.columns, F.coalesce(output_col, "_opening").alias(output_col))
    )
