"""Enforce key uniqueness, which Parquet does not, by keeping the first, last or latest row per key.

Deduplication uses aggregation rather than a window function, so each task shuffles only one row per key
regardless of the number of duplicates.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.operators.joins import lookup_join
from chainkpi.session import StageFn
from chainkpi.sources.tables import ARRIVAL_COL, Table

# Column that identifies each row's target table when one DataFrame holds rows for several tables.
TARGET = "target"
# Normalized key shared by all tables: a numeric or time component, the string components, and the target table.
COMMON_KEY = ("key_number", "key_text", TARGET)

MAX_PUSHED_DOWN_TIMES = 1_000


def union_all(dfs: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the `order_by` columns. Nulls sort first."""
    return _extreme_per_key(df, key, order_by, "min")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` columns."""
    return _extreme_per_key(df, key, order_by, "max")


def _extreme_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in (*key, *order_by)]
    selected_row = F.expr(
        f"{agg_func}(struct({', '.join([*order_by, *value_cols])})) AS winner"
    )
    columns = [column if column in key else f"winner.{column}" for column in df.columns]
    return df.groupBy(*key).agg(selected_row).selectExpr(*columns)


def key_violation_reason(table: Table) -> Column:
    """Return the first constraint of `table` that a row violates, ``null_key`` or ``too_long``, or null if none."""
    null_key = " OR ".join(f"{column} IS NULL" for column in table.key)
    too_long = " OR ".join(
        f"length({column}) > {limit}" for column, limit in table.max_lengths.items()
    )
    return F.expr(
        f"CASE WHEN {null_key} THEN 'null_key' WHEN {too_long or 'false'} THEN 'too_long' END"
    )


def key_number(table: Table) -> str:
    """Return a SQL expression that converts the leading key column of `table` to bigint. Strings are hashed."""
    converters = {
        "timestamp": "unix_micros",
        "date": "unix_date",
        "bigint": "",
        "string": "xxhash64",
    }
    return f"CAST({converters[table.types[table.key[0]]]}({table.key[0]}) AS bigint)"


def with_common_key(df: DataFrame, table: Table) -> DataFrame:
    """Add the `COMMON_KEY` columns for `table` to `df`. String components are length-prefixed to avoid collisions."""
    string_cols = table.key if table.types[table.key[0]] == "string" else table.key[1:]
    concat_args = ", ".join(
        f"length({column}) || ':' || {column}" for column in string_cols
    )
    return df.selectExpr(
        "*",
        f"{key_number(table)} AS key_number",
        f"concat({concat_args}) AS key_text",
        f"'{table.name}' AS {TARGET}",
    )


def find_key_conflicts(
    candidates: DataFrame, existing_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Find the common keys that a candidate shares with another candidate or with a row in `existing_dfs`.

    ``holder`` contains the arrival and ``row_id`` of the earliest row for the key, regardless of delivery
    order. Existing rows have a null ID, so they take precedence over their own redeliveries. ``displaces``
    is true when a candidate replaces an existing row. Conflicts are rare, so the result is usually small.
    """
    key_dfs = [candidates.select(*COMMON_KEY, ARRIVAL_COL, "row_id")]
    key_dfs += [df.select(*COMMON_KEY, ARRIVAL_COL) for df in existing_dfs]
    agg_exprs = [
        f"min(struct({ARRIVAL_COL}, row_id)) AS holder",
        "count(*) AS claims",
        "count(row_id) AS offers",
    ]
    key_stats = (
        union_all(key_dfs, allow_missing=True)
        .groupBy(*COMMON_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
    displaces_expr = "claims > offers AND holder.row_id IS NOT NULL AS displaces"
    return key_stats.filter("claims > 1 AND offers > 0").selectExpr(
        *COMMON_KEY, "holder", displaces_expr
    )


def resolve_key_conflicts(
    candidates: DataFrame, conflicts: DataFrame, stage: StageFn
) -> DataFrame:
    """Add the flags ``wins`` (accepted), ``loses`` (rejected) and ``displaces`` (the key's existing row is replaced).

    A redelivery of the retained row is neither accepted nor rejected.
    """
    return lookup_join(
        candidates, conflicts, COMMON_KEY, "left", ["row_id"], stage
    ).selectExpr(
        "* EXCEPT (holder)",
        "holder IS NULL OR holder.row_id <=> row_id AS wins",
        f"holder IS NOT NULL AND NOT (holder.{ARRIVAL_COL} <=> {ARRIVAL_COL}) AS loses",
    )


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `existing_df` with `updates_df` added, replacing any rows with matching keys."""
    return existing_df.join(updates_df, list(key), "left_anti").unionByName(updates_df)


def get_latest_rows(
    df: DataFrame, series_col: str = "coin", own_time_only: bool = False
) -> DataFrame:
    """Return the rows at the latest ``ts`` of each series.

    By default, a row is also kept if its timestamp is the latest of *another* series, so that dashboard
    tiles can compare the series at that time. Set `own_time_only` to drop those rows.
    """
    latest = df.groupBy(series_col).agg(F.max("ts").alias("ts"))
    if own_time_only:
        return df.join(latest, [series_col, "ts"], "left_semi").select(*df.columns)
    timestamps = latest.select(F.unix_micros("ts")).take(MAX_PUSHED_DOWN_TIMES + 1)
    if len(timestamps) > MAX_PUSHED_DOWN_TIMES:
        return df.join(latest, "ts", "left_semi").select(*df.columns)
    # Filter on literals to enable predicate pushdown and avoid shuffling the table.
    return df.filter(
        F.col("ts").isin(
            [F.timestamp_micros(F.lit(micros)) for (micros,) in set(timestamps)]
        )
    )


def get_latest_rows_for_view(df: DataFrame, series_col: str = "coin") -> DataFrame:
    """Lazy variant of `get_latest_rows` for views: timestamps are resolved on each read and used to prune the scan."""
    latest = df.groupBy(series_col).agg(F.max("ts").alias("ts"))
    recent = df.filter(F.col("ts") >= latest.agg(F.min("ts")).scalar())
    return recent.join(latest, "ts", "left_semi").select(*df.columns)
