"""Lookup joins that handle heavily skewed join keys."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.session import StageFn, materialize
from chainkpi.sources.files import HadoopDirectory

MAX_BROADCAST_BYTES = 32 << 20
_FIELD_BYTES = 8
ROWS_PER_SALT = 10_000
SAMPLED_PER_SALT = 100
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 4_096


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
    stage: StageFn = materialize,
) -> DataFrame:
    """Join `rows` to a `lookup` that has one row per key. Supports inner, left, semi and anti joins.

    Broadcasts the lookup if its measured size is small enough, and otherwise falls back to `salted_join`.
    """
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, salt_by, stage)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
    stage: StageFn = materialize,
) -> DataFrame:
    """Join like `lookup_join` but skip the broadcast size check, for a lookup that grows with `rows`.

    Hot keys are detected by sampling `rows`. Their rows are salted by hashing the `salt_by` columns (default: all),
    and the matching lookup rows are replicated for each salt. Spark's built-in skew handling uses compressed size,
    so it misses skew in highly compressible rows. Sampling affects only the partitioning, never the join result.
    """
    key_hash = F.xxhash64(*on).alias("_key")
    sample_counts = (
        rows.select(key_hash)
        .sample(SAMPLED_PER_SALT / ROWS_PER_SALT, seed=0)
        .groupBy("_key")
        .count()
    )
    salt_counts = sample_counts.selectExpr(
        "_key", f"least(count DIV {SAMPLED_PER_SALT}, {_MAX_SALTS}) AS _salts"
    )
    hot_keys = stage(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, list(on), how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(F.broadcast(hot_keys), "_key", "left")
            .drop("_key")
            .fillna(1, "_salts")
        )

    salted_rows = with_salt_count(rows).withColumn(
        "_salt", F.pmod(F.xxhash64(*(salt_by or rows.columns)), "_salts")
    )
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_salt", F.expr("explode(sequence(0L, _salts - 1))")
    )
    return salted_rows.join(replicated_lookup.drop("_salts"), [*on, "_salt"], how).drop(
        "_salt", "_salts"
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated in-memory size of `rows` is small enough to broadcast.

    Returns False without scanning if the input files are too large or there are none. Small files are scanned,
    because their compressed size does not bound their decoded size.
    """
    file_bytes = 0
    for path in rows.inputFiles():
        file_bytes += HadoopDirectory(rows.sparkSession, unquote(path)).usage()[1]
        if file_bytes > MAX_BROADCAST_BYTES:
            return False
    if not file_bytes:
        return False
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _FIELD_BYTES * len(
        rows.columns
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
