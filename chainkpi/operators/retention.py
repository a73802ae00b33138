"""Downsample time series by aggregating old rows into one row per time bucket."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.functions.times import MICROS_PER_SECOND, epoch_micros
from chainkpi.sources import tables, topics
from chainkpi.sources.tables import Table
from chainkpi.sources.topics import Topic

# SQL templates for aggregating a bucket. Integer means are exact regardless of magnitude.
_DECIMAL_SUM = "sum(CAST({0} AS decimal(20,0)))"
MEAN = "avg({0})"
MINIMUM = "min({0})"
MAXIMUM = "max({0})"
MEAN_TRUNCATED = f"{_DECIMAL_SUM} DIV nullif(count({{0}}), 0)"
MEAN_CEILING = (
    f"{MEAN_TRUNCATED} + IF({_DECIMAL_SUM} % nullif(count({{0}}), 0) > 0, 1, 0)"
)
NULL_MEASURE = "CAST(NULL AS bigint)"

# Exceeds the supported date range, but still fits in 64 bits as microseconds.
_MAX_DURATION_SECONDS = 10**12


@dataclass(frozen=True, eq=False)
class DownsampleRule:
    """Downsampling settings for `table`. `topic` configures the interval. Unlisted measures default to the mean."""

    table: Table
    topic: Topic
    measures: dict[str, str]


PRICES = DownsampleRule(tables.PRICES, topics.PRICES, {"market_cap": MAXIMUM})
EXCHANGE_PRICES_RULE = DownsampleRule(
    tables.EXCHANGE_PRICES, topics.EXCHANGE_PRICES, {}
)
ETH_BLOCKS = DownsampleRule(
    tables.ETH_BLOCKS,
    topics.ETH_BLOCKS,
    {"identifier": MINIMUM, "block_size": MEAN_TRUNCATED, "tx_count": MEAN_CEILING},
)
BTC_BLOCKS = DownsampleRule(
    tables.BTC_BLOCKS, topics.BTC_BLOCKS, {"block_size": NULL_MEASURE}
)
NODES_RULE = DownsampleRule(
    tables.NODES, topics.NODE_SNAPSHOTS, {"nodes": MEAN_CEILING}
)
DOWNSAMPLE_RULES = (PRICES, EXCHANGE_PRICES_RULE, ETH_BLOCKS, BTC_BLOCKS, NODES_RULE)


@dataclass(frozen=True)
class RetentionPolicy:
    """Groups rows older than `delay` seconds into `interval`-second buckets aligned to `as_of`."""

    as_of: datetime
    delay: int
    interval: int

    def __post_init__(self):
        if self.interval <= 0:
            raise ValueError(f"the interval must be positive, not {self.interval}")

    @property
    def cutoff_micros(self) -> int:
        """The cutoff in epoch microseconds. Earlier rows are downsampled."""
        clamped_delay = max(
            -_MAX_DURATION_SECONDS, min(self.delay, _MAX_DURATION_SECONDS)
        )
        return epoch_micros(self.as_of) - clamped_delay * MICROS_PER_SECOND

    def is_old(self) -> Column:
        return F.col("ts") < F.timestamp_micros(F.lit(self.cutoff_micros))

    def bucket(self) -> Column:
        """Return the start of each row's bucket in epoch microseconds."""
        ts_micros = F.unix_micros("ts")
        interval_micros = min(self.interval, _MAX_DURATION_SECONDS) * MICROS_PER_SECOND
        return ts_micros - F.pmod(
            ts_micros - epoch_micros(self.as_of), F.lit(interval_micros)
        )


def downsample(
    df: DataFrame, rule: DownsampleRule, policy: RetentionPolicy
) -> DataFrame:
    """Aggregate rows before the cutoff into one row per series and bucket, at the bucket's earliest ``ts``."""
    table = rule.table
    series_cols = [column for column in table.key if column != "ts"]
    agg_exprs = [
        F.expr(rule.measures.get(name, MEAN).format(name)).alias(name)
        for name in table.values
    ]
    grouped = df.filter(policy.is_old()).groupBy(policy.bucket(), *series_cols)
    return grouped.agg(F.min("ts").alias("ts"), *agg_exprs).select(*table.columns)


def compacted(
    df: DataFrame, rule: DownsampleRule, policy: RetentionPolicy
) -> DataFrame:
    """Return `df` with the rows before the cutoff downsampled. Idempotent for a given policy."""
    return df.filter(~policy.is_old()).unionByName(
        downsample(df, rule, policy), allowMissingColumns=True
    )
