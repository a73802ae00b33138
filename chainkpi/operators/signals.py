"""Compute two KPI tables: token recommendations and Bitcoin special events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chainkpi.functions.times import as_utc, timestamp_literal, utc_day
from chainkpi.operators.ledger import entry_day_col

# Weight of each standardized factor in a token's score.
FACTOR_WEIGHTS = {
    "holder_growth": 0.4,
    "price_momentum": 0.3,
    "volume_growth": 0.2,
    "volatility": -0.1,
}
# Z-scores are clipped to this magnitude so that a single outlier cannot dominate a token's score.
_MAX_Z_SCORE = 3.0
_MIN_DAYS = 3

# Event names as they appear in the event dimension table.
HALVING_EVENT = "Reward cut"
FORK_EVENT = "Chain split"
# The block reward includes fees on top of the subsidy, so the ratio after a halving is somewhat above 0.5.
_HALVING_RATIO_RANGE = (0.4, 0.62)
_DROP_RATIO_THRESHOLD = 0.75


def compute_token_scores(
    tokens: DataFrame, as_of: datetime, lookback_days: int = 28
) -> DataFrame:
    """Score each token from 0 to 1 for each day on which it has a quote.

    The factors are the daily trends of log holders, log price and log volume, plus the standard deviation
    of log price, over `lookback_days`. Each is standardized across that day's tokens. A score uses
    no future data and requires at least three days of prices.
    """
    valid_quotes = tokens.filter(
        (F.col("ts") < timestamp_literal(as_utc(as_of).date())) & (F.col("rate") > 0)
    )
    daily_df = valid_quotes.groupBy("token", utc_day("ts").alias("day")).agg(
        F.max_by("rate", "ts").alias("price"),
        *(
            F.avg(F.log(column)).alias(f"log_{column}")
            for column in ("holders_count", "rate", "volume_24h")
        ),
    )
    lookback_window = (
        Window.partitionBy("token")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - lookback_days, 0)
    )

    def rolling_slope(column: str) -> Column:
        return F.regr_slope(column, F.unix_date("day")).over(lookback_window)

    factors = daily_df.withColumns(
        {
            "days": F.count("*").over(lookback_window),
            "holder_growth": rolling_slope("log_holders_count"),
            "price_momentum": rolling_slope("log_rate"),
            "volume_growth": rolling_slope("log_volume_24h"),
            "volatility": F.stddev_pop("log_rate").over(lookback_window),
        }
    ).filter(F.col("days") >= _MIN_DAYS)
    # One row per calendar day, so the broadcast stays small.
    stats_template = "struct(avg({0}) AS mean, stddev_pop({0}) AS spread) AS norm_{0}"
    daily_stats = factors.groupBy("day").agg(
        *(F.expr(stats_template.format(name)) for name in FACTOR_WEIGHTS)
    )
    weighted_sum = sum(
        weight * _clipped_z_score(name) for name, weight in FACTOR_WEIGHTS.items()
    )
    scored_df = factors.join(F.broadcast(daily_stats), "day").withColumn(
        "score", F.round(1 / (1 + F.exp(-weighted_sum)), 6)
    )
    return scored_df.select("day", "token", "price", *FACTOR_WEIGHTS, "score")


def _clipped_z_score(factor: str) -> Column:
    z_score_sql = f"IF(norm_{factor}.spread > 1e-12, ({factor} - norm_{factor}.mean) / norm_{factor}.spread, 0)"
    return F.expr(
        f"least(greatest(coalesce({z_score_sql}, 0), -{_MAX_Z_SCORE}), {_MAX_Z_SCORE})"
    )


def detect_special_events(
    transactions: DataFrame, network_stats: DataFrame
) -> DataFrame:
    """Compute daily halving and fork indicators, and set ``event_name`` when an event is detected.

    A halving is a day from which the median block reward is about half that of the previous week,
    with a clear gap between the two weeks' daily values. A fork draws miners away, so it is detected as the
    first day on which the hash rate (difficulty / block time) is at least 25% below the previous week's mean.
    """
    coinbase_txs = transactions.filter("coalesce(size(inputs), 0) <= 0").selectExpr(
        "block_timestamp",
        "aggregate(outputs.value_sat, 0D, (total, value) -> total + coalesce(value, 0)) AS reward",
    )
    daily_rewards = (
        coinbase_txs.filter("reward > 0")
        .groupBy(entry_day_col())
        .agg(_approx_median("reward").alias("reward_sat"))
    )
    hash_rates = network_stats.filter("block_time > 0 AND difficulty > 0").selectExpr(
        "ts", "difficulty / block_time AS rate"
    )
    daily_hash_rates = hash_rates.groupBy(utc_day("ts").alias("day")).agg(
        _approx_median("rate").alias("hash_rate")
    )

    # From here on there is one row per calendar day, so the unpartitioned windows stay small.
    day_window = Window.orderBy(F.unix_date("day"))
    trailing_week = day_window.rangeBetween(-7, -1)
    leading_week = day_window.rangeBetween(0, 6)
    ratios = daily_rewards.join(daily_hash_rates, "day", "full").withColumns(
        {
            "reward_ratio": _rolling_mean("reward_sat", leading_week)
            / _rolling_mean("reward_sat", trailing_week),
            "hash_rate_ratio": F.col("hash_rate")
            / _rolling_mean("hash_rate", trailing_week),
        }
    )
    is_step_change = F.max("reward_sat").over(
        leading_week
    ) <= _DROP_RATIO_THRESHOLD * F.min("reward_sat").over(trailing_week)
    is_halving = (
        F.col("reward_ratio").between(*_HALVING_RATIO_RANGE)
        & is_step_change
        & F.col("reward_sat").isNotNull()
    )
    is_hash_rate_drop = F.col("hash_rate_ratio") <= _DROP_RATIO_THRESHOLD
    event_name = F.when(is_halving, HALVING_EVENT).when(
        is_hash_rate_drop & (F.count_if(is_hash_rate_drop).over(trailing_week) == 0),
        FORK_EVENT,
    )
    return ratios.select(
        "day",
        "reward_sat",
        "reward_ratio",
        "hash_rate",
        "hash_rate_ratio",
        event_name.alias("event_name"),
    )


def _approx_median(column: str) -> Column:
    return F.percentile_approx(column, 0.5)


def _rolling_mean(column: str, window: WindowSpec) -> Column:
    return F.when(F.count(column).over(window) >= _MIN_DAYS, F.avg(column).over(window))
