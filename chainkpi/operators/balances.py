"""Compute account balances over time from a ledger.

The ledger is first aggregated to one net flow per account and day. The size of every later window
is therefore bounded by the number of calendar days, regardless of an account's activity.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainkpi.functions.times import as_utc, timestamp_literal, start_of_day
from chainkpi.operators.ledger import entry_day_col

# A significant holder owns at least 1 / SIGNIFICANCE_DENOMINATOR (0.01%) of the supply.
SIGNIFICANCE_DENOMINATOR = 10_000
_SAMPLE_BUCKETS = 10**8


@dataclass(frozen=True)
class Period:
    """A range of UTC days from `first` (inclusive) to `end` (exclusive). A missing bound means unbounded."""

    first: date | None = None
    end: date | None = None

    @classmethod
    def week_before(cls, as_of: datetime) -> "Period":
        """Return the last seven complete days before `as_of`."""
        today = as_utc(as_of).date()
        return cls(today - timedelta(days=7), today)

    @classmethod
    def history_before(cls, as_of: datetime) -> "Period":
        return cls(None, as_utc(as_of).date())

    @property
    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.end - self.first).days)
        ]


def account_balances(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return each account's ``balance`` from all entries up to and including `as_of`."""
    entries = ledger.filter(F.col("block_timestamp") <= timestamp_literal(as_of))
    return entries.groupBy("account").agg(F.sum("value").alias("balance"))


def top_balances(balances: DataFrame, n: int = 1) -> DataFrame:
    """Return the `n` largest balances with their ``holder_rank``, breaking ties by ascending account."""
    sort_order = [F.desc("balance"), F.asc("account")]
    top = balances.orderBy(*sort_order).limit(n)
    return top.withColumn(
        "holder_rank", F.row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    )


def daily_flows(ledger: DataFrame, period: Period) -> DataFrame:
    """Return each account's ``net_flow`` for each ``day`` of `period` on which it has entries.

    All earlier history is rolled up into the first day, so most accounts reduce to a single row.
    """
    day = (
        F.greatest(entry_day_col(), F.lit(period.first)).alias("day")
        if period.first
        else entry_day_col()
    )
    entries = (
        ledger.filter(F.col("block_timestamp") < timestamp_literal(period.end))
        if period.end
        else ledger
    )
    return entries.groupBy("account", day).agg(F.sum("value").alias("net_flow"))


def compact_ledger(ledger: DataFrame, period: Period, as_of: datetime) -> DataFrame:
    """Aggregate the ledger to daily entries, preserving balances at `as_of` and on earlier days of `period`."""
    flows = daily_flows(
        ledger.filter(F.col("block_timestamp") <= timestamp_literal(as_of)),
        Period(period.first),
    )
    return flows.select(
        "account",
        F.col("net_flow").alias("value"),
        start_of_day("day").alias("block_timestamp"),
    )


def balance_intervals(flows: DataFrame, period: Period) -> DataFrame:
    """Add the running ``balance`` to `flows`, valid from ``day`` (inclusive) to ``next_day`` (exclusive)."""
    account_window = Window.partitionBy("account").orderBy("day")
    return flows.withColumns(
        {
            "balance": F.sum("net_flow").over(
                account_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "next_day": F.coalesce(
                F.lead("day").over(account_window), F.lit(period.end)
            ),
        }
    )


def explode_to_days(intervals: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each interval into one row per day, with ``day, account, balance`` and `extra_cols`."""
    # A sequence of integers is several times cheaper than a sequence of dates.
    exploded = intervals.withColumn(
        "number", F.expr("explode(sequence(unix_date(day), unix_date(next_day) - 1))")
    )
    return exploded.selectExpr(
        "date_from_unix_date(number) AS day", "account", "balance", *extra_cols
    )


def daily_balances(ledger: DataFrame, period: Period) -> DataFrame:
    """Return every known account's end-of-day balance for each day of `period`, including inactive days."""
    return explode_to_days(balance_intervals(daily_flows(ledger, period), period))


def daily_supply(flows: DataFrame, period: Period) -> DataFrame:
    """Return the sum of all balances, including negative ones, for each day since the first flow."""
    total_flows = flows.groupBy("day").agg(
        F.sum("net_flow").alias("net_flow"), F.lit("").alias("account")
    )
    return explode_to_days(balance_intervals(total_flows, period)).selectExpr(
        "day", "balance AS supply"
    )


def significant_holders(
    flows: DataFrame, period: Period, denominator: int = SIGNIFICANCE_DENOMINATOR
) -> DataFrame:
    """Return the daily balances that are at least ``1 / denominator`` of that day's ``supply``.

    Exploding every account over years of days would produce far more rows than the chain has. An interval is
    therefore exploded only if it is significant against the supply closest to zero on or after its first day.
    """
    future_window = Window.orderBy(F.desc("day"))
    # One row per calendar day, which bounds the size of both the window and the broadcast.
    supplies = F.broadcast(
        daily_supply(flows, period).withColumns(
            {
                "least_surplus": F.expr("min(IF(supply > 0, supply, NULL))").over(
                    future_window
                ),
                "least_deficit": F.expr("max(IF(supply < 0, supply, NULL))").over(
                    future_window
                ),
            }
        )
    )
    intervals = balance_intervals(flows, period).join(supplies, "day")
    candidates = intervals.filter(
        _is_significant("least_surplus", denominator)
        | _is_significant("least_deficit", denominator)
    )
    holders = (
        explode_to_days(candidates)
        .join(supplies, "day")
        .filter(_is_significant("supply", denominator))
    )
    return holders.select("day", "account", "balance", "supply")


def _is_significant(supply_col: str, denominator: int) -> Column:
    """Test ``balance / supply >= 1 / denominator`` exactly. A product that overflows exceeds any supply."""
    scaled_balance = f"try_multiply(balance, {denominator})"
    return F.expr(f"""CASE
        WHEN {supply_col} > 0 AND balance > 0 THEN coalesce({scaled_balance} >= {supply_col}, true)
        WHEN {supply_col} < 0 AND balance < 0 THEN coalesce({scaled_balance} <= {supply_col}, true)
        ELSE false
    END""")


def deterministic_sample(intervals: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` balances per day (all, if there are no more) and add the day's ``holders`` count.

    An account's ``slot`` is derived from the MD5 hash of its name, so the same accounts are sampled
    across days and runs, and a smaller sample is a subset of a larger one.
    """
    # One row per calendar day, which bounds the size of the broadcast.
    holder_counts = F.broadcast(
        explode_to_days(intervals).groupBy("day").agg(F.count("*").alias("holders"))
    )
    # Make the slot non-nullable, or the optimizer would push a null check below the shuffle and cause a second scan.
    slot = F.expr(
        f"coalesce(CAST(conv(left(md5(account), 15), 16, 10) AS bigint) % {_SAMPLE_BUCKETS}, 0)"
    )
    daily_rows = explode_to_days(intervals.withColumn("slot", slot), "slot")
    return daily_rows.join(holder_counts, "day").filter(in_sample(F.lit(sample_size)))


def in_sample(sample_size: Column) -> Column:
    """Test whether a row of `deterministic_sample` also belongs to a smaller sample of `sample_size`."""
    return (
        F.col("slot") * F.col("holders") <= sample_size.cast("bigint") * _SAMPLE_BUCKETS
    )


def daily_supply_and_negative_accounts(flows: DataFrame) -> DataFrame:
    """Return the end-of-day ``supply_wei`` and number of ``negative_accounts`` for each day with flows.

    The count is a running sum of zero crossings, which avoids exploding balances to one row per day.
    """
    balance = F.sum("net_flow").over(Window.partitionBy("account").orderBy("day"))
    zero_crossing = F.expr(
        "CAST(balance < 0 AS int) - CAST(balance - net_flow < 0 AS int)"
    )
    by_day = flows.withColumn("balance", balance).groupBy("day")
    daily_changes = by_day.agg(
        F.sum("net_flow").alias("net_flow"), F.sum(zero_crossing).alias("crossings")
    )
    cumulative_window = Window.orderBy("day")
    return daily_changes.select(
        "day",
        F.sum("net_flow").over(cumulative_window).alias("supply_wei"),
        F.sum("crossings").over(cumulative_window).alias("negative_accounts"),
    )
