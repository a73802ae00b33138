"""Dashboard views: price summaries, dimension joins and pagination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainkpi.functions.times import utc_day
from chainkpi.operators.joins import lookup_join
from chainkpi.operators.ordered import as_of_join, slice_by_range, with_row_number
from chainkpi.session import materialize
from chainkpi.sources import tables
from chainkpi.sources.tables import Table

MAIN_COINS = ("BTC", "ETH")
GWEI_PER_ETH = 10**9
# Pages that end within this many rows use a top-N query; deeper pages need a full sort.
MAX_TOP_ROWS = 100_000

# `lookup_join` picks a join strategy from current table sizes. Those go stale in a view, so views let Spark choose.
JoinFn = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


@dataclass(frozen=True)
class DimensionLink:
    """A foreign key from a KPI `column` to `dimension`, whose attributes are added as the struct column `name`."""

    column: str
    dimension: Table
    name: str


LINKS = (
    DimensionLink("coin", tables.COINS, "coin_info"),
    DimensionLink("stock_market", tables.EXCHANGES, "exchange_info"),
    DimensionLink("event_name", tables.EVENTS, "event_info"),
    DimensionLink("token", tables.TOKEN_SYMBOLS, "token_info"),
)


def price_spread(exchange_prices: DataFrame) -> DataFrame:
    """Return each coin's minimum, maximum and mean price across exchanges for each poll."""
    return exchange_prices.groupBy("ts", "coin").agg(*price_range_aggregates())


def price_range_aggregates() -> list[Column]:
    return [
        F.min("price").alias("minimum"),
        F.max("price").alias("maximum"),
        F.avg("price").alias("average"),
    ]


def compute_exchange_premiums(exchange_prices: DataFrame) -> DataFrame:
    """Compute each exchange's relative premium over the other exchanges' mean price, per day and coin.

    Only positive prices are used, and only from ``polls`` in which another exchange also has one.
    """
    valid_prices = exchange_prices.filter("price > 0")
    poll_totals = valid_prices.groupBy("ts", "coin").agg(
        F.sum("price").alias("total"), F.count("*").alias("quotes")
    )
    premiums = lookup_join(
        valid_prices, materialize(poll_totals.filter("quotes > 1")), ["ts", "coin"]
    ).selectExpr("*", "try_divide(price * (quotes - 1), total - price) - 1 AS premium")
    return premiums.groupBy(utc_day("ts").alias("day"), "coin", "stock_market").agg(
        F.count("*").alias("polls"),
        F.avg("premium").alias("mean_premium"),
        F.min("premium").alias("lowest_premium"),
        F.max("premium").alias("highest_premium"),
    )


def compute_daily_price(
    prices: DataFrame, coins: Sequence[str] = MAIN_COINS
) -> DataFrame:
    """Return the unweighted daily mean ``price`` of each of `coins`, with the row count as ``stored_rows``."""
    grouped = prices.filter(F.col("coin").isin(*coins)).groupBy(
        "coin", utc_day("ts").alias("day")
    )
    return grouped.agg(F.count("*").alias("stored_rows"), F.avg("price").alias("price"))


def join_blocks_with_gas(
    blocks: DataFrame, gas: DataFrame, join_fn: JoinFn = lookup_join
) -> DataFrame:
    """Inner join Ethereum blocks with their gas quotes."""
    gas_quotes = gas.withColumnRenamed("block_number", "identifier")
    return join_fn(blocks, gas_quotes, ["identifier"]).select(
        *blocks.columns, *tables.GAS.values
    )


def convert_gas_to_usd(
    blocks: DataFrame, gas: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each quoted block's gas price in Gwei, and in USD at the latest ETH price as of the block time."""
    eth_prices = prices.filter("coin = 'ETH' AND price IS NOT NULL").select(
        "ts", "price"
    )
    return join_blocks_with_gas(
        as_of_join(blocks.select("ts", "identifier"), eth_prices, "rate"), gas
    ).selectExpr(
        "ts",
        "identifier",
        "safe_gas_price / 10 AS gas_gwei",
        "rate.ts AS price_ts",
        "rate.price AS eth_usd",
        f"gas_gwei * eth_usd / {GWEI_PER_ETH} AS usd_per_gas",
    )


def build_node_map(
    nodes: DataFrame, countries: DataFrame, join_fn: JoinFn = lookup_join
) -> DataFrame:
    """Join node counts with their country's coordinates, dropping rows with no match in `countries`."""
    geocoded_df = join_fn(
        nodes, countries.withColumnRenamed("iso_code", "country"), ["country"]
    )
    return geocoded_df.select("ts", "coin", "latitude", "longitude", "nodes")


def join_dimensions(
    facts: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Left join each dimension in `LINKS` whose join key is in `facts`. Unmatched keys get a null struct."""
    enriched_df, added_cols = facts, []
    for link in LINKS:
        if link.column in facts.columns:
            key_col = link.dimension.key[0]
            value_cols = link.dimension.values
            dimension_df = read_table(link.dimension).select(
                F.col(key_col).alias(link.column),
                F.struct(*value_cols).alias(link.name),
            )
            enriched_df = lookup_join(enriched_df, dimension_df, [link.column], "left")
            added_cols.append(link.name)
    return enriched_df.select(*facts.columns, *added_cols)


def paginate(
    view: DataFrame,
    condition: Column | str,
    order_by: Sequence[Column | str],
    skip: int,
    size: int,
) -> DataFrame:
    """Return `size` rows of the filtered and sorted `view` at offset `skip`, with ``row_no`` and ``total_count``.

    Pagination is stable only if `order_by` has no ties.
    """
    if skip < 0 or size < 0:
        raise ValueError("skip and size must not be negative")
    filtered_df = view.filter(condition)
    if skip + size <= MAX_TOP_ROWS:
        top_df = filtered_df.orderBy(*order_by).limit(skip + size)
        numbered_df = top_df.withColumn(
            "row_no", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    else:
        numbered_df = with_row_number(
            slice_by_range(filtered_df, order_by), [], order_by, "row_no"
        )
    total_count = filtered_df.agg(F.count("*")).scalar().alias("total_count")
    return numbered_df.filter(F.col("row_no").between(skip + 1, skip + size)).select(
        "row_no", *view.columns, total_count
    )
