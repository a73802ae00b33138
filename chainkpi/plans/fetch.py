"""Fetch jobs that convert landed API responses into JSON messages.

Each job publishes its parsed records and failures to the `outbox` directory and returns the parsed records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkpi.operators import feeds, sentiment
from chainkpi.operators.feeds import Fetcher
from chainkpi.operators.keyed import union_all
from chainkpi.operators.ordered import slice_by_range
from chainkpi.operators.sentiment import POST_KEY, LexiconRules
from chainkpi.plans.shared import ensure_outbox, open_warehouse, read_lookup
from chainkpi.session import materialize
from chainkpi.sources import topics
from chainkpi.sources.broker import publish, read_messages
from chainkpi.sources.inputs import read_input, stream_input
from chainkpi.sources.tables import LEXICON
from chainkpi.sources.topics import Topic
from chainkpi.sources.warehouse import Warehouse
from chainkpi.streaming.follower import read_current_changes, build_feed_follower


def fetch_coin_quotes(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Publish USD quotes for BTC, ETH and REN."""
    quotes_df = _fetch_and_publish(spark, data_dir, feeds.COIN_QUOTES_FETCHER, outbox)
    return quotes_df.select(
        "seq", "coin", "ts", "price", "market_cap", "volume_24h", "change_24h"
    )


def fetch_exchange_prices(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Publish the prices of BTC and ETH on five exchanges."""
    prices_df = _fetch_and_publish(
        spark, data_dir, feeds.EXCHANGE_PRICES_FETCHER, outbox
    )
    return prices_df.select("seq", "coin", "stock_market", "ts", "price")


def fetch_btc_network_stats(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Publish Bitcoin's block time, difficulty, volume and miners' revenue."""
    stats_df = _fetch_and_publish(spark, data_dir, feeds.BTC_STATS_FETCHER, outbox)
    return stats_df.select("seq", *topics.BTC_BLOCKS.columns)


def fetch_eth_head_blocks(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Publish a summary of the latest Ethereum block whenever the block number changes."""
    return _fetch_and_publish(spark, data_dir, feeds.ETH_HEAD_FETCHER, outbox).select(
        "seq", *topics.ETH_BLOCKS.columns
    )


def fetch_gas_quotes_stream(
    spark: SparkSession,
    data_dir: str,
    outbox: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Stream the gas polls and publish a quote whenever the block number changes.

    A rerun with the same `state_dir` compares new polls with earlier ones in poll order, however late they arrive.
    """
    state_store = _run_fetch_stream(
        spark, data_dir, [feeds.GAS_FETCHER], ensure_outbox(spark, outbox), state_dir
    )
    return read_current_changes(state_store, feeds.GAS_FETCHER).select(
        "seq", *topics.GAS.columns
    )


def fetch_token_metrics(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Publish the holder count, supply, price and volume of each Ethereum token that has a price."""
    tokens_df = _fetch_and_publish(spark, data_dir, feeds.TOKENS_FETCHER, outbox)
    return tokens_df.select("seq", "entry_no", *topics.TOKENS.columns)


def fetch_btc_node_census(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Publish each snapshot of Bitcoin nodes by country, and return one row per country."""
    return _explode_countries(
        _fetch_and_publish(spark, data_dir, feeds.BTC_NODES_FETCHER, outbox)
    )


def fetch_eth_node_census(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Publish each snapshot of Ethereum nodes by country, and return one row per country."""
    return _explode_countries(
        _fetch_and_publish(spark, data_dir, feeds.ETH_NODES_FETCHER, outbox)
    )


def fetch_social_sentiment(
    spark: SparkSession,
    data_dir: str,
    outbox: str | None = None,
    rules: LexiconRules = LexiconRules(),
) -> DataFrame:
    """Publish the sentiment of each social post once per coin. The post text is not published."""
    raw_outcomes_df = feeds.POSTS_FETCHER.outcomes(_read_responses(spark, data_dir))
    scored_df = sentiment.score_post_outcomes(
        raw_outcomes_df, read_lookup(spark, data_dir, LEXICON), rules
    )
    posts_df = _publish_outcomes(scored_df, topics.NEWS, outbox)
    return posts_df.select(
        *POST_KEY, "ts", "sentiment", "sentiment_score", "weighted_score"
    )


def fetch_btc_richest_account(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Publish the richest Bitcoin account from each landed rich-list page."""
    accounts_df = _fetch_and_publish(spark, data_dir, feeds.RICH_LIST_FETCHER, outbox)
    return accounts_df.select("seq", *topics.RICH_ACCOUNTS.columns)


def fetch_error_events(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Publish only the failures from all feeds, and return the failure count per response."""
    # Partition by feed first so the responses are scanned once instead of once per normaliser.
    responses_df = materialize(
        feeds.filter_by_fetchers(_read_responses(spark, data_dir)), split_by="feed"
    )
    failure_dfs = [
        feeds.failures(fetcher.outcomes(responses_df), fetcher.topic)
        for fetcher in feeds.FETCHERS
    ]
    failures_df = materialize(union_all(failure_dfs).distinct())
    publish(feeds.failures_to_messages(failures_df), ensure_outbox(spark, outbox))
    return failures_df.groupBy("seq", F.col("api").alias("topic"), "ts").agg(
        F.count("*").alias("failures")
    )


def fetch_all_feeds(
    spark: SparkSession,
    data_dir: str,
    outbox: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Stream all ten feeds into one outbox in a single query, and return the message count per topic.

    A rerun with the same `state_dir` reads only the responses that have landed since the previous run.
    """
    outbox = ensure_outbox(spark, outbox)
    _run_fetch_stream(spark, data_dir, feeds.FETCHERS, outbox, state_dir)
    return (
        read_messages(spark, outbox)
        .groupBy("topic")
        .agg(F.count("*").alias("messages"))
    )


def post_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's text as used for scoring, without links, mentions, digits or symbols."""
    return read_posts(spark, data_dir).select(*POST_KEY, "clean_text")


def post_lexicon_score(
    spark: SparkSession,
    data_dir: str,
    lexicon: DataFrame | None = None,
    rules: LexiconRules = LexiconRules(),
) -> DataFrame:
    """Return each post's lexicon score, from -1 to 1, and its number of matched sentiment words."""
    lexicon = read_lookup(spark, data_dir, LEXICON) if lexicon is None else lexicon
    return sentiment.compute_lexicon_scores(
        post_clean_text(spark, data_dir), lexicon, rules
    )


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.deduplicate_posts(
        feeds.filter_successful(
            feeds.POSTS_FETCHER.outcomes(_read_responses(spark, data_dir))
        )
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_responses")


def _fetch_and_publish(
    spark: SparkSession, data_dir: str, fetcher: Fetcher, outbox: str | None
) -> DataFrame:
    outcomes_df = fetcher.outcomes(_read_responses(spark, data_dir))
    if fetcher.changes_in:
        outcomes_df = feeds.drop_consecutive_duplicates(
            slice_by_range(outcomes_df, feeds.POLL_ORDER), fetcher.changes_in
        )
    return _publish_outcomes(outcomes_df, fetcher.topic, outbox)


def _run_fetch_stream(
    spark: SparkSession,
    data_dir: str,
    fetchers: Sequence[Fetcher],
    outbox: str,
    state_dir: str | None,
) -> Warehouse:
    """Process all available responses as a stream, and return the feed follower's state store."""
    state_store = open_warehouse(spark, data_dir, state_dir)
    lexicon = (
        read_lookup(spark, data_dir, LEXICON)
        if feeds.POSTS_FETCHER in fetchers
        else None
    )
    build_feed_follower(
        stream_input(spark, data_dir, "api_responses"),
        fetchers,
        outbox,
        state_store,
        lexicon,
    ).drain()
    return state_store


def _publish_outcomes(
    outcomes_df: DataFrame, topic: Topic, outbox: str | None
) -> DataFrame:
    """Publish all outcomes and return the successful ones, materializing first so bodies are parsed only once."""
    outcomes_df = materialize(outcomes_df)
    publish(
        feeds.outcomes_to_messages(outcomes_df, topic),
        ensure_outbox(outcomes_df.sparkSession, outbox),
    )
    return feeds.filter_successful(outcomes_df)


def _explode_countries(snapshots_df: DataFrame) -> DataFrame:
    countries_df = snapshots_df.select(
        "*", F.explode("countries").alias("country", "nodes")
    )
    return countries_df.select("seq", "country", "ts", "nodes", "node_count")
