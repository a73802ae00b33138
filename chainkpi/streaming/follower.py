"""Stream landed API responses and publish each message once, regardless of arrival order.

State is stored in tables partitioned by day. A stateful operator would route an entire feed through a single
key, and could only bound its state by dropping late responses.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.operators import feeds
from chainkpi.operators.feeds import POLL_ORDER, Fetcher
from chainkpi.operators.keyed import union_all
from chainkpi.operators.merges import (
    append_new_rows,
    prepare_candidates,
    get_key_bounds,
    plan_insert,
    find_new_rows,
)
from chainkpi.operators.ordered import slice_by_range
from chainkpi.operators.sentiment import POST_KEY, score_post_outcomes
from chainkpi.session import StageFn, run_concurrently, staging
from chainkpi.sources import tables
from chainkpi.sources.broker import publish
from chainkpi.sources.tables import ARRIVAL_COL, Table
from chainkpi.sources.warehouse import Warehouse
from chainkpi.streaming.jobs import Batch, StreamJob

_PUBLISHED_MESSAGES = tables.message_id_table("published_messages")
_FIRST_POSTS = Table(
    "first_posts", "msg_id bigint, coin string", POST_KEY, keeps_payload=False
)
# State tables holding every successful poll of the feeds that publish only changes.
_POLL_SCHEMA = "fetched_at timestamp, seq bigint"
_POLL_TABLES = {
    feeds.ETH_HEAD_FETCHER: Table(
        "head_polls",
        f"{_POLL_SCHEMA}, {tables.ETH_BLOCKS.schema}",
        POLL_ORDER,
        tracks_arrival=False,
    ),
    feeds.GAS_FETCHER: Table(
        "gas_polls",
        f"{_POLL_SCHEMA}, {tables.GAS.schema}",
        POLL_ORDER,
        tracks_arrival=False,
    ),
}


def build_feed_follower(
    responses_df: DataFrame,
    fetchers: Sequence[Fetcher],
    outbox: str,
    state: Warehouse,
    lexicon_df: DataFrame | None = None,
) -> StreamJob:
    """Build the job that parses the `responses_df` stream with `fetchers` and publishes the resulting messages.

    `lexicon_df` is required to score posts. Followers of different feeds can share `state` if they also share
    the `outbox`; each has its own checkpoint.

    A late poll is ordered among the stored polls, which can turn the following poll into a change. If a post's
    original version arrives after an edited one, it is also published and replaces the edit in the warehouse.
    """
    state_tables = [_PUBLISHED_MESSAGES, _FIRST_POSTS, *_POLL_TABLES.values()]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        deferred_writes: list[Callable[[], None]] = []

        def build_messages(fetcher: Fetcher) -> DataFrame:
            outcomes_df = fetcher.outcomes(batch_df)
            if fetcher.changes_in:
                outcomes_df = _detect_changes(state, fetcher, stage(outcomes_df), stage)
            if fetcher is feeds.POSTS_FETCHER:
                outcomes_df, write_state = _deduplicate_posts(
                    state, score_post_outcomes(outcomes_df, lexicon_df), stage
                )
                deferred_writes.append(write_state)
            return stage(feeds.outcomes_to_messages(outcomes_df, fetcher.topic))

        with staging() as stage, state.writing(*state_tables):
            batch_df = (
                stage(batch_df, split_by="feed") if len(fetchers) > 1 else batch_df
            )
            (batch_feeds,) = batch_df.agg(F.collect_set("feed")).first()
            if active_fetchers := [
                fetcher for fetcher in fetchers if set(fetcher.feeds) & set(batch_feeds)
            ]:
                messages_df = union_all(
                    run_concurrently(state.spark, build_messages, active_fetchers)
                )
                new_messages_df = stage(
                    find_new_rows(state, _PUBLISHED_MESSAGES, messages_df, stage)
                )
                publish(new_messages_df, outbox, batch.name)
                run_concurrently(
                    state.spark,
                    call,
                    [
                        lambda: state.append(_PUBLISHED_MESSAGES, new_messages_df),
                        *deferred_writes,
                    ],
                )

    checkpoint = f"{state.root}/_checkpoints/{'-'.join(sorted(fetcher.name for fetcher in fetchers))}"
    return StreamJob(
        feeds.filter_by_fetchers(responses_df, fetchers), process_batch, checkpoint
    )


def read_current_changes(state: Warehouse, fetcher: Fetcher) -> DataFrame:
    """Return the stored polls that currently count as changes.

    A poll that became a duplicate after a late arrival is excluded, but its published message is not retracted.
    """
    polls_df = slice_by_range(
        _polls_to_outcomes(state.read(_POLL_TABLES[fetcher])), POLL_ORDER
    )
    return feeds.filter_successful(
        feeds.drop_consecutive_duplicates(polls_df, fetcher.changes_in)
    )


def _detect_changes(
    state: Warehouse, fetcher: Fetcher, outcomes_df: DataFrame, stage: StageFn
) -> DataFrame:
    """Store the successful polls in `outcomes_df`. Return the failures and the changes at or adjacent to those polls."""
    table = _POLL_TABLES[fetcher]
    polls_df = outcomes_df.filter("failure IS NULL")
    failures_df = outcomes_df.filter("failure IS NOT NULL")
    batch_partitions, min_micros, max_micros, _ = get_key_bounds(table, polls_df)
    if not batch_partitions:
        return failures_df
    append_new_rows(state, table, polls_df, stage)
    adjacent_partitions = list(pairwise(state.partitions(table)))
    affected_partitions = {
        *batch_partitions,
        *(
            later
            for earlier, later in adjacent_partitions
            if earlier in batch_partitions
        ),
    }
    stored_df = state.stored_rows(
        table,
        affected_partitions
        | {
            earlier
            for earlier, later in adjacent_partitions
            if later in batch_partitions
        },
    )
    fetched_micros = F.unix_micros("fetched_at")
    prev_micros, next_micros = stored_df.agg(
        F.max(F.when(fetched_micros < min_micros, fetched_micros)),
        F.min(F.when(fetched_micros > max_micros, fetched_micros)),
    ).first()
    bounds = (
        F.timestamp_micros(F.coalesce(F.lit(bound), F.lit(fallback)))
        for bound, fallback in ((prev_micros, min_micros), (next_micros, max_micros))
    )
    polls_in_range_df = slice_by_range(
        _polls_to_outcomes(stored_df.filter(F.col("fetched_at").between(*bounds))),
        POLL_ORDER,
        stage,
    )
    changes_df = feeds.drop_consecutive_duplicates(
        polls_in_range_df, fetcher.changes_in
    )
    return changes_df.filter(
        (fetched_micros >= min_micros)
        & F.expr(table.partition).isin(*affected_partitions)
    ).unionByName(failures_df)


def _polls_to_outcomes(polls_df: DataFrame) -> DataFrame:
    return polls_df.selectExpr(
        "*", "0 AS entry_no", "CAST(NULL AS struct<type:int,text:string>) AS failure"
    )


def _deduplicate_posts(
    state: Warehouse, outcomes_df: DataFrame, stage: StageFn
) -> tuple[DataFrame, Callable[[], None]]:
    """Return the failures plus each post that is the earliest version seen so far, and a callback to save those posts."""
    arrival = F.struct(
        F.col("fetched_at").alias("ingest_ts"),
        *feeds.message_id_columns(),
        F.lit("").alias("topic"),
    )
    candidates_df = stage(
        prepare_candidates(_FIRST_POSTS, outcomes_df.withColumn(ARRIVAL_COL, arrival))
    )
    insert_plan = plan_insert(
        state, [_FIRST_POSTS], candidates_df.filter("failure IS NULL"), stage
    )
    new_posts_df = insert_plan.added.select(*outcomes_df.columns)
    return (
        new_posts_df.unionByName(
            candidates_df.filter("failure IS NOT NULL").select(*outcomes_df.columns)
        ),
        insert_plan.write,
    )
