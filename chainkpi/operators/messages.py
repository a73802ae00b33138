"""Encode rows as JSON messages, decode them, and route messages by topic."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.functions.json_fields import parse_object
from chainkpi.functions.times import truncate_to_second
from chainkpi.sources.tables import ARRIVAL_COL
from chainkpi.sources.topics import ROUTED_TOPICS, SUBSCRIBE_PATTERN, Topic

MESSAGE_ID_COLUMNS = ("topic", "shard", "log_offset")


def payload(topic: Topic, **overrides: str) -> Column:
    """Build the JSON payload for a `topic` message, including null fields.

    Each field is read from its own column, unless `overrides` maps that column to a SQL expression.
    """
    struct_args = ", ".join(
        f"'{field.name}', {field.kind.encoded.format(overrides.get(field.column, field.column))}"
        for field in topic.fields
    )
    return F.to_json(
        F.expr(f"named_struct({struct_args})"), {"ignoreNullFields": "false"}
    )


def encode(
    df: DataFrame, topic: Topic, *, shard: Column, log_offset: Column, sent_at: Column
) -> DataFrame:
    """Encode each row as a `topic` message. `shard` and `log_offset` must uniquely identify it within the topic."""
    return df.select(
        F.lit(topic.name).alias("topic"),
        shard.cast("int").alias("shard"),
        log_offset.cast("bigint").alias("log_offset"),
        sent_at.alias("ingest_ts"),
        payload(topic).alias("payload"),
    )


def decode(messages: DataFrame, topic: Topic) -> DataFrame:
    """Parse the messages of `topic` into its columns, plus ``arrival``, ``payload`` and ``well_formed``.

    ``ts`` is truncated to whole seconds. A missing, null or zero timestamp falls back to the ingestion time.
    """
    topic_messages = messages.filter(f"topic = '{topic.name}'").selectExpr(
        f"struct(ingest_ts, shard, log_offset, topic) AS {ARRIVAL_COL}", "payload"
    )
    if not topic.fields:
        return topic_messages.selectExpr("*", "payload IS NOT NULL AS well_formed")
    decoded_df = parse_object(topic_messages, "payload", topic.fields)
    if "ts" not in topic.columns:
        return decoded_df
    event_time = F.expr(f"IF(unix_micros(ts) > 0, ts, {ARRIVAL_COL}.ingest_ts)")
    return decoded_df.withColumn("ts", truncate_to_second(event_time))


def filter_by_topics(messages: DataFrame, topics: Iterable[Topic]) -> DataFrame:
    return messages.filter(
        F.col("topic").isin(sorted({topic.name for topic in topics}))
    )


def filter_subscribed(messages: DataFrame) -> DataFrame:
    """Return the messages that match the processor's subscription, whether or not it loads them."""
    return messages.filter(F.col("topic").rlike(SUBSCRIBE_PATTERN))


def layer_for_topic(topic_col: str) -> Column:
    """Map the topic name in `topic_col` to its layer by exact match, defaulting to ``ignored``."""
    when_clauses = " ".join(
        f"WHEN '{topic.name}' THEN '{topic.layer}'" for topic in ROUTED_TOPICS
    )
    return F.expr(f"CASE {topic_col} {when_clauses} ELSE 'ignored' END")
