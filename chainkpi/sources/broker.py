"""Message transport between jobs, through an outbox directory or Kafka.

A message is a row of ``topic, shard, log_offset, ingest_ts, payload``. The first three columns form its unique key.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from chainkpi.sources.files import HadoopDirectory, make_temp_name
from chainkpi.sources.inputs import FILES_PER_BATCH, SCHEMAS, stream_files
from chainkpi.sources.topics import SUBSCRIBE_PATTERN

MESSAGE_SCHEMA = SCHEMAS["topic_messages"]


def is_published(spark: SparkSession, outbox: str, delivery_id: str) -> bool:
    return HadoopDirectory(spark, outbox).exists(delivery_id)


def publish(messages: DataFrame, outbox: str, delivery_id: str | None = None) -> None:
    """Atomically write `messages` to the `outbox` directory, unless `delivery_id` is already published.

    Derive `delivery_id` from the unit of work being published to make reruns idempotent.
    """
    outbox_dir = HadoopDirectory(messages.sparkSession, outbox)
    delivery_id = delivery_id or uuid.uuid4().hex
    if not outbox_dir.exists(delivery_id):
        temp_name = make_temp_name()
        messages.write.parquet(f"{outbox_dir.path}/{temp_name}")
        outbox_dir.reveal(temp_name, delivery_id)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages in an outbox or in one of its deliveries."""
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def stream_messages(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream messages from an outbox or a stored message log."""
    return stream_files(spark, path, MESSAGE_SCHEMA, files_per_batch)


def stream_kafka(spark: SparkSession, bootstrap_servers: str) -> DataFrame:
    """Stream messages from the subscribed Kafka topics. Requires the ``spark-sql-kafka`` package."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", f".*{SUBSCRIBE_PATTERN}.*")
        .option("startingOffsets", "earliest")
        .load()
    )
    return from_kafka_records(records)


def publish_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write `messages` to Kafka with at-least-once semantics. Requires the ``spark-sql-kafka`` package."""
    to_kafka_records(messages).write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "topic",
        "partition AS shard",
        "offset AS log_offset",
        "timestamp AS ingest_ts",
        "CAST(value AS string) AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert `messages` to keyless Kafka records; Kafka assigns their partition, offset and timestamp."""
    return messages.selectExpr("topic", "CAST(payload AS binary) AS value")
