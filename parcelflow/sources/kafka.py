"""Kafka source and sink for the message bus. Both require Spark's ``spark-sql-kafka`` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from parcelflow.functions.columns import look_up
from parcelflow.operators.skew import build_skew_aware_window
from parcelflow.sources.schemas import TOPICS


@dataclass(frozen=True)
class KafkaBus:
    """Kafka connector for the bus. ``topic_names`` maps 'order', 'shipping' and 'tracking' to broker topic names."""

    bootstrap_servers: str
    topic_names: Mapping[str, str] = field(
        default_factory=lambda: {topic: topic for topic in TOPICS}
    )

    def read_events(self, spark: SparkSession, **options: str) -> DataFrame:
        """Stream all three topics from their earliest offsets, converting the records with ``to_messages``."""
        default_options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(self.topic_names.values()),
            "startingOffsets": "earliest",
        }
        return self.to_messages(
            spark.readStream.format("kafka").options(**default_options | options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish outgoing messages with at-least-once delivery."""
        writer = self.to_records(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.bootstrap_servers).save()

    def to_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to bus messages, with ``partition`` and ``offset`` instead of a sequence number."""
        topic = look_up(
            "topic",
            {broker_topic: topic for topic, broker_topic in self.topic_names.items()},
        )
        return records.select(
            expr(
                "timestampadd(MICROSECOND, unix_micros(timestamp), TIMESTAMP_NTZ '1970-01-01') AS received_at"
            ),
            topic.alias("topic"),
            expr("make_valid_utf8(cast(key AS string)) AS msg_key"),
            expr("make_valid_utf8(cast(value AS string)) AS payload"),
            "partition",
            "offset",
        )

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert outgoing messages to Kafka records, keyed by waybill so a waybill's messages share a partition."""
        topic = look_up("topic", self.topic_names)
        return messages.select(
            topic.alias("topic"),
            col("msg_key").alias("key"),
            col("payload").alias("value"),
        )


def with_arrival_order(messages: DataFrame) -> DataFrame:
    """Add ``place``, each message's 1-based position in a total order across all topics and partitions.

    Offset order is always preserved within a partition. Kafka has no ordering across partitions, so they are merged
    by timestamp, using each partition's running maximum to handle out-of-order timestamps.
    """
    timed_df = (
        build_skew_aware_window(messages, ["topic", "partition"], ["offset"])
        .running_max("clock", "received_at")
        .rows
    )
    return (
        build_skew_aware_window(timed_df, [], ["clock", "topic", "partition", "offset"])
        .numbered("place")
        .rows.drop("clock")
    )
