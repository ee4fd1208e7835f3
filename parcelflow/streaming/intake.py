"""Streaming ingestion of bus messages into a raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.schemas import TOPICS
from parcelflow.sources.store import Load, WriteMode, Store, Table
from parcelflow.streaming.consumer import Feed, run_stream
from parcelflow.streaming.feeds import ReplayFeed

RAW_MESSAGES = Table(
    "raw_messages",
    WriteMode.APPEND,
    ("seq",),
    """seq bigint, topic string, received_at timestamp_ntz, msg_key string, payload string, batch_id bigint,
    batch_limit bigint""",
)


def stream_bounded_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = ReplayFeed(min_batches=1),
) -> DataFrame:
    """Ingest the backlog of the three topics in bounded batches, writing each message exactly once, unmodified.

    ``batch_limit`` is the feed's ``rows_per_batch``. The limit delays messages but never drops them. ``batch_id``
    increases with each batch.
    """
    if not feed.rows_per_batch:
        raise ValueError("a bounded intake needs a feed with rows_per_batch")

    def write_raw_messages(load: Load, messages: DataFrame) -> None:
        batch_columns = {
            "batch_id": lit(load.number),
            "batch_limit": lit(feed.rows_per_batch),
        }
        load.write(
            RAW_MESSAGES,
            messages.where(col("topic").isin(*TOPICS)).withColumns(batch_columns),
        )

    store = Store(spark, output_dir)
    run_stream(
        "bounded_intake",
        feed,
        OperationalTables(spark, data_dir),
        "bus_messages",
        store,
        write_raw_messages,
    )
    return store.read(RAW_MESSAGES)
