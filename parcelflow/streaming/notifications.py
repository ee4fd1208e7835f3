"""Streams that turn bus messages into customer notifications. They write to an outbox and do not send anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.text import blank_as_null
from parcelflow.operators import notifications
from parcelflow.operators.messages import decode_events
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import Load, WriteMode, Store, Table
from parcelflow.streaming.consumer import Feed, run_stream
from parcelflow.streaming.feeds import FileFeed, ReplayFeed
from parcelflow.streaming.monitoring import read_stream_state
from parcelflow.streaming.state import BATCH_TIME, union_with_state, split_state

OUTBOX = Table(
    "outbox",
    WriteMode.APPEND,
    ("seq",),
    """seq bigint, event_id string, event_type string, user_id string, awb string, channel string,
    subject string, body string""",
)
REJECTED_MESSAGES = Table(
    "rejected_messages",
    WriteMode.APPEND,
    ("seq",),
    "seq bigint, topic string, received_at timestamp_ntz, reject_reason string, payload string",
)
THROTTLED_OUTBOX = Table(
    "throttled_outbox",
    WriteMode.APPEND,
    ("seq",),
    f"{OUTBOX.columns}, hour_start timestamp_ntz",
)
SUPPRESSED_MESSAGES = Table(
    "suppressed_messages",
    WriteMode.APPEND,
    ("seq",),
    "seq bigint, user_id string, awb string, channel string, hour_start timestamp_ntz",
)
# Messages that were emitted, then superseded by a late-arriving message with a lower sequence number.
OUT_OF_ORDER_MESSAGES = Table(
    "overtaken_messages", WriteMode.APPEND, ("seq",), "seq bigint"
)
UNIQUE_MESSAGES = Table(
    "unique_messages",
    WriteMode.APPEND,
    ("seq",),
    "seq bigint, topic string, event_id string, received_at timestamp_ntz, payload string",
)


def notification_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = FileFeed(),
) -> DataFrame:
    """Validate each event from the three topics and render it as a notification for the appropriate channel."""

    def route_notifications(load: Load, messages: DataFrame) -> None:
        rendered = notifications.render_notifications(decode_events(messages)).persist()
        try:
            load.write(OUTBOX, rendered.where("reject_reason IS NULL"))
            load.write(REJECTED_MESSAGES, rendered.where("reject_reason IS NOT NULL"))
        finally:
            rendered.unpersist()

    store = Store(spark, output_dir)
    run_stream(
        "notification_service",
        feed,
        OperationalTables(spark, data_dir),
        "bus_messages",
        store,
        route_notifications,
    )
    rejected = store.read(REJECTED_MESSAGES).select("seq", "reject_reason")
    return store.read(OUTBOX).unionByName(rejected, allowMissingColumns=True)


def stream_notification_throttle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = ReplayFeed(),
) -> DataFrame:
    """Write each user's first five notifications per hour to the outbox, and record the rest as suppressed.

    The state is one counter per user and hour. If one of the first five arrives late, the message it supersedes is
    recorded in ``OUT_OF_ORDER_MESSAGES`` and counts as suppressed from then on.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    run_stream(
        "notification_throttle",
        feed,
        tables,
        "bus_messages",
        store,
        _throttle_batch,
        _with_hourly_totals,
    )
    suppressed = store.read(SUPPRESSED_MESSAGES)
    superseded = store.read(OUT_OF_ORDER_MESSAGES)
    emitted = store.read(THROTTLED_OUTBOX).join(
        superseded.selectExpr("seq", "true AS overtaken"), "seq", "left"
    )
    flagged = emitted.selectExpr(
        *suppressed.columns, "overtaken IS NOT NULL AS suppressed"
    )
    return flagged.union(suppressed.selectExpr("*", "true"))


def _with_hourly_totals(messages: DataFrame) -> DataFrame:
    accepted = notifications.with_hour_start(
        notifications.get_accepted_notifications(decode_events(messages))
    )
    return union_with_state(
        accepted.select(*THROTTLED_OUTBOX.schema.names),
        lambda df: df.groupBy("user_id", "hour_start").agg(
            *alias_columns(messages="count(*)")
        ),
    )


def _throttle_batch(load: Load, output: DataFrame) -> None:
    store, (incoming, hourly_totals) = load.store, split_state(load, output)
    # Unless the batch arrived late, file statistics prune all previously emitted messages.
    after_batch_start = col("seq") > incoming.select(F.min("seq")).scalar()
    emitted = store.read(
        THROTTLED_OUTBOX, hourly_totals.drop("messages"), after_batch_start
    )
    emitted_candidates = emitted.join(
        store.read(OUT_OF_ORDER_MESSAGES, where=after_batch_start), "seq", "left_anti"
    )
    allowed = load.stage(
        notifications.throttle_batch(incoming, hourly_totals, emitted_candidates)
    )
    load.write_all(
        {
            THROTTLED_OUTBOX: incoming.join(allowed, "seq", "left_semi"),
            SUPPRESSED_MESSAGES: incoming.join(allowed, "seq", "left_anti"),
            OUT_OF_ORDER_MESSAGES: emitted_candidates.join(allowed, "seq", "left_anti"),
        }
    )


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = ReplayFeed(),
) -> DataFrame:
    """Deduplicate messages by event ID, keeping the first no matter how much later its duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, and duplicates can differ in content. If the
    first message is stored after a duplicate was emitted, it is emitted too. The duplicate is then recorded in
    ``OUT_OF_ORDER_MESSAGES`` and excluded from the result.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    run_stream(
        "event_dedup",
        feed,
        tables,
        "bus_messages",
        store,
        _deduplicate_batch,
        _with_first_arrivals,
    )
    return store.read(UNIQUE_MESSAGES).join(
        store.read(OUT_OF_ORDER_MESSAGES), "seq", "left_anti"
    )


def _with_first_arrivals(messages: DataFrame) -> DataFrame:
    decoded = (
        decode_events(messages)
        .where("NOT malformed")
        .withColumn("event_id", blank_as_null("event_id"))
    )
    return union_with_state(
        decoded.select(*UNIQUE_MESSAGES.schema.names), _aggregate_first_arrivals
    )


def _aggregate_first_arrivals(messages: DataFrame) -> DataFrame:
    """Return each event ID's lowest sequence number and whether the ID appeared in an earlier batch.

    The state store names fields after their aggregate functions, so only the sequence number uses ``min``.
    """
    arrivals = messages.where("event_id IS NOT NULL").selectExpr(
        "event_id", "seq", f"-{BATCH_TIME} AS age"
    )
    first_arrivals = arrivals.groupBy("event_id").agg(
        *alias_columns(seq="min(seq)", age="max(age)")
    )
    return first_arrivals.selectExpr(
        "event_id", "seq", f"age <> -{BATCH_TIME} AS seen_before"
    )


def _deduplicate_batch(load: Load, output: DataFrame) -> None:
    store, (messages, first_arrivals) = load.store, split_state(load, output)
    deduplicated = messages.join(first_arrivals, "seq", "left_semi").union(
        messages.where("event_id IS NULL")
    )
    late_arrivals = first_arrivals.where("seen_before").join(
        load.write(UNIQUE_MESSAGES, deduplicated), "seq", "left_semi"
    )
    load.create(OUT_OF_ORDER_MESSAGES)
    if not late_arrivals.isEmpty():
        previous_state = read_stream_state(
            store.spark, store.root, batch=load.notes["batch"] - 1
        )
        previous_first_arrivals = previous_state.selectExpr(
            "key.event_id", "value.min AS seq"
        )
        load.write(
            OUT_OF_ORDER_MESSAGES,
            previous_first_arrivals.join(late_arrivals, "event_id", "left_semi"),
        )
