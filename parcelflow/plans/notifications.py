"""Notification service batch jobs: the send log, retries and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import notifications, reports
from parcelflow.operators.messages import decode_events, normalize_events
from parcelflow.operators.shipments import fact_notification
from parcelflow.plans.outgoing import publish_messages
from parcelflow.sources.files import materialize
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import WriteMode, Store, Table

NOTIFICATION_LOG = Table(
    "notification_log",
    WriteMode.APPEND,
    ("attempt_id",),
    """attempt_id bigint, user_id string, awb string, channel string, event_type string, subject string,
    body string, success boolean, created_at timestamp_ntz""",
)
UNLOGGED_ATTEMPTS = Table(
    "unlogged_attempts",
    WriteMode.APPEND,
    ("attempt_id",),
    f"{NOTIFICATION_LOG.columns}, reject_reason string",
)
RETRIES = Table(
    "retries",
    WriteMode.REPLACE,
    ("event_id",),
    """event_id string, attempts bigint, last_attempt_at timestamp_ntz, last_error string, state string,
    next_retry_at timestamp_ntz""",
)
DEAD_LETTERS = Table("dead_letters", WriteMode.REPLACE, RETRIES.key, RETRIES.columns)
REDRIVE_OUTCOMES = Table(
    "redrive_outcomes",
    WriteMode.REPLACE,
    ("event_id",),
    "event_id string, attempts bigint, outcome string, seq bigint, topic string, msg_key string, payload string",
)
RESENT_MESSAGES = Table(
    "outgoing/resent",
    WriteMode.APPEND,
    ("event_id",),
    "event_id string, topic string, msg_key string, payload string",
)


def notification_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each new email and push attempt to the stored log, with its message and the provider's response.

    Attempts on other channels, or for an event without a valid message, are quarantined. The latter are
    logged by a later run if their message has arrived by then.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    with store.load() as load:
        validated = load.stage(
            _validate_attempts(
                tables, store.unseen(NOTIFICATION_LOG, tables.send_attempts)
            )
        )
        load.write_all(
            {
                NOTIFICATION_LOG: validated.where("reject_reason IS NULL"),
                UNLOGGED_ATTEMPTS: store.unseen(
                    UNLOGGED_ATTEMPTS, validated.where("reject_reason IS NOT NULL")
                ),
            }
        )
    return store.read(NOTIFICATION_LOG).drop("subject", "body")


def recent_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent logged send attempts."""
    return notifications.get_recent_notifications(
        _get_logged_attempts(OperationalTables(spark, data_dir))
    )


def notification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse's assumed notification success with the send log, by channel and event type."""
    tables = OperationalTables(spark, data_dir)
    notification_facts = fact_notification(normalize_events(tables.messages))
    return reports.notification_report(
        warehouse=notification_facts, send_log=_get_logged_attempts(tables)
    )


def _validate_attempts(tables: OperationalTables, attempts: DataFrame) -> DataFrame:
    return notifications.build_notification_log(
        attempts, decode_events(tables.messages)
    )


def _get_logged_attempts(tables: OperationalTables) -> DataFrame:
    valid_attempts = _validate_attempts(tables, tables.send_attempts).where(
        "reject_reason IS NULL"
    )
    return valid_attempts.select(*NOTIFICATION_LOG.schema.names).drop("subject", "body")


def approx_notification_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and waybills that each account for at least 0.5% of all notifications."""
    outbox = notifications.get_accepted_notifications(
        decode_events(OperationalTables(spark, data_dir).messages)
    )
    return notifications.detect_notification_floods(outbox)


def dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Schedule retries for events that failed to send, or dead-letter them after five attempts."""
    store = Store(spark, output_dir)
    with store.load() as load:
        failures = load.stage(
            notifications.dead_letters(OperationalTables(spark, data_dir).send_attempts)
        )
        load.write_all(
            {
                RETRIES: failures.where("state = 'retry'"),
                DEAD_LETTERS: failures.where("state = 'dead'"),
            }
        )
    return store.read(RETRIES).union(store.read(DEAD_LETTERS))


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish each dead-lettered event to its original topic once, for reprocessing after an outage."""
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    dead_events = materialize(
        notifications.dead_letters(tables.send_attempts).where("state = 'dead'")
    )
    with store.load() as load:
        outcomes = load.write(
            REDRIVE_OUTCOMES,
            notifications.redrive_dead_letters(
                dead_events, decode_events(tables.messages)
            ),
        )
        publish_messages(load, RESENT_MESSAGES, outcomes.where("outcome = 'resent'"))
    return outcomes
