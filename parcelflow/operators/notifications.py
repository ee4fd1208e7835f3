"""Customer notifications: validation, rendering, the send log, retries and rate limits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, expr, lit, when

from parcelflow.functions.columns import look_up, alias_columns
from parcelflow.functions.text import null_to_empty
from parcelflow.functions.times import (
    hour_start,
    format_display_time,
    parse_local_timestamp,
)
from parcelflow.operators.repeats import deduplicate_events
from parcelflow.operators.skew import join_skewed

MAX_ATTEMPTS = 5
HOURLY_LIMIT = 5


@dataclass(frozen=True)
class Template:
    """The message for one event type. ``body`` may use ``{awb}``, ``{time}``, ``{location}`` and ``{reason}``."""

    channel: str
    subject: str
    body: str


TEMPLATES = {
    "order.created": Template(
        "push",
        "Order received",
        "Your waybill is {awb}. A courier will call within a day.",
    ),
    "package.picked_up": Template(
        "push", "Parcel collected", "{time}: a courier collected parcel {awb}."
    ),
    "package.in_transit": Template(
        "push", "Parcel on its way", "Last scan of parcel {awb}: {location}"
    ),
    "package.delivered": Template(
        "push", "Parcel delivered", "Parcel {awb} has reached its recipient."
    ),
    "package.delivery_failed": Template(
        "email", "We could not deliver", "Parcel {awb} is still with us: {reason}"
    ),
}

_MESSAGE_COLUMNS = (
    "seq",
    "received_at",
    "event_id",
    "event_type",
    "user_id",
    "awb",
    "channel",
    "subject",
    "body",
)


def validate_notifications(
    decoded: DataFrame, templates: Mapping[str, Template] = TEMPLATES
) -> DataFrame:
    """Add ``reject_reason``, null for a message that can be sent, and the ``local_time`` to display in it.

    This is stricter than the warehouse load: it reads only the current payload schema, and timestamps need a time zone.
    """
    with_local_time = decoded.withColumn(
        "local_time", parse_local_timestamp("occurred_at", strict=True)
    )
    reason = (
        when(
            expr("malformed OR (occurred_at IS NOT NULL AND local_time IS NULL)"),
            "malformed",
        )
        .when(null_to_empty("user_id") == "", "no_user")
        .when(null_to_empty("awb") == "", "no_awb")
        .when(~null_to_empty("event_type").isin(*templates), "unknown_type")
    )
    return with_local_time.withColumns(
        {"reject_reason": reason, "local_time": coalesce("local_time", "received_at")}
    )


def render_notifications(
    decoded: DataFrame, templates: Mapping[str, Template] = TEMPLATES
) -> DataFrame:
    """Render each decoded message as a notification. Rejected rows include their ``reject_reason`` and ``payload``."""
    rendered = _apply_templates(
        validate_notifications(decoded, templates), templates
    ).fillna("", ["event_id"])
    return rendered.selectExpr(
        *_MESSAGE_COLUMNS,
        "topic",
        "reject_reason",
        "if(reject_reason IS NULL, NULL, payload) AS payload",
    )


def _apply_templates(
    validated: DataFrame, templates: Mapping[str, Template]
) -> DataFrame:
    placeholders = {
        "awb": col("awb"),
        "time": format_display_time("local_time"),
        "location": null_to_empty("meta_location"),
        "reason": null_to_empty("meta_reason"),
    }

    def render_body(body: str) -> Column:
        parts = []
        for text, field_name, _, _ in Formatter().parse(body):
            parts += (
                [lit(text), placeholders[field_name]] if field_name else [lit(text)]
            )
        return concat(*parts)

    rendered_columns = {
        "channel": look_up(
            "event_type",
            {
                event_type: template.channel
                for event_type, template in templates.items()
            },
        ),
        "subject": look_up(
            "event_type",
            {
                event_type: template.subject
                for event_type, template in templates.items()
            },
        ),
        "body": look_up(
            "event_type",
            {
                event_type: render_body(template.body)
                for event_type, template in templates.items()
            },
        ),
    }
    return validated.withColumns(rendered_columns)


def get_accepted_notifications(decoded: DataFrame) -> DataFrame:
    """Return the rendered notifications for the events that pass validation."""
    return (
        render_notifications(decoded)
        .where("reject_reason IS NULL")
        .selectExpr(*_MESSAGE_COLUMNS)
    )


def build_notification_log(attempts: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return each send attempt with its message content, or with the ``reject_reason`` for not logging it.

    An attempt with an event id uses the first valid message with that id; others are direct messages. Events without
    an attempt are filtered out first, and templates are rendered last, so that no subject or body is shuffled.
    """
    content_columns = ["user_id", "awb", "channel", "event_type", "subject", "body"]
    attempt_exprs = [
        "attempt_id",
        "coalesce(success, false) AS success",
        "attempted_at AS created_at",
    ]
    event_columns = [
        "event_id",
        "seq",
        "user_id",
        "awb",
        "event_type",
        "local_time",
        "meta_location",
        "meta_reason",
    ]
    event_attempts = attempts.where("event_id <> ''").drop(*content_columns)
    valid = (
        validate_notifications(decoded)
        .where("reject_reason IS NULL")
        .select(*event_columns)
    )
    deduplicated = deduplicate_events(
        join_skewed(
            valid, event_attempts.select("event_id").distinct(), "event_id", "left_semi"
        )
    )
    event_entries = _apply_templates(
        join_skewed(event_attempts, deduplicated, "event_id", "left"), TEMPLATES
    ).selectExpr(
        *attempt_exprs,
        *content_columns,
        "if(seq IS NULL, 'no_message', NULL) AS reject_reason",
    )
    direct_entries = (
        attempts.where("coalesce(event_id, '') = ''")
        .fillna("", ["user_id", "awb"])
        .withColumn("event_type", lit("direct"))
        .selectExpr(
            *attempt_exprs,
            *content_columns,
            "if(channel IN ('email', 'push'), NULL, 'unknown_channel') AS reject_reason",
        )
    )
    return event_entries.unionByName(direct_entries)


def get_recent_notifications(log: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` most recent rows of the notification log, numbered from 1."""
    newest_first = [desc("created_at"), desc("attempt_id")]
    position = F.row_number().over(Window.orderBy(*newest_first))
    return (
        log.orderBy(*newest_first).limit(n).select(position.alias("list_position"), "*")
    )


def dead_letters(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return the events with no successful send, in state 'dead' after ``max_attempts`` and 'retry' otherwise.

    Retries use exponential backoff, starting at one minute and doubling with each failure.
    """
    events = (
        attempts.where("event_id <> ''")
        .groupBy("event_id")
        .agg(
            *alias_columns(
                attempts="count(*)",
                successes="count_if(success)",
                last="max(struct(attempted_at, attempt_id, error_text))",
            )
        )
    )
    can_retry = f"attempts < {int(max_attempts)}"
    return events.where("successes = 0").selectExpr(
        "event_id",
        "attempts",
        "last.attempted_at AS last_attempt_at",
        "last.error_text AS last_error",
        f"if({can_retry}, 'retry', 'dead') AS state",
        f"if({can_retry}, last.attempted_at + INTERVAL 1 MINUTE * pow(2, attempts - 1), NULL) AS next_retry_at",
    )


def redrive_dead_letters(failed_events: DataFrame, decoded: DataFrame) -> DataFrame:
    """Join each dead letter to the first message with its event id. The outcome is 'not_found' if there is none."""
    dead_events = failed_events.where("state = 'dead'").select("event_id", "attempts")
    message_columns = ["seq", "topic", "msg_key", "payload"]
    # Dead letters are rare, so filter to them before shuffling any payload for deduplication.
    source_messages = join_skewed(
        decoded.select("event_id", *message_columns),
        dead_events.select("event_id"),
        "event_id",
        "left_semi",
    )
    return dead_events.join(
        deduplicate_events(source_messages), "event_id", "left"
    ).selectExpr(
        "event_id",
        "attempts",
        "if(seq IS NULL, 'not_found', 'resent') AS outcome",
        *message_columns,
    )


def with_hour_start(outbox: DataFrame) -> DataFrame:
    """Add ``hour_start``, the start of the hour in which each message was received."""
    return outbox.withColumn("hour_start", hour_start("received_at"))


def throttle_notifications(
    notifications: DataFrame, limit: int = HOURLY_LIMIT
) -> DataFrame:
    """Keep only the first ``limit`` messages per user and hour; see ``with_hour_start``.

    Spark limits each input partition to ``limit`` rows per user and hour before ranking, so a high-volume user costs
    no more than any other.
    """
    row_number = F.row_number().over(
        Window.partitionBy("user_id", "hour_start").orderBy("seq")
    )
    return (
        notifications.withColumn("place", row_number)
        .where(col("place") <= limit)
        .drop("place")
    )


def throttle_batch(
    batch: DataFrame,
    totals: DataFrame,
    later_accepted: DataFrame,
    limit: int = HOURLY_LIMIT,
) -> DataFrame:
    """Return the ``seq`` of each message in ``batch`` or ``later_accepted`` that is among the first ``limit`` so far.

    ``totals`` counts all ``messages`` so far for the batch's users and hours. ``later_accepted`` holds the already
    accepted messages that arrived after the batch's first. All other accepted messages keep their rank, so only
    their count matters.
    """
    key = ["user_id", "hour_start"]
    candidates = batch.selectExpr(*key, "seq", "true AS is_new").union(
        later_accepted.selectExpr(*key, "seq", "false")
    )
    counts = (
        candidates.groupBy(*key)
        .agg(*alias_columns(new="count_if(is_new)", old="count_if(NOT is_new)"))
        .join(totals, key)
    )
    quotas = counts.selectExpr(
        *key, f"{limit} - least(messages - new, {limit}) + old AS free"
    )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("seq"))
    ranked = throttle_notifications(candidates, limit).withColumn("place", row_number)
    return ranked.join(quotas, key).where("place <= free").select("seq")


def detect_notification_floods(
    outbox: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the users and waybills with at least ``min_share`` of all messages, with estimated counts.

    A frequent-items sketch finds them in one pass, without shuffling the many low-frequency keys. Counts are off
    by less than 10% of ``min_share``, so keys with at least 80% of it may also be reported.
    """
    tolerance = min_share / 10
    top_k = int(1 / (min_share - 2 * tolerance)) + 1
    max_tracked = int(4 / tolerance)
    sketches = outbox.agg(
        *alias_columns(
            total_messages="count(*)",
            users=f"approx_top_k(user_id, {top_k}, {max_tracked})",
            waybills=f"approx_top_k(awb, {top_k}, {max_tracked})",
        )
    )
    unpivoted = sketches.selectExpr(
        "stack(2, 'user', users, 'waybill', waybills) AS (kind, top)", "total_messages"
    )
    key_counts = unpivoted.selectExpr(
        "kind", "inline(top) AS (key_value, messages)", "total_messages"
    )
    return key_counts.where(
        col("messages") >= col("total_messages") * (min_share - tolerance)
    )
