"""Tests for notification validation, rendering, logging and retries. All users and messages are synthetic."""

from __future__ import annotations

from parcelflow.operators import notifications
from parcelflow.operators.messages import decode_events
from parcelflow.plans.notifications import dead_letters, notification_log
from parcelflow.sources.schemas import OPERATIONAL_SCHEMAS
from tests.support import (
    add_rows,
    at,
    collect_by_key,
    create_df,
    make_message,
    read_output_table,
)


def make_tracking_event(seq: int, kind: str, **overrides: object) -> dict:
    fields = dict(
        event_id=f"E{seq}", event_type=kind, user_id="u@shop.example", awb="W1"
    )
    return make_message(seq, "tracking", **fields | overrides)


def render(spark, *events: dict):
    messages_df = create_df(spark, OPERATIONAL_SCHEMAS["bus_messages"], events)
    return notifications.render_notifications(decode_events(messages_df))


def test_event_type_determines_channel_and_body(spark):
    rendered_df = render(
        spark,
        make_tracking_event(1, "order.created"),
        make_tracking_event(
            2, "package.picked_up", occurred_at="2025-08-17T09:05:00+07:00"
        ),
        make_tracking_event(
            3, "package.in_transit", metadata={"location": "Hub {1} 100%"}
        ),
        make_tracking_event(4, "package.delivered"),
        make_tracking_event(5, "package.delivery_failed"),
    )
    assert collect_by_key(rendered_df, "seq", "reject_reason", "channel", "body") == {
        1: (None, "push", "Your waybill is W1. A courier will call within a day."),
        2: (None, "push", "17 Aug 2025, 09:05: a courier collected parcel W1."),
        3: (None, "push", "Last scan of parcel W1: Hub {1} 100%"),
        4: (None, "push", "Parcel W1 has reached its recipient."),
        5: (None, "email", "Parcel W1 is still with us: "),
    }


def test_reject_reason_is_first_failed_validation(spark):
    rendered_df = render(
        spark,
        make_tracking_event(1, "other", user_id="", occurred_at="2025-08-17T09:05:00"),
        make_tracking_event(2, "other", user_id=None, awb=""),
        make_tracking_event(3, "other", awb="", resi_id="W1"),
        make_tracking_event(4, "Order.Created"),
    )
    assert collect_by_key(rendered_df, "seq", "reject_reason") == {
        1: "malformed",
        2: "no_user",
        3: "no_awb",
        4: "unknown_type",
    }


def test_log_includes_failed_attempts_and_rejects_unknown_channels(spark, tmp_path):
    attempts = [
        {"event_id": "E1", "success": None, "channel": "sms"},
        {"event_id": "", "success": True, "channel": "email", "subject": "Hello"},
        {"channel": "sms"},
        {"event_id": "E9"},
    ]
    input_dir = add_rows(
        tmp_path,
        bus_messages=[
            make_tracking_event(0, "other", event_id="E1"),
            make_tracking_event(1, "order.created"),
            make_tracking_event(2, "other", event_id="E9"),
        ],
        send_attempts=[
            {"attempt_id": n, "attempted_at": at(), **row}
            for n, row in enumerate(attempts)
        ],
    )
    output_dir = str(tmp_path / "out")
    notification_log(spark, input_dir, output_dir)
    assert collect_by_key(
        read_output_table(spark, output_dir, "notification_log"),
        "attempt_id",
        "channel",
        "subject",
        "awb",
        "success",
    ) == {
        0: ("push", "Order received", "W1", False),
        1: ("email", "Hello", "", True),
    }
    reject_reasons = collect_by_key(
        read_output_table(spark, output_dir, "unlogged_attempts"),
        "attempt_id",
        "reject_reason",
    )
    assert reject_reasons == {2: "unknown_channel", 3: "no_message"}


def test_retries_back_off_exponentially_until_dead_lettered(spark, tmp_path):
    outcomes = [
        (f"E{count}", False) for count in (1, 2, 3, 4, 5, 2000) for _ in range(count)
    ]
    outcomes += [("sent once", True), *[("sent once", False)] * 6]
    attempts = [
        dict(attempt_id=n, attempted_at=at(), event_id=event_id, success=success)
        for n, (event_id, success) in enumerate(outcomes)
    ]
    dead_letters_df = dead_letters(spark, add_rows(tmp_path, send_attempts=attempts))
    assert collect_by_key(dead_letters_df, "event_id", "state", "next_retry_at") == {
        "E1": ("retry", at(minutes=1)),
        "E2": ("retry", at(minutes=2)),
        "E3": ("retry", at(minutes=4)),
        "E4": ("retry", at(minutes=8)),
        "E5": ("dead", None),
        "E2000": ("dead", None),
    }


def test_detects_floods_when_key_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 258 = 1 THEN 'too few' ELSE string(id) END AS user_id"
    outbox_df = spark.range(200_000).selectExpr(
        user_id_expr, "if(id < 60000, 'label', string(id)) AS awb"
    )
    flood_counts = collect_by_key(
        notifications.detect_notification_floods(outbox_df), "key_value", "messages"
    )
    assert flood_counts.keys() == {"just enough", "label"}
    assert (
        abs(flood_counts["just enough"] - 1000) <= 200
        and abs(flood_counts["label"] - 60_000) <= 200
    )
