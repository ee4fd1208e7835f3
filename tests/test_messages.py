"""Tests for decoding and normalizing bus messages. All payloads, including the malformed ones, are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime

from parcelflow.operators.announcements import inbound_events
from parcelflow.operators.messages import (
    decode_events,
    interpret_events,
    normalize_events,
)
from parcelflow.sources.kafka import KafkaBus, with_arrival_order
from parcelflow.sources.schemas import OPERATIONAL_SCHEMAS
from tests.support import (
    START_TIME,
    at,
    collect_by_key,
    create_df,
    make_message,
    collect_rows,
)

BUS_SCHEMA = OPERATIONAL_SCHEMAS["bus_messages"]


def test_payload_must_be_exactly_one_complete_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "7",
        '"x"',
        "[]",
        '[{"awb":"W"}]',
        '{"awb":"W"',
        '{"awb":"W"} x',
        '{"awb":"W"}{}',
    ]
    malformed += [
        '{"awb":"W"},{}',
        '{"awb":"W"}]',
        "{'awb':'W'}",
        '{"awb":"W",}',
        '{"awb":NaN}',
        '{"x":"\\q"}',
    ]
    malformed += [
        '{"awb":"W","metadata":{"location":"L"}',
        '{"metadata":"x","awb":"W"} x',
    ]
    malformed += [
        '{"awb":"A"}],"x":[1',
        '{"awb":"A"}],"complete":true} junk',
        '{"awb":"A"}],"body":[{"awb":"B"}',
    ]
    malformed += [
        '{"awb":"A"},{"awb":"B"}]} x',
        '{"a":1.5,2:3}',
        '{"a":1.5,"b":01}',
        '{"a":1.5,"b":2.}',
        '{"a":1.5} x',
    ]
    valid = {
        '{"awb":12345678901234567890.5,"metadata":{"location":1e3}}': (
            "12345678901234567890.5",
            "1e3",
        ),
        '{"awb":1e999}': ("1e999", None),
        '{"awb":-1.50 ,"metadata":{"location":{"a":[0.10,2,"3.0]"]}}}': (
            "-1.50",
            '{"a":[0.10,2,"3.0]"]}',
        ),
        '{"awb":"\\"1.50,","metadata":2.5E-3}': ('"1.50,', None),
        "{}": (None, None),
        ' {"awb":" W\\u00e9 ","metadata":{"location":""}}\n': (" Wé ", ""),
        '{"AWB":"W","awb":null,"metadata":null,"corrupt":"no","body":1}': (None, None),
        '{"awb":12,"metadata":{"location":{"a":[true]}}}': ("12", '{"a":[true]}'),
        '{"metadata":"{\\"location\\":\\"L\\"}","awb":"W"}': ("W", None),
        '{"metadata":[{"location":"L"}],"awb":"W"}': ("W", None),
    }
    messages = [
        (seq, START_TIME, "order", None, payload)
        for seq, payload in enumerate([*malformed, *valid])
    ]
    decoded_df = decode_events(
        create_df(
            spark,
            BUS_SCHEMA,
            [*messages, (99, START_TIME, "Order", None, '{"other":"topic"}')],
        )
    )
    assert collect_by_key(
        decoded_df, "payload", "malformed", "awb", "meta_location"
    ) == {
        **{payload: (True, None, None) for payload in malformed},
        **{payload: (False, *fields) for payload, fields in valid.items()},
    }


def test_timestamps_are_parsed_to_local_time_and_utc(spark):
    local_time = datetime(2025, 1, 1, 3, 4, 5)
    valid = {
        "2025-01-01T03:04:05Z": (local_time, local_time),
        "2025-01-01t03:04:05z": (local_time, local_time),
        "2025-01-01T03:04:05": (local_time, local_time),
        "2025-01-01 03:04:05": (local_time, local_time),
        "2025-01-01 03:04:05+01:00": (local_time, datetime(2025, 1, 1, 2, 4, 5)),
        "2025-01-01T03:04:05+07:00": (local_time, datetime(2024, 12, 31, 20, 4, 5)),
        "2025-01-01T03:04:05-00:30": (local_time, datetime(2025, 1, 1, 3, 34, 5)),
        "2025-01-01T03:04:05.999999999Z": (local_time.replace(microsecond=999999),) * 2,
        "": (START_TIME, START_TIME),
    }
    invalid = [
        "2025-01-01",
        "2016-12-31T23:59:60Z",
        "2025-02-29T03:04:05Z",
        "2025-01-01T24:00:00Z",
    ]
    invalid += [
        "2025-01-01T03:04:05+0700",
        " 2025-01-01T03:04:05Z",
        "2025-01-01T03:04:05.Z",
        "this evening",
    ]
    messages = [
        make_message(1, "shipping", START_TIME, awb=f"<{text}>", occurred_at=text)
        for text in [*valid, *invalid]
    ]
    events_df = interpret_events(decode_events(create_df(spark, BUS_SCHEMA, messages)))
    assert collect_by_key(events_df, "awb", "reason", "local_time", "event_time") == {
        **{f"<{text}>": (None, *timestamps) for text, timestamps in valid.items()},
        **{f"<{text}>": ("bad_time", None, None) for text in invalid},
    }


def test_normalization_depends_on_topic_and_prefers_legacy_schema(spark):
    current_fields = dict(
        awb="NEW",
        event_type="package.in_transit",
        metadata={"location": "Warehouse A", "courier_id": "K"},
    )
    legacy_fields = dict(resi_id="OLD", activity_code="delivered", location_code="B")
    messages = [
        make_message(1, "tracking", **current_fields),
        make_message(2, "tracking", **current_fields, **legacy_fields),
        make_message(3, "tracking", resi_id="", awb="BARE"),
        make_message(4, "shipping", **current_fields, **legacy_fields),
        make_message(5, "order", **current_fields, occurred_at="never read"),
        make_message(6, "order", **legacy_fields),
        make_message(
            7,
            "tracking",
            **legacy_fields,
            timestamp="unreadable",
            occurred_at="2025-01-01T00:00:00Z",
        ),
    ]
    assert collect_by_key(
        normalize_events(create_df(spark, BUS_SCHEMA, messages)),
        "seq",
        "awb",
        "status",
        "hub",
        "courier_id",
    ) == {
        1: ("NEW", "IN_TRANSIT", "A", None),
        2: ("OLD", "delivered", "B", None),
        3: ("BARE", "IN_TRANSIT", "WH-BDG", None),
        4: ("NEW", "PICKED_UP", None, "K"),
        5: ("NEW", None, None, None),
    }


def test_inbound_events_round_trip_through_json(spark):
    awb = 'a"b\\c\n\0😀 '
    received_at = at(microseconds=120)
    scans_df = create_df(
        spark,
        "received_at timestamp_ntz, awb string, warehouse_id string",
        [(received_at, awb, " Hé")],
    )
    messages_df = inbound_events(scans_df).selectExpr(
        "1L AS seq", "received_at", "topic", "msg_key", "payload"
    )
    assert collect_by_key(
        normalize_events(messages_df), "awb", "hub", "event_time"
    ) == {awb: (" Hé", received_at)}


def test_kafka_records_convert_to_messages_in_arrival_order(spark):
    bus = KafkaBus(
        "unused",
        {"order": "p.order", "shipping": "p.shipping", "tracking": "p.tracking"},
    )
    now = START_TIME.replace(tzinfo=UTC)
    later = at(milliseconds=1).replace(tzinfo=UTC)
    records = [
        (b"W", b"1", "p.order", 255, 9, now),
        (b"W", b"2", "p.tracking", 0, 5, now),
        (None, b"3\xff", "p.tracking", 0, 6, now),
        (b"W", b"4", "p.order", 0, 0, later),
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = bus.to_messages(create_df(spark, schema, records))
    assert (
        messages_df.drop("partition", "offset").dtypes
        == create_df(spark, BUS_SCHEMA, []).drop("seq").dtypes
    )
    arrivals = collect_by_key(
        with_arrival_order(messages_df), "place", "payload", "topic", "received_at"
    )
    assert [arrivals[seq] for seq in sorted(arrivals)] == [
        ("1", "order", START_TIME),
        ("2", "tracking", START_TIME),
        ("3�", "tracking", START_TIME),
        ("4", "order", at(milliseconds=1)),
    ]
    assert collect_rows(bus.to_records(messages_df))[0] == {
        "topic": "p.order",
        "key": "W",
        "value": "1",
    }
