"""Tests for streaming behaviour across micro-batches."""

from __future__ import annotations

import os
from collections import Counter
from datetime import UTC

import pytest
from pyspark.errors import StreamingQueryException

from parcelflow.sources.files import Folder
from parcelflow.sources.kafka import KafkaBus
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import Store
from parcelflow.streaming.consumer import run_stream
from parcelflow.streaming.couriers import courier_positions, stream_courier_shifts
from parcelflow.streaming.feeds import FileFeed, KafkaFeed, ReplayFeed
from parcelflow.streaming.intake import stream_bounded_intake
from parcelflow.streaming.monitoring import list_batches
from parcelflow.streaming.notifications import stream_event_dedup
from parcelflow.streaming.shipments import stream_pickup_deadline
from parcelflow.streaming.tracking import stream_hub_throughput, stream_scan_log
from tests.support import (
    add_rows,
    at,
    collect_by_key,
    create_df,
    make_message,
    read_output_table,
)


def ping(minute: int) -> tuple:
    return minute, at(minutes=minute), "K1", 1.0, 2.0


def test_late_ping_merges_two_shifts(spark, tmp_path):
    def run_shifts(*minutes: int) -> dict:
        data_dir = add_rows(tmp_path, courier_pings=map(ping, minutes))
        return collect_by_key(
            stream_courier_shifts(spark, data_dir, str(tmp_path / "out")),
            "started_at",
            "ended_at",
            "pings",
        )

    assert run_shifts(0, 30, 61) == {
        at(): (at(minutes=30), 2),
        at(minutes=61): (at(minutes=61), 1),
    }
    assert run_shifts(30, 45, -30) == {at(minutes=-30): (at(minutes=61), 5)}


def test_late_and_duplicate_scans_are_counted_once(spark, tmp_path):
    def run_hub_throughput(*minutes: int) -> dict:
        scans = [(n, at(minutes=n), "W", "H", "AT_HUB", None, None) for n in minutes]
        throughput_df = stream_hub_throughput(
            spark, add_rows(tmp_path, tracking_scans=scans), str(tmp_path / "out")
        )
        return collect_by_key(throughput_df, "hour_start", "scans")

    assert run_hub_throughput(1, 1, 60_000) == {at(0): 1, at(1000): 1}
    assert run_hub_throughput(0, 1, 60_000) == {at(0): 2, at(1000): 1}


def test_pickup_deadlines_use_message_timestamps(spark, tmp_path):
    def run_pickup_deadline(*messages: dict) -> tuple[dict, set]:
        output_dir = str(tmp_path / "out")
        outcomes_df = stream_pickup_deadline(
            spark,
            add_rows(tmp_path, bus_messages=messages),
            output_dir,
            feed=FileFeed(),
        )
        return collect_by_key(outcomes_df, "awb", "outcome"), set(
            collect_by_key(
                read_output_table(spark, output_dir, "missed_pickups"), "awb", "awb"
            )
        )

    orders = [
        make_message(1, "order", at(0), awb="A"),
        make_message(2, "order", at(1), awb="B"),
    ]
    assert run_pickup_deadline(
        *orders, make_message(3, "shipping", at(25), awb="C")
    ) == ({"A": "missed", "B": "waiting"}, {"A"})
    next_batch = [
        make_message(4, "shipping", at(24), awb="A"),
        make_message(5, "order", at(26), awb="C"),
    ]
    assert run_pickup_deadline(*next_batch) == (
        {"A": "picked_up", "B": "missed", "C": "picked_up"},
        {"B"},
    )


def test_batch_committed_before_crash_is_not_rewritten(spark, tmp_path, monkeypatch):
    data_dir = add_rows(tmp_path, courier_pings=[ping(5)])
    output_dir = str(tmp_path / "out")
    original_create_text = Folder.create_text

    def crash_after_write(*args: object) -> None:
        original_create_text(*args)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Folder, "create_text", crash_after_write)
        courier_positions(spark, data_dir, output_dir)
    courier_positions(spark, data_dir, output_dir)
    store = Store(spark, output_dir)
    assert len(store.parts(store.tables["courier_positions"])) == 1

    after_late_ping_df = courier_positions(
        spark, add_rows(tmp_path, courier_pings=[ping(1)]), output_dir
    )
    assert collect_by_key(after_late_ping_df, "courier_id", "ping_id") == {"K1": 5}


def test_resumed_replay_ingests_late_rows_and_keeps_earliest_duplicate(spark, tmp_path):
    def run_dedup(**seq_by_event_id: int) -> dict:
        messages = [
            make_message(seq, "order", event_id=event_id)
            for event_id, seq in seq_by_event_id.items()
        ]
        return collect_by_key(
            stream_event_dedup(
                spark, add_rows(tmp_path, bus_messages=messages), output_dir
            ),
            "event_id",
            "seq",
        )

    output_dir = str(tmp_path / "out")
    assert run_dedup(B=5, A=1) == {"A": 1, "B": 5}
    assert run_dedup(C=3, D=7) == {"A": 1, "B": 5, "C": 3, "D": 7}
    assert run_dedup(A=2, B=4) == {"A": 1, "B": 4, "C": 3, "D": 7}
    assert collect_by_key(
        read_output_table(spark, output_dir, "overtaken_messages"), "seq", "seq"
    ) == {5: 5}
    with pytest.raises(
        ValueError, match="belongs to the stream 'event_dedup from a replay'"
    ):
        stream_bounded_intake(spark, str(tmp_path), output_dir)


def test_new_file_is_read_regardless_of_modification_time(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    stream_bounded_intake(
        spark, add_rows(tmp_path, bus_messages=[make_message(2, "order")]), output_dir
    )
    add_rows(tmp_path, bus_messages=[make_message(1, "order")])
    os.utime(tmp_path / "bus_messages.parquet" / "part-001.parquet", (1, 1))
    assert collect_by_key(
        stream_bounded_intake(spark, str(tmp_path), output_dir), "seq", "batch_id"
    ) == {2: 1, 1: 2}


def test_replay_keeps_rows_with_sequence_numbers_beyond_double_precision(
    spark, tmp_path
):
    sequence_numbers = [2**62 - 3, 2**62 + 3, 2**62 + 5000, 2**62 + 10_243]
    data_dir = add_rows(
        tmp_path,
        bus_messages=[make_message(seq, "order", at()) for seq in sequence_numbers],
    )
    assert (
        sorted(
            collect_by_key(
                stream_bounded_intake(spark, data_dir, feed=ReplayFeed()),
                "seq",
                "topic",
            )
        )
        == sequence_numbers
    )


def test_backlog_is_batched_in_arrival_order_and_resumes_with_new_batch_size(
    spark, tmp_path, monkeypatch
):
    data_dir = add_rows(
        tmp_path, bus_messages=[make_message(7 * n % 20, "order") for n in range(20)]
    )
    output_dir = str(tmp_path / "out")
    original_create_text = Folder.create_text

    def crash_on_third_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith("_loads") and name.endswith("3.json"):
            raise OSError("simulated crash")
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Folder, "create_text", crash_on_third_commit)
        stream_bounded_intake(
            spark, data_dir, output_dir, feed=ReplayFeed(rows_per_batch=3)
        )
    add_rows(tmp_path, bus_messages=[make_message(-1, "order")])
    resumed_df = stream_bounded_intake(
        spark, data_dir, output_dir, feed=ReplayFeed(rows_per_batch=8, min_batches=1)
    )
    expected_batch_ids = [4] + [1] * 3 + [2] * 3 + [3] * 3 + [4] * 7 + [5] * 4
    assert collect_by_key(resumed_df, "seq", "batch_id") == dict(
        enumerate(expected_batch_ids, -1)
    )


def test_backlog_is_read_by_single_query_without_shuffle(spark, tmp_path):
    for start_seq in range(0, 600, 100):
        data_dir = add_rows(
            tmp_path,
            bus_messages=[
                make_message(seq, "order") for seq in range(start_seq, start_seq + 100)
            ],
        )
    session, batches = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def inspect_batch(_, batch_df) -> None:
        sequence_numbers, [query] = (
            sorted(row.seq for row in batch_df.collect()),
            session.streams.active,
        )
        plan = query._jsq.streamingQuery().lastExecution().executedPlan()
        assert (
            "Exchange hash" not in plan.toString()
            and "Exchange range" not in plan.toString()
        )
        batches.append(
            (
                query.runId,
                sequence_numbers,
                plan.collectLeaves().head().metrics().apply("numOutputRows").value(),
            )
        )

    tables = OperationalTables(session, data_dir)
    run_stream(
        "test",
        ReplayFeed(rows_per_batch=200),
        tables,
        "bus_messages",
        Store(session),
        inspect_batch,
    )
    assert batches == [
        (batches[0][0], list(range(start_seq, start_seq + 200)), 200)
        for start_seq in (0, 200, 400)
    ]


def test_file_feed_respects_bytes_per_batch(spark, tmp_path):
    for seq in range(4):
        data_dir = add_rows(
            tmp_path, bus_messages=[make_message(seq, "tracking", resi_id="W")]
        )
    max_file_size = max(
        file.stat().st_size for file in (tmp_path / "bus_messages.parquet").iterdir()
    )
    stream_scan_log(
        spark,
        data_dir,
        str(tmp_path / "out"),
        feed=FileFeed(bytes_per_batch=2 * max_file_size),
    )
    assert collect_by_key(
        list_batches(spark, str(tmp_path / "out")), "batch", "messages"
    ) == {0: 2, 1: 2}


def test_kafka_feed_preserves_order_and_respects_batch_size(
    spark, tmp_path, monkeypatch
):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    broker_dir = str(tmp_path / "broker")
    output_dir = str(tmp_path / "out")

    def fake_read_events(bus: KafkaBus, _, **options: str):
        assert options == {"maxOffsetsPerTrigger": "4"}
        return bus.to_messages(spark.readStream.schema(schema).parquet(broker_dir))

    def ingest_records(*records: tuple) -> list[tuple]:
        rows = [
            (
                None,
                str(row[:3]).encode(),
                *row[:3],
                at(seconds=row[3]).replace(tzinfo=UTC),
            )
            for row in records
        ]
        create_df(spark, schema, rows[::-1]).write.mode("append").parquet(broker_dir)
        raw_df = stream_bounded_intake(
            spark,
            "unused",
            output_dir,
            feed=KafkaFeed(KafkaBus("unused"), rows_per_batch=4),
        )
        return [
            row
            for _, row in sorted(
                collect_by_key(raw_df, "seq", "payload", "batch_id").items()
            )
        ]

    monkeypatch.setattr(KafkaBus, "read_events", fake_read_events)
    initial_records = [
        ("order", 0, 0, 0),
        ("order", 0, 8191, 0),
        ("order", 0, 8192, 0),
        ("order", 256, 0, 0),
    ]
    initial_records += [
        ("tracking", 0, 2**40, 1),
        ("order", 256, 1, 5),
        ("order", 256, 2, -9),
    ]
    ingest_records(*initial_records)
    payloads, batch_ids = zip(*ingest_records(("shipping", 70_000, 0, -60)))
    assert payloads == tuple(
        str(record[:3]) for record in [*initial_records, ("shipping", 70_000, 0)]
    )
    assert Counter(batch_ids) == {1: 4, 2: 3, 3: 1}


def test_stateful_kafka_stream_recovers_from_crash(spark, tmp_path, monkeypatch):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = [
        (
            None,
            b'{"event_id": "E%d"}' % (n % 3),
            "order",
            0,
            n,
            at(n).replace(tzinfo=UTC),
        )
        for n in range(4)
    ]
    broker_dir = str(tmp_path / "broker")
    output_dir = str(tmp_path / "out")
    original_create_text = Folder.create_text
    create_df(spark, schema, records).write.parquet(broker_dir)

    def fake_read_events(bus: KafkaBus, *_, **__):
        return bus.to_messages(spark.readStream.schema(schema).parquet(broker_dir))

    def crash_on_second_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith("_loads") and name.endswith("2.json"):
            raise OSError("simulated crash")
        original_create_text(folder, name, text)

    monkeypatch.setattr(KafkaBus, "read_events", fake_read_events)
    feed = KafkaFeed(KafkaBus("unused"), rows_per_batch=2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Folder, "create_text", crash_on_second_commit)
        stream_event_dedup(spark, "unused", output_dir, feed=feed)
    deduplicated_df = stream_event_dedup(spark, "unused", output_dir, feed=feed)
    assert collect_by_key(deduplicated_df, "event_id", "received_at") == {
        "E0": at(0),
        "E1": at(1),
        "E2": at(2),
    }
