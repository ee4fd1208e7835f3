"""Tests for long-running, interval-triggered streams and their batch metrics."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcelflow.streaming import feeds, monitoring
from parcelflow.streaming.feeds import ReplayFeed
from parcelflow.streaming.intake import stream_bounded_intake
from parcelflow.streaming.monitoring import list_batches
from parcelflow.streaming.shipments import stream_consumer_health
from tests.support import (
    add_rows,
    collect_by_key,
    make_message,
    order,
    read_output_table,
)


@contextmanager
def running(
    session: SparkSession, output: Path, job: Callable[[], object]
) -> Iterator[Callable[[int], None]]:
    """Run a non-terminating job in a background thread and yield a function that blocks until a given batch is logged."""

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 300
        while not (output / "_stream" / "batches" / f"{batch_id:010d}.json").exists():
            assert time.monotonic() < deadline and not (
                future.done() and future.result()
            )
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        try:
            yield wait_for_batch
        finally:
            for query in session.streams.active:
                query.stop()
        future.result()


def test_replay_processes_new_backlog_at_each_interval(spark, tmp_path, monkeypatch):
    sleep_calls = []
    output_dir = str(tmp_path / "out")

    def fake_sleep(seconds: float) -> None:
        sleep_calls.append(seconds)
        if len(sleep_calls) == 3:
            raise KeyboardInterrupt
        add_rows(
            tmp_path,
            bus_messages=[
                make_message(seq, "order") for seq in range(3) if len(sleep_calls) == 2
            ],
        )

    monkeypatch.setattr(feeds, "sleep", fake_sleep)
    monkeypatch.setattr(monitoring, "REFRESH_SECONDS", 3600)
    input_dir = add_rows(tmp_path, bus_messages=[make_message(9, "order")])
    with pytest.raises(KeyboardInterrupt):
        stream_bounded_intake(
            spark,
            input_dir,
            output_dir,
            feed=ReplayFeed(interval="1 minute", rows_per_batch=2, min_batches=1),
        )
    assert sleep_calls == [60] * 3
    assert collect_by_key(
        read_output_table(spark, output_dir, "raw_messages"), "seq", "batch_id"
    ) == {9: 1, 0: 2, 1: 2, 2: 3}
    batch_log = collect_by_key(
        list_batches(spark, output_dir), "batch", "messages", "too_slow"
    )
    assert batch_log == {0: (1, False), 1: (2, False), 2: (1, False)}
