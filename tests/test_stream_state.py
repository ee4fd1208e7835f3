"""Tests that the state read per micro-batch stays bounded as the stream's history grows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import WriteMode, Store, Table
from parcelflow.streaming.feeds import ReplayFeed
from parcelflow.streaming.monitoring import list_batches
from parcelflow.streaming.state import build_date_overlap_filter, build_range_filter
from parcelflow.streaming.waybills import run_waybill_stream
from tests.support import (
    add_rows,
    collect_by_key,
    make_message,
    get_scan_metric,
    settings,
)

KEYED_TABLE = Table("state/keyed", WriteMode.UPSERT, ("id",), "id bigint, day date")
# State tables that each stream maintains in addition to Spark's state store.
STREAMS_WITH_KEYED_STATE = {
    "star_schema_stream": {
        "state/message_log",
        "state/early_events",
        "state/service_usage",
    },
    "stream_shipment_state": {"state/early_events"},
    "stream_dashboard_metrics": {"state/tallies", "state/tallied_shipments"},
    "stream_event_dedup": set(),
    "stream_notification_throttle": set(),
}


def rows(spark, ids: range, day: int):
    return spark.range(ids.start, ids.stop, 1, 1).withColumn(
        "day", lit(date(2025, 1, day))
    )


def test_single_stateful_query_handles_all_topics_and_parses_json_once(spark, tmp_path):
    topics = ["order"] * 50 + ["shipping", "tracking"]
    data_dir = add_rows(
        tmp_path,
        bus_messages=[
            make_message(n, topic, awb=f"W{n % 50}") for n, topic in enumerate(topics)
        ],
    )
    session = spark.newSession()
    output_dir = str(tmp_path / "out")
    run_ids = set()
    state_updates = []

    def inspect_batch(_, batch) -> None:
        [query] = session.streams.active
        plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
        assert (
            plan.count("StateStoreSave") == 1
            and sum("from_json" in line for line in plan.splitlines()) == 1
        )
        run_ids.add(query.runId)
        state_updates.append(
            collect_by_key(batch.progress, "awb", "opened_seq", "notified")
        )

    feed = ReplayFeed(rows_per_batch=50, min_batches=1)
    run_waybill_stream(
        "test",
        feed,
        OperationalTables(session, data_dir),
        Store(session, output_dir),
        None,
        inspect_batch,
    )
    assert len(run_ids) == 1 and state_updates[1] == {"W0": (0, 1), "W1": (1, 1)}
    assert collect_by_key(
        list_batches(spark, output_dir), "batch", "state_rows", "state_rows_updated"
    ) == {0: (50, 50), 1: (50, 2)}


def test_range_filter_skips_files_between_disjoint_ranges(spark):
    store = Store(spark)
    log_table = Table("log", WriteMode.APPEND, KEYED_TABLE.key, KEYED_TABLE.columns)
    store.save(
        log_table, spark.range(0, 1200, 1, 12).withColumn("day", lit(date(2025, 1, 1)))
    )
    filtered_df = store.read(
        log_table,
        where=build_range_filter(
            spark.sql("VALUES (5L, 7L), (1150L, 1160L), (1190L, 1199L)"), "id"
        ),
    )
    assert (
        len(filtered_df.collect()) == 3 + 11 + 10
        and get_scan_metric(filtered_df, "numOutputRows") == 200
    )


@pytest.mark.parametrize("days", [2, 12])
def test_date_filter_skips_files_outside_range(spark, days):
    store = Store(spark)
    for day in range(1, days + 1):
        store.save(KEYED_TABLE, rows(spark, range(100 * day, 100 * day + 100), day))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        recent_df = store.read(KEYED_TABLE, where=col("day") >= date(2025, 1, days))
        assert len(recent_df.collect()) == 100
    assert get_scan_metric(recent_df, "numOutputRows") == 100


def test_date_overlap_filter_skips_days_between_late_and_recent_events(spark):
    store = Store(spark)
    for day in range(1, 13):
        store.save(KEYED_TABLE, rows(spark, range(100 * day, 100 * day + 100), day))
    event_times_df = spark.sql(
        "VALUES (TIMESTAMP_NTZ '2025-01-02 23:50'), (TIMESTAMP_NTZ '2025-01-12 12:00'), (NULL)"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = store.read(
            KEYED_TABLE,
            where=build_date_overlap_filter(event_times_df, "30 MINUTES", "day", "day"),
        )
        assert {row["day"].day for row in filtered_df.collect()} == {2, 3, 12}
    assert get_scan_metric(filtered_df, "numOutputRows") == 300
    assert store.read(
        KEYED_TABLE,
        where=build_date_overlap_filter(
            event_times_df.limit(0), "30 MINUTES", "day", "day"
        ),
    ).isEmpty()
