"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest

from parcelflow.cli import discover_jobs
from parcelflow.operators.messages import decode_events
from parcelflow.operators.notifications import (
    build_notification_log,
    throttle_notifications,
)
from parcelflow.operators.orders import create_orders
from parcelflow.operators.pricing import price_requests
from parcelflow.sources.operational import OperationalTables
from tests.support import get_final_plan, settings


@pytest.fixture
def plan_of(spark, sample_data):
    """Yield a function that returns a job's physical plan, with auto-broadcast disabled to simulate large tables."""

    def get_job_plan(job_name: str, scale: str = "sf0.001") -> str:
        return (
            discover_jobs()[job_name](spark, str(sample_data / scale))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        },
    ):
        yield get_job_plan


@pytest.mark.parametrize(
    "name",
    [
        "tariff_quotes",
        "stalled_shipments",
        "measure_scorecard",
        "hub_throughput_report",
        "notification_report",
        "truck_load_report",
        "manifest_arrival_check",
        "assignment_distance",
        "nearest_couriers",
        "sorting_lane_assignment",
        "recent_scans",
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(plan_of, name):
    assert not re.findall("Cartesian|Broadcast|Python|InArrow|InPandas", plan_of(name))


def test_revenue_report_pushes_down_topic_filter_and_prunes_order_columns(plan_of):
    plan = plan_of("revenue_report")
    assert "EqualTo(topic,order)" in plan
    assert (
        "ReadSchema: struct<awb:string,service_type:string,tarif_total:double,created_at:timestamp_ntz>"
        in plan
    )


def test_shipment_state_uses_partial_aggregation_without_window(plan_of):
    plan = plan_of("hub_congestion_report")
    assert "partial_min(opened_seq" in plan and "Window" not in plan


def test_throttle_applies_group_limit_before_shuffle(spark):
    hourly_df = spark.range(100).selectExpr(
        "id AS seq", "string(id % 2) AS user_id", "id DIV 50 AS hour_start"
    )
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_final_plan(throttle_notifications(hourly_df)),
    )


def test_hub_throughput_does_not_decode_shipping_topic(plan_of):
    plan = plan_of("hub_throughput_report")
    assert (
        plan.count("bus_messages.parquet") == 1
        and "Not(EqualTo(topic,shipping))" in plan
    )


def test_waybill_numbering_window_excludes_wide_order_columns(spark, sample_data):
    tables = OperationalTables(spark, str(sample_data / "sf0.001"))
    orders_df = create_orders(
        price_requests(tables.requests), tables.orders.select("awb")
    )
    plan = re.sub(
        "Relation .*", "", orders_df._jdf.queryExecution().optimizedPlan().toString()
    )
    above_window, below_window = plan.split("Window", 1)
    assert "sender_address" in above_window and "sender_address" not in below_window


def test_notification_log_filters_unattempted_events_first_and_renders_last(
    spark, sample_data
):
    tables = OperationalTables(spark, str(sample_data / "sf0.001"))
    plan = get_final_plan(
        build_notification_log(tables.send_attempts, decode_events(tables.messages))
    )
    assert (
        plan.index("Order received")
        < plan.index("Join")
        < plan.index("min_by")
        < plan.index("LeftSemi")
    )
