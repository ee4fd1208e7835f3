"""Audits and repairs for the shipment fact table: orphan events, incorrect states and stalled shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.times import hours_between
from parcelflow.operators.repeats import deduplicate_events
from parcelflow.operators.shipments import (
    IS_DELIVERY,
    NO_COURIER,
    attach_couriers,
    get_order_seq_bounds,
    build_shipment_states,
    waybill_progress,
    with_hubs,
)
from parcelflow.operators.skew import join_skewed


def find_orphan_events(
    events: DataFrame, orders: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Return events not applied to any shipment, with the ``reason`` and whether the shipment ``opens_later``."""
    orphans = find_unapplied_events(
        events, get_order_seq_bounds(events).join(orders, "awb", "left_semi"), couriers
    )
    return orphans.select("seq", "topic", "awb", "courier_id", "reason", "opens_later")


def find_unapplied_events(
    events: DataFrame, shipments: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Apply the ``find_orphan_events`` checks to a subset of events, using ``opened_seq`` from ``shipments``."""
    opened_seqs = shipments.select("awb", "opened_seq")
    classified = join_skewed(
        attach_couriers(events, couriers), opened_seqs, "awb", "left"
    ).selectExpr(
        *events.columns,
        """CASE WHEN topic = 'order' THEN if(opened_seq IS NULL, 'unknown_order', NULL)
                WHEN topic = 'shipping' AND NOT known_courier THEN 'unknown_courier'
                WHEN opened_seq IS NULL OR opened_seq > seq THEN 'no_shipment' END AS reason""",
        "coalesce(opened_seq > seq, false) AS opens_later",
    )
    return classified.where("reason IS NOT NULL")


def compute_shipment_milestones(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute when each stored order first reached each milestone, regardless of event arrival order."""
    stage_events = events.where("topic <> 'order'").selectExpr(
        "awb",
        "topic",
        "hub",
        "event_time",
        "if(topic = 'tracking', upper(status), NULL) AS stage",
    )
    milestone_conditions = {
        "picked_up_at": "topic = 'shipping'",
        "first_hub_at": "stage IN ('IN_TRANSIT', 'AT_HUB')",
        "out_for_delivery_at": "stage = 'OUT_FOR_DELIVERY'",
        "delivered_at": "stage = 'DELIVERED'",
    }
    event_summary = stage_events.groupBy("awb").agg(
        *alias_columns(
            **{
                name: f"min(event_time) FILTER (WHERE {condition})"
                for name, condition in milestone_conditions.items()
            },
            failed_attempts="count(DISTINCT if(stage = 'DELIVERY_FAILED', event_time, NULL))",
            hubs_visited="count(DISTINCT hub)",
        )
    )
    milestones = orders.select("awb", "created_at").join(event_summary, "awb", "left")
    return milestones.fillna({"failed_attempts": 0, "hubs_visited": 0})


def rebuild_by_event_time(
    events: DataFrame, orders: DataFrame, couriers: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Rebuild shipment state from deduplicated events in event-time order, including any received before their order.

    ``status_differs`` flags shipments whose rebuilt status differs from the status derived in arrival order.
    """
    updates = deduplicate_events(
        attach_couriers(events.where("topic <> 'order'"), couriers), "awb"
    )
    with_sort_key = updates.withColumn(
        "happened", expr("struct(event_time, topic = 'tracking', seq)")
    )
    latest = with_sort_key.groupBy("awb").agg(
        *alias_columns(
            latest_status="max_by(status, if(known_courier OR topic = 'tracking', happened, NULL))",
            scanned_hub="max_by(hub, if(topic = 'tracking', happened, NULL))",
            courier_id="max_by(courier_id, if(known_courier, happened, NULL))",
            delivered_at=f"max_by(local_time, if({IS_DELIVERY}, happened, NULL))",
            notification_count="count(*)",
        )
    )
    arrival_order_states = build_shipment_states(
        waybill_progress(events, couriers), orders
    ).selectExpr("awb", "created_at", "status", "order_status AS arrived_status")
    return with_hubs(arrival_order_states.join(latest, "awb", "left"), parcels).select(
        "awb",
        *alias_columns(
            order_status="coalesce(latest_status, status)",
            warehouse_id="warehouse_id",
            courier_id=coalesce("courier_id", lit(NO_COURIER)),
            actual_duration_hours=hours_between("created_at", "delivered_at"),
            notification_count="cast(coalesce(notification_count, 0) AS int)",
            status_differs="coalesce(latest_status, status) <> arrived_status",
        ),
    )


def stalled_shipments(
    shipments: DataFrame, messages: DataFrame, max_idle_hours: int = 72
) -> DataFrame:
    """Return undelivered shipments inactive for more than ``max_idle_hours`` as of the latest message."""
    as_of_time = messages.select(F.max("received_at")).scalar()
    undelivered = shipments.where("actual_duration_hours IS NULL").select(
        "awb",
        "service_type",
        "order_status",
        "warehouse_id",
        "courier_id",
        "last_heard_at",
        hours_between("last_heard_at", as_of_time).alias("silent_hours"),
    )
    return undelivered.where(col("silent_hours") > max_idle_hours)


def reconcile_tracking(shipments: DataFrame, tracking_log: DataFrame) -> DataFrame:
    """Return waybills that differ between the tracking log and the data warehouse, classified by ``finding``."""
    scan_summary = tracking_log.groupBy("awb").agg(
        *alias_columns(
            scans="count(*)",
            last_scanned_at="max(scanned_at)",
            in_log="bool_or(upper(activity_code) = 'DELIVERED')",
        )
    )
    warehouse_statuses = shipments.selectExpr(
        "awb", "actual_duration_hours IS NOT NULL AS in_warehouse"
    )
    findings = scan_summary.join(warehouse_statuses, "awb", "full").selectExpr(
        "awb",
        """CASE WHEN in_warehouse IS NULL THEN 'not_in_warehouse'
                WHEN in_log IS NULL THEN 'never_scanned'
                WHEN in_log AND NOT in_warehouse THEN 'delivered_only_in_log'
                WHEN in_warehouse AND NOT in_log THEN 'delivered_only_in_warehouse' END AS finding""",
        "coalesce(scans, 0) AS scans",
        "last_scanned_at",
    )
    return findings.where("finding IS NOT NULL")
