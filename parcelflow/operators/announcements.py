"""Build the events that the carrier's own jobs publish to the message bus.

Each function keeps its input columns and adds ``topic``, ``msg_key``, ``event_id``, ``event_type``,
``user_id``, ``occurred_at`` and the JSON ``payload``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, to_json

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.text import null_to_empty
from parcelflow.functions.times import format_compact_time, format_rfc3339

# Notification recipient used when the publishing job does not know the customer.
FALLBACK_USER = "customer@parcels.example"


def order_events(orders: DataFrame) -> DataFrame:
    """One ``order.created`` message per order, addressed to the sender."""
    return _build_events(
        orders,
        topic="order",
        event_type="order.created",
        event_id=concat(lit("EVT-ORD-"), "awb"),
        user_id=col("sender_email"),
        occurred_at=col("created_at"),
        metadata=struct("status"),
    )


def dispatch_events(assignments: DataFrame) -> DataFrame:
    """One ``package.picked_up`` message per assignment. It is sent then, not when the pickup is confirmed."""
    return _build_events(
        assignments,
        topic="shipping",
        event_type="package.picked_up",
        event_id=concat_ws(
            "-", lit("EVT-DSP"), "dispatch_id", format_compact_time("received_at")
        ),
        user_id=lit(FALLBACK_USER),
        occurred_at=col("received_at"),
        metadata=struct(
            "courier_id", lit("dispatch.assigned").alias("status"), "route_instruction"
        ),
    )


def inbound_events(hub_scans: DataFrame) -> DataFrame:
    """One ``package.in_transit`` message per hub entry scan, whether or not its parcel or hub is known."""
    scans = hub_scans.withColumns(
        {
            "awb": null_to_empty("awb"),
            "location": concat(lit("Warehouse "), null_to_empty("warehouse_id")),
        }
    )
    return _build_events(
        scans,
        topic="tracking",
        event_type="package.in_transit",
        event_id=concat_ws(
            "-", lit("EVT-INB"), "awb", format_compact_time("received_at")
        ),
        user_id=lit(FALLBACK_USER),
        occurred_at=col("received_at"),
        metadata=struct("location", lit("inventory.inbound").alias("status")),
    )


def departure_events(departures: DataFrame) -> DataFrame:
    """One ``package.in_transit`` message per parcel of each departing truck. An unknown location is left out."""
    return _build_events(
        departures.withColumn("location", concat(lit("Warehouse "), "warehouse_id")),
        topic="tracking",
        event_type="package.in_transit",
        event_id=concat_ws("-", lit("EVT-DEP"), "call_id", "awb"),
        user_id=lit(FALLBACK_USER),
        occurred_at=col("received_at"),
        metadata=struct("manifest_id", lit("DEPARTED").alias("status"), "location"),
    )


def _build_events(
    df: DataFrame,
    *,
    topic: str,
    event_type: str,
    event_id: Column,
    user_id: Column,
    occurred_at: Column,
    metadata: Column,
) -> DataFrame:
    header = {
        "topic": lit(topic),
        "msg_key": col("awb"),
        "event_id": event_id,
        "event_type": lit(event_type),
        "user_id": user_id,
        "occurred_at": occurred_at,
    }
    body = struct(
        "event_id",
        "event_type",
        "user_id",
        "awb",
        *alias_columns(occurred_at=format_rfc3339("occurred_at"), metadata=metadata),
    )
    return df.withColumns(header).withColumn(
        "payload", to_json(body, {"ignoreNullFields": "true"})
    )
