"""Event-level history of shipment states. The shipment fact table keeps only the latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull

from parcelflow.functions.places import DEFAULT_HUB
from parcelflow.operators.shipments import (
    NO_COURIER,
    attach_couriers,
    get_order_seq_bounds,
)
from parcelflow.operators.skew import build_skew_aware_window, join_skewed
from parcelflow.sources.files import materialize


def get_applied_events(
    events: DataFrame, opened_seqs: DataFrame, orders: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Return the events that set a shipment's ``order_status``, joined to their orders.

    Includes all events at or after the waybill's ``opened_seq``, except shipping events with an unknown courier.
    """
    shipments = orders.withColumnRenamed("status", "first_status").join(
        opened_seqs.select("awb", "opened_seq"), "awb"
    )
    valid_events = attach_couriers(events, couriers).where(
        "topic <> 'shipping' OR known_courier"
    )
    applied_events = join_skewed(valid_events, shipments, "awb").where(
        "seq >= opened_seq"
    )
    return applied_events.withColumn("order_status", coalesce("status", "first_status"))


def build_state_history(
    events: DataFrame, orders: DataFrame, couriers: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with a new ``version`` whenever a shipment's status, hub or courier changes.

    Each version is valid from the event that changed the state until the next change. All window operations share one
    shuffle, in which waybills with very many events are split into slices to mitigate skew.
    """
    orders_with_hub = orders.join(
        parcels.selectExpr("awb", "warehouse_id AS first_hub"), "awb", "left"
    )
    updates = get_applied_events(
        events, get_order_seq_bounds(events), orders_with_hub, couriers
    ).selectExpr(
        "awb",
        "seq AS from_seq",
        "received_at AS valid_from",
        "order_status",
        f"if(topic = 'order', coalesce(first_hub, '{DEFAULT_HUB}'), hub) AS new_hub",
        "courier_id AS new_courier",
    )
    state = expr(
        f"struct(order_status, warehouse_id, coalesce(courier_id, '{NO_COURIER}') AS courier_id)"
    )
    versions = (
        build_skew_aware_window(materialize(updates), ["awb"], ["from_seq"])
        .last_known("warehouse_id", "new_hub")
        .last_known("courier_id", "new_courier")
        .then()
        .previous("state_before", state)
        .where(~state.eqNullSafe(col("state_before")))
        .numbered("version")
        .following("to_seq", "from_seq")
        .following("valid_to", "valid_from")
    )
    return versions.rows.fillna({"courier_id": NO_COURIER}).withColumn(
        "is_current", isnull("to_seq")
    )
