"""Build the accumulating snapshot fact, one row per shipment, from canonical events.

A shipment opens with the first order event of a stored order, and later events apply in arrival order
(``seq``). Each column is last-write-wins, so no replay is needed: a waybill's events are aggregated into a
small *progress* row holding the latest event of each type. This uses partial aggregation before the shuffle,
so it tolerates skewed waybills, and progress rows from different periods can be merged in any order.
Whether an event arrived after the shipment opened is checked on the progress row.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, upper, when

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.places import DEFAULT_HUB, location
from parcelflow.functions.times import date_key, hours_between
from parcelflow.operators.duration import heuristic_durations
from parcelflow.operators.skew import join_skewed

NO_COURIER = "N/A"
COURIER_SHARE = 0.7

# Courier rating by vehicle keyword. The first keyword found in the upper-cased vehicle type applies.
VEHICLE_RATINGS = {"MOTOR": 4.8, "CAR": 4.7, "VAN": 4.7, "TRUCK": 4.6}
OTHER_VEHICLE_RATING = 4.7

# The shipment fact with its dimension keys resolved, as exposed to reports and other consumers.
SHIPMENT_SCHEMA = """
    awb string, date_key int, origin_province string, origin_city string, destination_province string,
    destination_city string, service_type string, warehouse_id string, order_status string, courier_id string,
    tarif_total double, distance_km double, package_weight double, volumetric_weight double,
    predicted_duration_hours double, actual_duration_hours double, eta_prediction_error double,
    driver_earnings double, driver_rating double, notification_count int"""
SHIPMENT_COLUMNS = tuple(column.split()[0] for column in SHIPMENT_SCHEMA.split(","))

# A progress row: the first and last order event, and the last known-courier pickup, scan and delivery.
PROGRESS_SCHEMA = """
    awb string, opened_seq bigint, last_order_seq bigint,
    pickup struct<seq: bigint, courier_id: string, vehicle_type: string>,
    scan struct<seq: bigint, status: string, hub: string>,
    delivery struct<seq: bigint, local_time: timestamp_ntz>,
    last_seq bigint, last_heard_at timestamp_ntz"""
_LAST_WRITE_WINS_COLUMNS = (
    "last_order_seq",
    "pickup",
    "scan",
    "delivery",
    "last_seq",
    "last_heard_at",
)

IS_DELIVERY = "topic = 'tracking' AND upper(status) = 'DELIVERED'"


def attach_couriers(events: DataFrame, couriers: DataFrame) -> DataFrame:
    """Add ``known_courier`` to all events, and ``vehicle_type`` to shipping events with a known courier.

    Only shipping events are joined; the others have a null join key and would skew into one partition.
    """
    courier_lookup = couriers.selectExpr(
        "courier_id", "vehicle_type", "true AS known_courier"
    )
    shipping_events = join_skewed(
        events.where("topic = 'shipping'"), courier_lookup, "courier_id", "left"
    )
    all_events = events.where("topic <> 'shipping'").unionByName(
        shipping_events, allowMissingColumns=True
    )
    return all_events.fillna({"known_courier": False})


def enrich_events(
    events: DataFrame,
    orders: DataFrame,
    couriers: DataFrame,
    parcels: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Enrich each event with its order, courier vehicle and hub. Unmatched events are kept with nulls.

    Order events use the parcel's first hub; tracking events use their own hub.
    """
    order_columns = (
        "service_type",
        "tarif_total",
        "has_insurance",
        "sender_city",
        "recipient_city",
        "created_at",
    )
    order_lookup = orders.select("awb", *order_columns).join(
        parcels.selectExpr("awb", "warehouse_id AS first_hub"), "awb", "left"
    )
    with_orders = join_skewed(
        attach_couriers(events, couriers),
        order_lookup.fillna({"first_hub": DEFAULT_HUB}),
        "awb",
        "left",
    )
    with_warehouse_id = with_orders.withColumn(
        "warehouse_id", expr("if(topic = 'order', first_hub, hub)")
    )
    hubs = warehouses.selectExpr("warehouse_id", "name AS warehouse_name", "region")
    enriched = join_skewed(with_warehouse_id, hubs, "warehouse_id", "left")
    return enriched.select(
        "seq",
        "topic",
        "awb",
        "courier_id",
        *order_columns,
        "vehicle_type",
        *hubs.columns,
    )


def waybill_progress(events: DataFrame, couriers: DataFrame) -> DataFrame:
    """Return one progress row per waybill, including waybills with no order event."""
    return merge_progress(events_to_progress(attach_couriers(events, couriers)))


def events_to_progress(events: DataFrame) -> DataFrame:
    """Convert each event returned by ``attach_couriers`` to a progress row."""
    return events.selectExpr(
        "awb",
        "if(topic = 'order', seq, NULL) AS opened_seq",
        "if(topic = 'order', seq, NULL) AS last_order_seq",
        "if(known_courier, struct(seq, courier_id, vehicle_type), NULL) AS pickup",
        "if(topic = 'tracking', struct(seq, status, hub), NULL) AS scan",
        f"if({IS_DELIVERY}, struct(seq, local_time), NULL) AS delivery",
        "seq AS last_seq",
        "received_at AS last_heard_at",
    )


def merge_progress(
    progress: DataFrame, previous: DataFrame | None = None, **extra_aggs: str
) -> DataFrame:
    """Merge ``progress`` and any ``previous`` rows from other periods into one row per waybill, adding ``extra_aggs``."""
    combined = (
        progress
        if previous is None
        else progress.union(previous.selectExpr(*progress.columns))
    )
    latest_aggs = {name: f"max({name})" for name in _LAST_WRITE_WINS_COLUMNS}
    return combined.groupBy("awb").agg(
        *alias_columns(opened_seq="min(opened_seq)", **latest_aggs, **extra_aggs)
    )


def get_order_seq_bounds(events: DataFrame) -> DataFrame:
    """Return the ``seq`` of the first and last order event for each waybill that has one."""
    orders_by_awb = events.where("topic = 'order'").groupBy("awb")
    return orders_by_awb.agg(
        *alias_columns(opened_seq="min(seq)", last_order_seq="max(seq)")
    )


def count_notifications(events: DataFrame, opened_waybills: DataFrame) -> DataFrame:
    """Count each waybill's shipping and tracking events after its ``opened_seq`` as ``notification_count``."""
    notifications = events.where("topic <> 'order'").select("awb", "seq")
    after_opening = join_skewed(
        notifications, opened_waybills.select("awb", "opened_seq"), "awb"
    ).where("seq > opened_seq")
    return after_opening.groupBy("awb").agg(
        *alias_columns(notification_count="count(*)")
    )


def with_order_facts(orders: DataFrame) -> DataFrame:
    """Add the columns derived from the order alone: date, origin, destination, weights and predicted duration."""
    with_locations = heuristic_durations(orders).withColumns(
        _build_date_and_location_columns()
    )
    return with_locations.selectExpr(
        "*",
        "origin.province AS origin_province",
        "origin.city_kabupaten AS origin_city",
        "destination.province AS destination_province",
        "destination.city_kabupaten AS destination_city",
    )


@cache
def _build_date_and_location_columns() -> dict[str, Column]:
    return {
        "date_key": date_key("created_at"),
        "origin": location("sender_city"),
        "destination": location("recipient_city"),
    }


def get_published_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders that have an order event, enriched by ``with_order_facts``. Only the order topic is decoded."""
    return with_order_facts(orders.join(get_order_seq_bounds(events), "awb"))


def get_unpublished_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return stored orders that have no order event and therefore no shipment."""
    return orders.join(get_order_seq_bounds(events), "awb", "left_anti")


def build_shipments_with_durations(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Build shipments with order facts and delivery outcomes, without joining couriers."""
    # The first filter is implied by the second, but only the first can be pushed down ahead of decoding.
    events_by_awb = (
        events.where("topic <> 'shipping'")
        .where(f"topic = 'order' OR {IS_DELIVERY}")
        .groupBy("awb")
    )
    deliveries = events_by_awb.agg(
        *alias_columns(
            opened_seq="min(if(topic = 'order', seq, NULL))",
            delivery_seq="max(if(topic = 'tracking', seq, NULL))",
            local_time="max_by(local_time, if(topic = 'tracking', seq, NULL))",
        )
    )
    opened_waybills = deliveries.where("opened_seq IS NOT NULL").selectExpr(
        "awb", "if(delivery_seq > opened_seq, local_time, NULL) AS delivered_at"
    )
    return with_delivery_outcomes(with_order_facts(orders.join(opened_waybills, "awb")))


def build_shipments_with_scans(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Build shipments with order facts and ``scanned_hub``, without joining couriers."""
    aggs = alias_columns(
        announced="bool_or(topic = 'order')", scanned_hub="max_by(hub, seq)"
    )
    latest_hubs = events.where("topic <> 'shipping'").groupBy("awb").agg(*aggs)
    return with_order_facts(orders.join(latest_hubs.where("announced"), "awb"))


def build_shipment_states(progress: DataFrame, orders: DataFrame) -> DataFrame:
    """Derive status, courier and duration for each opened waybill in ``progress`` that has a stored order.

    A repeated order event resets the status and the hub, but keeps the courier and the delivery.
    ``scanned_hub`` is null while the shipment is still at its first hub; see ``with_hubs``.
    """
    states = orders.join(progress.where("opened_seq IS NOT NULL"), "awb").selectExpr(
        "*",
        """CASE greatest(last_order_seq, pickup.seq, scan.seq)
               WHEN scan.seq THEN scan.status
               WHEN pickup.seq THEN 'PICKED_UP'
               ELSE status END AS order_status""",
        "if(scan.seq > last_order_seq, scan.hub, NULL) AS scanned_hub",
        "if(pickup.seq > opened_seq, pickup, NULL) AS courier",
        "if(delivery.seq > opened_seq, delivery.local_time, NULL) AS delivered_at",
    )
    return with_delivery_outcomes(with_driver_measures(with_order_facts(states)))


def with_driver_measures(shipments: DataFrame) -> DataFrame:
    """Add ``courier_id``, ``driver_earnings`` and ``driver_rating`` from the nullable struct ``courier``."""
    has_courier = isnotnull("courier")
    return shipments.withColumns(
        {
            "courier_id": coalesce("courier.courier_id", lit(NO_COURIER)),
            "driver_earnings": when(
                has_courier, col("tarif_total") * COURIER_SHARE
            ).otherwise(0.0),
            "driver_rating": when(
                has_courier, _get_vehicle_rating(upper("courier.vehicle_type"))
            ).otherwise(0.0),
        }
    )


def _get_vehicle_rating(vehicle_type: Column) -> Column:
    matches = (
        when(vehicle_type.contains(keyword), rating)
        for keyword, rating in VEHICLE_RATINGS.items()
    )
    return coalesce(*matches, lit(OTHER_VEHICLE_RATING))


def with_delivery_outcomes(shipments: DataFrame) -> DataFrame:
    """Add the hours from creation to ``delivered_at`` and the ETA error (actual minus predicted).

    The delivery time comes from the scanner's clock, so clock skew can make the duration negative.
    """
    with_duration = shipments.withColumn(
        "actual_duration_hours", hours_between("created_at", "delivered_at")
    )
    return with_duration.withColumn(
        "eta_prediction_error", expr("actual_duration_hours - predicted_duration_hours")
    )


def with_hubs(shipments: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add ``first_hub``, where the parcel entered the network, and the last known ``warehouse_id``."""
    joined = shipments.join(
        parcels.selectExpr("awb", "warehouse_id AS first_hub"), "awb", "left"
    )
    with_first_hub = joined.fillna({"first_hub": DEFAULT_HUB})
    return with_first_hub.withColumn(
        "warehouse_id", coalesce("scanned_hub", "first_hub")
    )


def build_updated_shipments(
    progress: DataFrame, orders: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Build shipment states with hubs for the stored ``progress`` rows updated by one load."""
    # A left outer join cannot broadcast its small left side and would shuffle all parcels.
    # Pre-filter them with a semi join, which can broadcast the progress rows.
    return with_hubs(
        build_shipment_states(progress, orders),
        parcels.join(progress, "awb", "left_semi"),
    )


def filter_assigned_shipments(shipments: DataFrame) -> DataFrame:
    """Return shipments that have an assigned courier."""
    return shipments.where(col("courier_id") != NO_COURIER)


def fact_shipment(
    events: DataFrame, orders: DataFrame, couriers: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Build the complete shipment fact without persisting any state."""
    return with_notification_counts(
        with_hubs(
            build_shipment_states(waybill_progress(events, couriers), orders), parcels
        ),
        events,
    )


def with_notification_counts(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Add each shipment's ``notification_count``."""
    with_counts = shipments.join(
        count_notifications(events, get_order_seq_bounds(events)), "awb", "left"
    )
    return with_counts.fillna({"notification_count": 0})


def select_shipment_columns(shipments: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the ``SHIPMENT_SCHEMA`` columns plus the SQL expressions in ``extra_exprs``."""
    typed = shipments.withColumn(
        "notification_count", col("notification_count").cast("int")
    )
    return typed.selectExpr(*SHIPMENT_COLUMNS, *extra_exprs)


def fact_notification(events: DataFrame) -> DataFrame:
    """Infer one notification per event: a push for shipping events and an email for tracking events.

    Actual provider responses are recorded in the notification log, not in this fact.
    """
    return events.where("topic <> 'order'").select(
        "seq",
        "awb",
        *alias_columns(
            channel="if(topic = 'shipping', 'push', 'email')",
            event_type="""if(topic = 'shipping',
                             coalesce(event_type, 'package.picked_up'),
                             concat('package.', lower(status)))""",
            success="true",
            notif_at="local_time",
            date_key=date_key("local_time"),
        ),
    )
