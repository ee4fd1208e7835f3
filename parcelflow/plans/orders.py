"""Request and order jobs: quoting, booking, listing and repricing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from parcelflow.functions.tariff import CURRENT_TARIFF, Tariff
from parcelflow.operators import orders, pricing
from parcelflow.operators.announcements import order_events
from parcelflow.operators.messages import normalize_events
from parcelflow.operators.reports import new_business_report
from parcelflow.operators.shipments import (
    SHIPMENT_SCHEMA,
    select_shipment_columns,
    fact_shipment,
    get_unpublished_orders,
)
from parcelflow.session import run_concurrently
from parcelflow.sources.files import materialize
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.schemas import OPERATIONAL_SCHEMAS
from parcelflow.sources.store import WriteMode, Store, Table
from parcelflow.sources.waybill_index import (
    INDEXED_TABLES,
    WaybillIndex,
    orders_and_parcels,
)

NEW_ORDERS = Table(
    "orders", WriteMode.APPEND, ("awb",), OPERATIONAL_SCHEMAS["parcel_orders"]
)
BOOKINGS = Table(
    "bookings",
    WriteMode.APPEND,
    ("request_id",),
    """request_id bigint, awb string, awb_prefix string, sender_email string, sender_city string,
    recipient_city string, service_type string, package_weight double, volumetric_weight double, distance double,
    tarif_total double, eta string, status string, created_at timestamp_ntz""",
)
ORDER_MESSAGES = Table(
    "outgoing/order",
    WriteMode.APPEND,
    ("msg_key",),
    """topic string, msg_key string, event_id string, event_type string, user_id string,
    occurred_at timestamp_ntz, payload string""",
)
ROUTE_DISTANCES = Table(
    "route_distances",
    WriteMode.REPLACE,
    ("origin_city", "destination_city"),
    "origin_city string, destination_city string, order_count bigint, distance_km double, base_price double",
)
SHIPMENTS_AFTER_INTAKE = Table(
    "shipments_after_intake", WriteMode.REPLACE, ("awb",), SHIPMENT_SCHEMA
)


def tariff_quotes(
    spark: SparkSession, data_dir: str, *, tariff: Tariff = CURRENT_TARIFF
) -> DataFrame:
    """Quote a price and ETA for each request without booking it."""
    return pricing.quote_shipments(OperationalTables(spark, data_dir).requests, tariff)


def order_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tariff: Tariff = CURRENT_TARIFF,
) -> DataFrame:
    """Book the requests: price them, issue waybills, store the orders and publish order events.

    Returns all bookings to date. Requests booked by an earlier run are skipped.
    """
    store = Store(spark, output_dir)
    _book_requests(OperationalTables(spark, data_dir), store, tariff)
    return store.read(BOOKINGS)


def _book_requests(tables: OperationalTables, store: Store, tariff: Tariff) -> None:
    issued_waybills = tables.orders.select("awb").union(
        store.read(NEW_ORDERS).select("awb")
    )
    new_requests = store.unseen(
        BOOKINGS, pricing.price_requests(tables.requests, tariff)
    )
    with store.load() as load:
        new_orders = load.stage(orders.create_orders(new_requests, issued_waybills))
        load.write_all(
            {
                NEW_ORDERS: new_orders,
                BOOKINGS: new_orders,
                ORDER_MESSAGES: order_events(new_orders),
            }
        )


def intake_to_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tariff: Tariff = CURRENT_TARIFF,
) -> DataFrame:
    """Book the requests, load them as shipments and report the additional revenue.

    The outgoing order messages are sequenced after all existing bus messages and decoded the same way.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    _book_requests(tables, store, tariff)
    bookings = store.read(BOOKINGS).selectExpr("awb AS msg_key", "request_id")
    last_seq = tables.messages.selectExpr("coalesce(max(seq), 0)").scalar()
    seq = (
        last_seq
        + 1
        + col("request_id")
        - bookings.selectExpr("min(request_id)").scalar()
    )
    published = store.read(ORDER_MESSAGES).join(bookings, "msg_key")
    new_messages = published.select(
        seq.alias("seq"),
        expr("occurred_at AS received_at"),
        "topic",
        "msg_key",
        "payload",
    )
    events = materialize(normalize_events(tables.messages.unionByName(new_messages)))
    fact = fact_shipment(
        events,
        tables.orders.unionByName(store.read(NEW_ORDERS)),
        tables.couriers,
        tables.parcels,
    )
    return new_business_report(
        store.save(SHIPMENTS_AFTER_INTAKE, select_shipment_columns(fact)),
        store.read(BOOKINGS),
    )


def order_event_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently backfill events for stored orders whose order event never reached the message bus."""
    tables = OperationalTables(spark, data_dir)
    unpublished_orders = get_unpublished_orders(
        normalize_events(tables.messages), tables.orders
    )
    return Store(spark, output_dir).save(
        ORDER_MESSAGES, order_events(unpublished_orders)
    )


def order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all orders, newest first."""
    return orders.list_orders(OperationalTables(spark, data_dir).orders)


def promised_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's ETA into a promised delivery timestamp."""
    deadlines = orders.with_promised_times(OperationalTables(spark, data_dir).orders)
    return deadlines.select("awb", "eta", "basis", "promised_at")


def index_waybills(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Refresh copies of the order and parcel tables indexed by waybill, and return their row counts.

    Pass ``output_dir`` as ``index_dir`` to lookups and streams. Results stay correct as the tables grow, but unindexed
    rows must be scanned, so rerun this periodically. Unchanged tables are skipped.
    """
    tables = OperationalTables(spark, data_dir)
    run_concurrently(
        spark,
        *(WaybillIndex(tables, name, output_dir).refresh for name in INDEXED_TABLES),
    )
    row_counts = (
        tables.read(name).selectExpr(f"'{name}' AS name", "count(*) AS rows")
        for name in INDEXED_TABLES
    )
    return DataFrame.union(*row_counts)


def waybill_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    waybills: Sequence[str] | DataFrame | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Look up the order and parcel status for the given waybills, defaulting to all those scanned at a hub."""
    tables = OperationalTables(spark, data_dir)
    lookup_keys = orders.get_distinct_waybills(
        spark, tables.hub_scans if waybills is None else waybills
    )
    lookup_keys = materialize(lookup_keys) if index_dir else lookup_keys
    return orders.lookup_waybills(
        lookup_keys, *orders_and_parcels(tables, lookup_keys, index_dir)
    )


def tariff_repricing(
    spark: SparkSession, data_dir: str, *, tariff: Tariff = CURRENT_TARIFF
) -> DataFrame:
    """Reprice all stored orders and report the revenue from the congestion surcharge."""
    return pricing.reprice_orders(OperationalTables(spark, data_dir).orders, tariff)


def route_distance_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tariff: Tariff = CURRENT_TARIFF,
) -> DataFrame:
    """Store the typical distance and base price for each city pair as a lookup table."""
    routes = pricing.build_route_distance_table(
        OperationalTables(spark, data_dir).orders, tariff
    )
    return Store(spark, output_dir).save(ROUTE_DISTANCES, routes)
