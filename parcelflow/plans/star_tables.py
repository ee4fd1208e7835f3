"""Table definitions, incremental merge logic and readers for the stored star schema.

Initial loads, incremental merges and streaming micro-batches all run ``write_messages`` and ``write_shipments``. These
write only the affected rows and produce the same tables regardless of how messages are split across loads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, struct, when

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.places import LOCATION_LEVELS
from parcelflow.functions.tariff import IS_EXPRESS
from parcelflow.operators import dimensions, shipments
from parcelflow.operators.messages import (
    decode_events,
    interpret_events,
    filter_invalid_messages,
    filter_valid_events,
)
from parcelflow.operators.skew import join_skewed
from parcelflow.session import in_background
from parcelflow.sources.database import Relation
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import Load, WriteMode, Store, Table
from parcelflow.sources.waybill_index import orders_and_parcels

DIM_DATE = Table(
    "dim_date",
    WriteMode.UPSERT,
    ("date_key",),
    """date_key int, full_date date, day_of_week string, month_num smallint, month_name string,
    quarter smallint, year smallint, is_weekend boolean""",
)
DIM_LOCATION = Table(
    "dim_location",
    WriteMode.UPSERT,
    ("location_key",),
    """location_key bigint, province string, city_kabupaten string, district_kecamatan string,
    subdistrict_kelurahan string""",
)
DIM_WAREHOUSE = Table(
    "dim_warehouse",
    WriteMode.UPSERT,
    ("warehouse_id",),
    """warehouse_key bigint, warehouse_id string, warehouse_name string, city string, region string,
    warehouse_type string""",
)
DIM_SERVICE = Table(
    "dim_service",
    WriteMode.UPSERT,
    ("service_type",),
    """service_key bigint, service_type string, has_insurance boolean, has_packing boolean,
    base_price_per_km double, insurance_fee double""",
)
DIM_NOTIFICATION_TYPE = Table(
    "dim_notification_type",
    WriteMode.UPSERT,
    ("notif_type_key",),
    "notif_type_key bigint, channel string, event_type string",
)
FACT_SHIPMENT = Table(
    "fact_shipment",
    WriteMode.UPSERT,
    ("awb",),
    """shipment_key bigint, awb string, date_key int, origin_location_key bigint,
    destination_location_key bigint, warehouse_key bigint, service_key bigint, order_status string,
    courier_id string, tarif_total double, distance_km double, package_weight double, volumetric_weight double,
    predicted_duration_hours double, actual_duration_hours double, eta_prediction_error double,
    driver_earnings double, driver_rating double, notification_count bigint,
    eta string, has_insurance boolean, has_packing boolean,
    created_at timestamp_ntz, delivered_at timestamp_ntz, last_heard_at timestamp_ntz,
    etl_loaded_at timestamp_ntz, last_load int""",
    monthly=True,
)
FACT_NOTIFICATION = Table(
    "fact_notification",
    WriteMode.APPEND,
    ("seq",),
    """seq bigint, awb string, date_key int, notif_type_key bigint, success boolean, notif_at timestamp_ntz,
    etl_loaded_at timestamp_ntz""",
    monthly=True,
)
QUARANTINE = Table(
    "quarantine",
    WriteMode.APPEND,
    ("seq",),
    "seq bigint, topic string, received_at timestamp_ntz, reason string, payload string",
)

# State tables carried over between incremental loads.
MESSAGE_LOG = Table(
    "state/message_log",
    WriteMode.APPEND,
    ("seq",),
    """seq bigint, topic string, received_at timestamp_ntz, event_id string, event_type string, awb string,
    status string, hub string, courier_id string, event_time timestamp_ntz, local_time timestamp_ntz,
    reason string, payload string""",
)
WAYBILL_PROGRESS = Table(
    "state/waybill_progress",
    WriteMode.UPSERT,
    ("awb",),
    f"""{shipments.PROGRESS_SCHEMA}, notification_count bigint,
    inserted struct<shipment_key: bigint, etl_loaded_at: timestamp_ntz>""",
)
SERVICE_USAGE = Table(
    "state/service_usage",
    WriteMode.REPLACE,
    ("service_type",),
    """service_type string,
    first_order struct<seq: bigint, has_insurance: boolean, has_packing: boolean>,
    last_order struct<seq: bigint, has_insurance: boolean, has_packing: boolean>""",
)

# Relational database definitions for the star schema, with dimensions before facts.
RELATIONS = (
    Relation(DIM_DATE, "date_key"),
    Relation(DIM_LOCATION, "location_key", LOCATION_LEVELS),
    Relation(DIM_WAREHOUSE, "warehouse_key", ("warehouse_id",)),
    Relation(DIM_SERVICE, "service_key", ("service_type",)),
    Relation(DIM_NOTIFICATION_TYPE, "notif_type_key", ("channel", "event_type")),
    Relation(
        FACT_SHIPMENT,
        "shipment_key",
        ("awb",),
        references={
            "date_key": DIM_DATE,
            "origin_location_key": DIM_LOCATION,
            "destination_location_key": DIM_LOCATION,
            "warehouse_key": DIM_WAREHOUSE,
            "service_key": DIM_SERVICE,
        },
    ),
    Relation(
        FACT_NOTIFICATION,
        "seq",
        references={"date_key": DIM_DATE, "notif_type_key": DIM_NOTIFICATION_TYPE},
    ),
)


def open_star(spark: SparkSession, star_dir: str) -> Store:
    """Open the star schema written to ``star_dir`` by a batch load or stream."""
    store = Store(spark, star_dir)
    if FACT_SHIPMENT.name not in store.tables:
        raise ValueError(f"{star_dir} holds no star schema")
    return store


def create_star(store: Store) -> None:
    """Create the seven star schema tables and populate the date dimension, unless the schema already exists."""
    if not store.parts(DIM_DATE):
        with store.load() as load:
            load.write(
                DIM_DATE, dimensions.dim_date(dimensions.calendar_dates(store.spark))
            )
            load.create(*(relation.table for relation in RELATIONS))


def write_star(
    store: Store,
    messages: DataFrame,
    tables: OperationalTables,
    index_dir: str | None = None,
) -> None:
    """Merge unprocessed ``messages`` into the star schema. An already loaded schema is unchanged if there are none."""
    if "stream" in store.notes:
        raise ValueError(
            f"{store.root} belongs to the stream {store.notes['stream']!r}, which alone knows its state"
        )
    new_messages = store.unseen(MESSAGE_LOG, messages)
    if not (store.parts(MESSAGE_LOG) and new_messages.isEmpty()):
        with store.load() as load:
            merge_messages(load, new_messages, tables, index_dir)


def merge_messages(
    load: Load, messages: DataFrame, tables: OperationalTables, index_dir: str | None
) -> None:
    """Merge new raw messages into all fact and dimension tables, and quarantine invalid messages."""
    log_entries = load.write(MESSAGE_LOG, build_message_log_entries(messages))
    events = filter_valid_events(log_entries)
    with in_background(tables.spark, lambda: write_messages(load, log_entries)):
        progress = load.write(
            WAYBILL_PROGRESS, _update_waybill_progress(load, events, tables.couriers)
        )
        updated_states = shipments.build_updated_shipments(
            progress, *orders_and_parcels(tables, progress, index_dir)
        )
        write_shipments(
            load, events, stage_facts(load, updated_states), tables.warehouses
        )


def build_message_log_entries(messages: DataFrame) -> DataFrame:
    """Decode raw messages into message log rows so that downstream steps do not have to parse the JSON again."""
    return interpret_events(decode_events(messages)).withColumn(
        "payload", expr("if(reason IS NULL, NULL, payload)")
    )


def stage_facts(load: Load, shipment_states: DataFrame) -> DataFrame:
    """Stage fact rows for the shipments affected by a load, with the extra columns needed to build the dimensions.

    If an order record arrives after its order event was loaded, the shipment appears with its next event.
    """
    facts = dimensions.resolve_dimension_keys(shipment_states).selectExpr(
        "*", "inserted.*"
    )
    dimension_columns = "origin destination first_hub warehouse_id service_type opened_seq last_order_seq".split()
    fact_columns = (name for name in FACT_SHIPMENT.schema.names if name != "last_load")
    return load.stage(facts.selectExpr(*fact_columns, *dimension_columns))


def write_messages(load: Load, log_entries: DataFrame) -> None:
    """Write the notification and quarantine tables, which depend only on new message log entries."""
    notifications = shipments.fact_notification(
        filter_valid_events(log_entries)
    ).withColumn("etl_loaded_at", _load_start_timestamp(load))
    load.write_all(
        {
            FACT_NOTIFICATION: dimensions.with_notification_type_key(notifications),
            DIM_NOTIFICATION_TYPE: dimensions.dim_notification_type(notifications),
            QUARANTINE: filter_invalid_messages(log_entries),
        }
    )


def write_shipments(
    load: Load, events: DataFrame, touched: DataFrame, warehouses: DataFrame
) -> None:
    """Upsert the staged shipment facts in ``touched`` and the dimension rows derived from them and ``events``."""
    store = load.store
    service_usage = dimensions.service_usage(touched, store.read(SERVICE_USAGE))
    dates = dimensions.fact_dates(touched, shipments.fact_notification(events))
    if not store.parts(DIM_DATE):
        dates = dates.union(dimensions.calendar_dates(store.spark))
    load.write_all(
        {
            FACT_SHIPMENT: touched.withColumn("last_load", lit(load.number)),
            DIM_DATE: dimensions.dim_date(dates),
            DIM_LOCATION: dimensions.dim_location(touched),
            DIM_WAREHOUSE: dimensions.dim_warehouse(
                touched.select("first_hub"), events, warehouses
            ),
            DIM_SERVICE: dimensions.dim_service(service_usage),
            SERVICE_USAGE: service_usage,
        }
    )


def _load_start_timestamp(load: Load) -> Column:
    return lit(load.started_at.isoformat()).cast("timestamp_ntz")


def _update_waybill_progress(
    load: Load, events: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Return updated progress rows, with cumulative notification counts, for the waybills in ``events``.

    ``inserted`` is set once, when an order event opens the shipment. That event's ``seq`` becomes the surrogate key.
    """
    store = load.store
    events_to_count = events.select("awb", "topic", "seq")
    previous_progress = load.look_up(WAYBILL_PROGRESS, events)
    if store.parts(WAYBILL_PROGRESS):
        events_to_count = _backfill_uncounted_events(
            events_to_count, store, previous_progress
        )
    order_seqs = previous_progress.select("awb", "opened_seq").union(
        events.where("topic = 'order'").select("awb", "seq")
    )
    new_counts = shipments.count_notifications(
        events_to_count,
        order_seqs.groupBy("awb").agg(*alias_columns(opened_seq="min(opened_seq)")),
    )
    progress = (
        shipments.merge_progress(
            shipments.waybill_progress(events, couriers), previous_progress
        )
        .join(new_counts, "awb", "left")
        .join(
            previous_progress.selectExpr(
                "awb", "notification_count AS counted", "inserted"
            ),
            "awb",
            "left",
        )
    )
    insert_metadata = struct(
        *alias_columns(
            shipment_key="opened_seq", etl_loaded_at=_load_start_timestamp(load)
        )
    )
    return progress.withColumns(
        {
            "notification_count": expr(
                "coalesce(counted, 0) + coalesce(notification_count, 0)"
            ),
            "inserted": coalesce(
                "inserted", when(isnotnull("opened_seq"), insert_metadata)
            ),
        }
    )


def _backfill_uncounted_events(
    events: DataFrame, store: Store, previous_progress: DataFrame
) -> DataFrame:
    """Add logged events that were not counted because an order event preceding them arrived in the current load.

    This only happens when periods are loaded out of order, so the message log scan is normally skipped.
    """
    late_orders = (
        previous_progress.selectExpr("awb", "opened_seq AS counted_from", "last_seq")
        .join(shipments.get_order_seq_bounds(events), "awb")
        .where("opened_seq < coalesce(counted_from, last_seq)")
    )
    if late_orders.isEmpty():
        return events
    logged_events = join_skewed(
        filter_valid_events(store.read(MESSAGE_LOG)), late_orders, "awb"
    )
    return events.union(
        logged_events.where("counted_from IS NULL OR seq < counted_from").select(
            *events.columns
        )
    )


def denormalize_shipments(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Join the shipment fact to its location, service and warehouse dimensions, loading each with ``read_table``."""
    fact = read_table(FACT_SHIPMENT)
    locations = read_table(DIM_LOCATION)
    for role in ("origin", "destination"):
        join_key = f"{role}_location_key"
        select_exprs = (
            f"location_key AS {join_key}",
            f"province AS {role}_province",
            f"city_kabupaten AS {role}_city",
        )
        fact = join_skewed(fact, locations.selectExpr(*select_exprs), join_key)
    services = read_table(DIM_SERVICE).selectExpr(
        "service_key", "service_type", f"{IS_EXPRESS} AS is_express"
    )
    fact = join_skewed(fact, services, "service_key")
    return join_skewed(
        fact,
        read_table(DIM_WAREHOUSE).select("warehouse_key", "warehouse_id"),
        "warehouse_key",
    )
