"""Shipment streams: star schema, consumer health, change feed, dashboard metrics and pickup deadlines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

from parcelflow.operators import consumer_health, dashboard, shipments
from parcelflow.operators.pickup_deadlines import (
    PICKUP_HOURS,
    get_first_order_events,
    check_pickup_deadlines,
)
from parcelflow.operators.shipment_audits import find_unapplied_events
from parcelflow.plans import star_tables
from parcelflow.plans.dashboard import DASHBOARD
from parcelflow.session import in_background, run_concurrently
from parcelflow.sources.operational import OperationalTables, ServiceDatabases
from parcelflow.sources.store import (
    Load,
    WriteMode,
    Store,
    Table,
    build_month_filter_from_rows,
)
from parcelflow.streaming.consumer import Feed, run_stream
from parcelflow.streaming.feeds import ReplayFeed
from parcelflow.streaming.state import (
    union_with_state,
    build_date_overlap_filter,
    split_state,
)
from parcelflow.streaming.waybills import EARLY_EVENTS, WaybillBatch, run_waybill_stream

SHIPMENT_CHANGES = Table(
    "shipment_changes",
    WriteMode.APPEND,
    ("awb", "change_number"),
    """awb string, order_status string, warehouse_id string, courier_id string, actual_duration_hours double,
    notification_count int, last_seq bigint, change_number int""",
)
CONSUMER_HEALTH = Table(
    "consumer_health",
    WriteMode.REPLACE,
    ("topic", "hour_start"),
    """topic string, hour_start timestamp_ntz, messages bigint, applied bigint, orphaned bigint, quarantined bigint,
    stale bigint, last_seq bigint""",
)
# Early events that are no longer orphaned because an order event with a lower sequence number arrived late.
MATCHED_EARLY_EVENTS = Table(
    "state/adopted_events", WriteMode.APPEND, EARLY_EVENTS.key, EARLY_EVENTS.columns
)
# Each shipment's contribution to the dashboard aggregates. A streaming aggregation emits the new row, not the old one.
AGGREGATED_SHIPMENTS = Table(
    "state/tallied_shipments",
    WriteMode.UPSERT,
    ("awb",),
    """awb string, date_key int, service_type string, warehouse_id string, courier_id string,
    tarif_total double, actual_duration_hours double, driver_earnings double, driver_rating double""",
    monthly=True,
)
DASHBOARD_AGGREGATES = Table(
    "state/tallies",
    WriteMode.REPLACE,
    ("facet", "label"),
    """facet string, label string, items bigint, revenue double, timed bigint, hours double, earnings double,
    rating double, successes bigint""",
)
MONITORED_ORDERS = Table(
    "watched_orders",
    WriteMode.UPSERT,
    ("awb",),
    "awb string, order_seq bigint, ordered_at timestamp_ntz, picked_up_at timestamp_ntz, outcome string",
)
MISSED_PICKUPS = Table(
    "missed_pickups", WriteMode.UPSERT, ("awb",), "awb string, ordered_at timestamp_ntz"
)
PENDING_ORDERS = Table(
    "state/waiting_orders",
    WriteMode.REPLACE,
    MONITORED_ORDERS.key,
    MONITORED_ORDERS.columns,
)
PICKUP_TIMES = Table(
    "state/pickup_times",
    WriteMode.APPEND,
    (),
    "awb string, received_at timestamp_ntz, received_on date",
)
BUS_CLOCK = Table("state/bus_clock", WriteMode.REPLACE, (), "received_at timestamp_ntz")


def star_schema_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = ReplayFeed(),
    index_dir: str | None = None,
    databases: ServiceDatabases = ServiceDatabases(),
) -> DataFrame:
    """Incrementally update all fact and dimension tables of the star schema as messages arrive."""
    tables = OperationalTables(spark, data_dir, databases)
    store = Store(spark, output_dir)
    star_tables.create_star(store)
    run_waybill_stream(
        "star_schema", feed, tables, store, index_dir, partial(_merge_into_star, tables)
    )
    return shipments.select_shipment_columns(
        star_tables.denormalize_shipments(store.read)
    )


def _merge_into_star(
    tables: OperationalTables,
    load: Load,
    batch: WaybillBatch,
    *also: Callable[[DataFrame], None],
) -> None:
    """Merge a batch into the star schema, concurrently running the ``also`` callbacks on its affected shipments."""
    with in_background(
        tables.spark,
        lambda: star_tables.write_messages(load, batch.log),
        lambda: load.write_all(
            {star_tables.MESSAGE_LOG: batch.log, EARLY_EVENTS: batch.early_events()}
        ),
    ):
        touched = star_tables.stage_facts(load, batch.counted_shipments(load.store))
        write_shipments = partial(
            star_tables.write_shipments,
            load,
            batch.events,
            warehouses=tables.warehouses,
        )
        run_concurrently(
            tables.spark,
            *(partial(callback, touched) for callback in (write_shipments, *also)),
        )


def stream_consumer_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = ReplayFeed(),
    index_dir: str | None = None,
    databases: ServiceDatabases = ServiceDatabases(),
) -> DataFrame:
    """Update the star schema and the dashboard, and count message outcomes by topic and hour.

    A message is ``applied`` to a shipment, ``orphaned`` if its order or courier is missing, or ``quarantined`` if it is
    invalid. All three counts are updated in the same load as the star schema. ``list_batches`` shows whether a batch
    exceeded the dashboard's polling interval.
    """
    tables = OperationalTables(spark, data_dir, databases)
    store = Store(spark, output_dir)

    def merge_and_update_metrics(load: Load, batch: WaybillBatch) -> None:
        update_dashboard = partial(_refresh_dashboard, load, batch.events)
        update_health = partial(_update_consumer_health, tables, load, batch)
        _merge_into_star(tables, load, batch, update_dashboard, update_health)

    star_tables.create_star(store)
    run_waybill_stream(
        "consumer_health", feed, tables, store, index_dir, merge_and_update_metrics
    )
    return store.read(CONSUMER_HEALTH)


def _update_consumer_health(
    tables: OperationalTables, load: Load, batch: WaybillBatch, touched: DataFrame
) -> None:
    store = load.store
    events = batch.events
    couriers = tables.couriers
    deltas = [
        consumer_health.count_consumed_messages(batch.log),
        consumer_health.orphaned(find_unapplied_events(events, touched, couriers)),
    ]
    # Unless the batch arrived late, file statistics prune all early events.
    early_events = store.read(
        EARLY_EVENTS, where=col("seq") > events.select(F.min("seq")).scalar()
    )
    if not early_events.isEmpty():
        applied = early_events.join(
            find_unapplied_events(early_events, touched, couriers), "seq", "left_anti"
        )
        deltas.append(
            consumer_health.retract_orphan_counts(
                load.write(
                    MATCHED_EARLY_EVENTS, store.unseen(MATCHED_EARLY_EVENTS, applied)
                )
            )
        )
    load.write(
        CONSUMER_HEALTH,
        consumer_health.aggregate_health_metrics(store.read(CONSUMER_HEALTH), *deltas),
    )


def stream_shipment_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = ReplayFeed(),
    index_dir: str | None = None,
) -> DataFrame:
    """Append each affected shipment's status, hub and courier to a change feed; return the latest row per shipment."""
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)

    def emit_changes(load: Load, batch: WaybillBatch) -> None:
        touched = batch.counted_shipments(store).withColumn(
            "change_number", lit(load.number)
        )
        load.write_all({SHIPMENT_CHANGES: touched, EARLY_EVENTS: batch.early_events()})

    run_waybill_stream("shipment_state", feed, tables, store, index_dir, emit_changes)
    changes = store.read(SHIPMENT_CHANGES)
    state = struct(*changes.drop(*SHIPMENT_CHANGES.key).columns)
    return (
        changes.groupBy("awb")
        .agg(max_by(state, "change_number").alias("state"))
        .select("awb", "state.*")
    )


def stream_dashboard_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = ReplayFeed(),
    index_dir: str | None = None,
) -> DataFrame:
    """Publish an updated dashboard record after every batch.

    Each affected shipment's previous contribution is retracted from the aggregates and its new one added, so the
    metrics never need a full recompute. If there are no messages, the record contains zeros.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)

    def update_dashboard(load: Load, batch: WaybillBatch) -> None:
        _refresh_dashboard(
            load,
            batch.events,
            load.stage(batch.shipments().select(*AGGREGATED_SHIPMENTS.schema.names)),
        )

    run_waybill_stream(
        "dashboard_metrics", feed, tables, store, index_dir, update_dashboard
    )
    if not store.parts(DASHBOARD):
        store.save(
            DASHBOARD, dashboard.dashboard_metrics(store.read(DASHBOARD_AGGREGATES))
        )
    return store.read(DASHBOARD)


def _refresh_dashboard(load: Load, events: DataFrame, touched: DataFrame) -> None:
    store = load.store
    previous_shipments = store.read(
        AGGREGATED_SHIPMENTS,
        touched.select("awb"),
        build_month_filter_from_rows(touched),
    )
    aggregates = dashboard.aggregate_metric_deltas(
        store.read(DASHBOARD_AGGREGATES),
        dashboard.negate_deltas(dashboard.shipment_metric_deltas(previous_shipments)),
        dashboard.shipment_metric_deltas(touched),
        dashboard.notification_metric_deltas(shipments.fact_notification(events)),
    )
    run_concurrently(
        store.spark,
        lambda: load.write(
            DASHBOARD,
            dashboard.dashboard_metrics(load.write(DASHBOARD_AGGREGATES, aggregates)),
        ),
        lambda: load.write(AGGREGATED_SHIPMENTS, touched),
    )


def stream_pickup_deadline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = ReplayFeed(),
) -> DataFrame:
    """Match order events to shipping events, and maintain a table of orders not picked up within a day."""
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    run_stream(
        "pickup_deadline",
        feed,
        tables,
        "bus_messages",
        store,
        _check_pickup_deadlines,
        _with_first_orders,
    )
    return store.read(MONITORED_ORDERS).drop("order_seq")


def _with_first_orders(messages: DataFrame) -> DataFrame:
    """Union the message log with the first order event of each waybill.

    Topics other than order and shipping only advance the bus clock, so their messages are relabeled as tracking
    messages with no payload to decode.
    """
    is_relevant = "topic IN ('order', 'shipping')"
    overrides = {
        "topic": expr(f"if({is_relevant}, topic, 'tracking')"),
        "payload": expr(f"if({is_relevant}, payload, NULL)"),
    }
    message_log = star_tables.build_message_log_entries(
        messages.withColumns(overrides)
    ).select("seq", "topic", "received_at", "awb", "reason")
    return union_with_state(
        message_log, lambda df: get_first_order_events(df.where("reason IS NULL"))
    )


def _check_pickup_deadlines(load: Load, output: DataFrame) -> None:
    """Re-evaluate the orders referenced by the batch, plus pending orders whose deadline may have passed."""
    store, (message_log, first_orders) = load.store, split_state(load, output)
    timestamps = message_log.select("received_at").union(store.read(BUS_CLOCK))
    bus_time = load.write(
        BUS_CLOCK, timestamps.selectExpr("max(received_at) AS received_at")
    ).scalar()
    affected_orders = first_orders.where("order_seq IS NOT NULL")
    new_pickups = message_log.where("topic = 'shipping' AND reason IS NULL")
    new_pickups = new_pickups.selectExpr(
        "awb", "received_at", "to_date(received_at) AS received_on"
    )
    date_filter = build_date_overlap_filter(
        affected_orders.select("ordered_at"),
        f"{PICKUP_HOURS} HOURS",
        "received_on",
        "received_on",
    )
    pickups = new_pickups.union(store.read(PICKUP_TIMES, where=date_filter))
    monitored_orders = load.write(
        MONITORED_ORDERS,
        check_pickup_deadlines(
            affected_orders, store.read(PENDING_ORDERS), pickups, bus_time
        ),
    )
    is_overdue = (
        col("earliest_at") + expr(f"INTERVAL {PICKUP_HOURS} HOURS")
        < store.read(BUS_CLOCK).scalar()
    )
    retractions = monitored_orders.where("outcome <> 'missed'").join(
        affected_orders.where(is_overdue), "awb", "left_semi"
    )
    load.write(
        MISSED_PICKUPS,
        monitored_orders.where("outcome = 'missed'"),
        removed=retractions,
    )
    load.write_all(
        {
            PENDING_ORDERS: monitored_orders.where("outcome = 'waiting'"),
            PICKUP_TIMES: new_pickups,
        }
    )
