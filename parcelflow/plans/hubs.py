"""Hub jobs: inbound scans, sorting, truck manifests and parcel flow through the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import forwarding, hub_network, hubs, manifests
from parcelflow.operators.announcements import departure_events, inbound_events
from parcelflow.operators.tracking import MOVEMENT_COLUMNS, ingest_scans
from parcelflow.plans.outgoing import publish_messages
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import WriteMode, Store, Table

PARCELS = Table(
    "parcels",
    WriteMode.UPSERT,
    ("awb",),
    """awb string, warehouse_id string, status string, is_express boolean, special_handling string,
    created_at timestamp_ntz, updated_at timestamp_ntz, scans bigint, source_scan_id bigint""",
)
PROCESSED_SCANS = Table(
    "counted_hub_scans", WriteMode.APPEND, ("scan_id",), "scan_id bigint"
)
INBOUND_MESSAGES = Table(
    "outgoing/tracking",
    WriteMode.APPEND,
    ("scan_id",),
    """scan_id bigint, topic string, msg_key string, event_id string, event_type string, user_id string,
    location string, occurred_at timestamp_ntz, payload string""",
)
DEPARTURE_MESSAGES = Table(
    "outgoing/departures",
    WriteMode.APPEND,
    ("call_id", "awb"),
    """call_id bigint, awb string, manifest_id string, topic string, msg_key string, event_id string,
    location string, occurred_at timestamp_ntz, payload string""",
)
MANIFESTS = Table(
    "manifests",
    WriteMode.UPSERT,
    ("manifest_id",),
    """manifest_id string, truck_id string, driver_name string, status string, created_at timestamp_ntz,
    status_at timestamp_ntz, create_call_id bigint, status_call_id bigint""",
)
MANIFEST_PARCELS = Table(
    "manifest_parcels",
    WriteMode.REPLACE,
    ("manifest_id", "awb"),
    "call_id bigint, manifest_id string, awb string",
)
REFUSED_ADDS = Table(
    "refused_adds",
    WriteMode.REPLACE,
    ("call_id",),
    f"{MANIFEST_PARCELS.columns}, outcome string",
)


def hub_inbound(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark scanned parcels as at the hub and publish an event per inbound scan. Reruns skip processed scans."""
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    new_scans = store.unseen(PROCESSED_SCANS, tables.hub_scans)
    parcels = hubs.apply_inbound(
        store.seeded(PARCELS, hubs.init_scan_state(tables.parcels)), new_scans
    )
    with store.load() as load:
        load.write_all(
            {
                PARCELS: parcels.where("changed OR is_new"),
                PROCESSED_SCANS: new_scans,
                INBOUND_MESSAGES: inbound_events(
                    store.unseen(INBOUND_MESSAGES, tables.hub_scans)
                ),
            }
        )
    return store.read(PARCELS).drop("created_at", "source_scan_id")


def inbound_event_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an in-transit message for each inbound hub scan."""
    messages = inbound_events(OperationalTables(spark, data_dir).hub_scans)
    return Store(spark, output_dir).save(INBOUND_MESSAGES, messages)


def special_handling_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each stored parcel's handling note from the latest hub scan that has instructions."""
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    parcels = hubs.apply_special_handling(
        store.seeded(PARCELS, hubs.init_scan_state(tables.parcels)), tables.hub_scans
    )
    return store.save(PARCELS, parcels.where("changed OR is_new")).select(
        "awb", "special_handling", "source_scan_id"
    )


def sorting_lane_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each inbound parcel a priority, a storage zone and a sorting lane at its hub."""
    tables = OperationalTables(spark, data_dir)
    return hubs.assign_sorting_lanes(tables.parcels, tables.warehouses)


def manifest_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply create, finalize, depart and receive calls to the stored truck manifest table."""
    calls = OperationalTables(spark, data_dir).manifest_calls
    store = Store(spark, output_dir)
    existing = store.read(MANIFESTS, only=calls.select("manifest_id").distinct())
    return store.save(MANIFESTS, manifests.merge_manifest_state(calls, existing)).drop(
        "create_call_id", "status_call_id"
    )


def manifest_loading(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add parcels to manifests, rejecting unknown manifests, unknown parcels and duplicate pairs."""
    tables = OperationalTables(spark, data_dir)
    calls = tables.manifest_calls
    with Store(spark, output_dir).load() as load:
        loaded_parcels = load.write(
            MANIFEST_PARCELS, manifests.loaded_parcels(calls, tables.parcels)
        )
        rejected = load.write(
            REFUSED_ADDS,
            manifests.resolve_load_outcomes(calls, loaded_parcels).where(
                "outcome <> 'loaded'"
            ),
        )
    return loaded_parcels.selectExpr("*", "'loaded' AS outcome").union(rejected)


def manifest_departure_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an in-transit message for every parcel on board at each truck departure."""
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    calls = tables.manifest_calls
    departures = manifests.get_departing_parcels(
        calls, manifests.loaded_parcels(calls, tables.parcels), tables.hub_scans
    )
    with store.load() as load:
        publish_messages(load, DEPARTURE_MESSAGES, departure_events(departures))
    return store.read(DEPARTURE_MESSAGES)


def truck_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate parcel count, weight, volume and revenue per truck manifest."""
    tables = OperationalTables(spark, data_dir)
    calls = tables.manifest_calls
    loaded_parcels = manifests.loaded_parcels(calls, tables.parcels)
    return manifests.summarize_truck_loads(
        manifests.merge_manifest_state(calls), loaded_parcels, tables.orders
    )


def manifest_arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every parcel was scanned at the receiving hub within a day of its truck's arrival."""
    tables = OperationalTables(spark, data_dir)
    calls = tables.manifest_calls
    return manifests.check_arrivals(
        calls, manifests.loaded_parcels(calls, tables.parcels), tables.hub_scans
    )


def hub_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parcel dwell times by hub and month to identify bottlenecks."""
    return hub_network.dwell_times(
        hub_network.sessionize_hub_stays(
            _read_movements(OperationalTables(spark, data_dir))
        )
    )


def hub_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day parcel backlog for each hub."""
    return hub_network.daily_backlog(
        hub_network.sessionize_hub_stays(
            _read_movements(OperationalTables(spark, data_dir))
        )
    )


def hub_leg_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hub-to-hub legs from scans, with their traffic volumes and transit times."""
    tables = OperationalTables(spark, data_dir)
    return hub_network.leg_times(
        hub_network.hub_legs(_read_movements(tables), tables.warehouses)
    )


def fastest_hub_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest route between each pair of hubs using observed legs."""
    return hub_network.find_fastest_routes(hub_leg_times(spark, data_dir))


def destination_sorting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each inbound parcel to local delivery or to its next hub."""
    tables = OperationalTables(spark, data_dir)
    forwarding_plan = forwarding.build_forwarding_plan(
        hub_leg_times(spark, data_dir), tables.warehouses
    )
    return forwarding.route_by_destination(
        tables.hub_scans, tables.orders, tables.warehouses, forwarding_plan
    )


def _read_movements(tables: OperationalTables) -> DataFrame:
    return ingest_scans(tables.tracking_scans, *MOVEMENT_COLUMNS)
