"""Jobs that build a summary record (dossier) per waybill for the service desk and look it up by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import dispatch, dossiers, hubs, manifests, roster
from parcelflow.operators.orders import get_distinct_waybills
from parcelflow.operators.tracking import get_accepted_scans
from parcelflow.plans.dispatch import DISPATCHES
from parcelflow.sources.keyed import KeyedTable, write_keyed
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import WriteMode, Store, Table

DOSSIERS = Table(
    "dossiers",
    WriteMode.REPLACE,
    ("awb",),
    """awb string, service_type string, tarif_total double, created_at timestamp_ntz, parcel_status string,
    warehouse_id string, dispatch_status string, courier_id string, courier_name string, vehicle_type string,
    manifest_id string, truck_id string, manifest_status string, last_activity string, last_location string,
    last_scanned_at timestamp_ntz""",
)


def waybill_dossier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return one denormalized record per waybill: order, parcel, courier, truck and latest scan."""
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    calls = tables.shipping_calls
    manifest_calls = tables.manifest_calls
    assignments = dispatch.assignments(dispatch.replay_dispatch(calls, tables.couriers))
    dispatches = dispatch.merge_dispatch_state(
        dispatch.union_confirmations(assignments, calls),
        store.read_parts(DISPATCHES, []),
    )
    couriers = roster.apply_roster_changes(
        roster.build_initial_roster(tables.couriers), roster.roster_changes(calls)
    )
    loaded_parcels = manifests.loaded_parcels(manifest_calls, tables.parcels)
    summaries = dossiers.build_waybill_summaries(
        tables.orders,
        hubs.apply_inbound(hubs.init_scan_state(tables.parcels), tables.hub_scans),
        dossiers.get_courier_details(dispatches, couriers),
        dossiers.get_truck_details(
            loaded_parcels, manifests.merge_manifest_state(manifest_calls)
        ),
        dossiers.get_latest_scans(get_accepted_scans(tables.tracking_scans)),
    )
    with store.load() as load:
        write_keyed(load, DOSSIERS, summaries)
    return store.read(DOSSIERS)


def fetch_dossiers(
    spark: SparkSession, data_dir: str, *, waybills: Sequence[str] | DataFrame
) -> DataFrame:
    """Look up summaries by waybill, reading about one page per key. ``found`` is false for unknown waybills.

    ``data_dir`` is the output directory of ``waybill_dossier``. For bulk lookups, pass a DataFrame with an ``awb`` column.
    """
    store = Store(spark, data_dir)
    lookup_keys = get_distinct_waybills(spark, waybills)
    if DOSSIERS.name not in store.tables:
        raise ValueError(f"{data_dir} holds no dossiers")
    matches = (
        KeyedTable(store, DOSSIERS).fetch(lookup_keys).selectExpr("true AS found", "*")
    )
    return lookup_keys.join(matches, "awb", "left").fillna({"found": False})
