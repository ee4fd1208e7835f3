"""Per-waybill summaries that combine data from the order, hub, courier and tracking services."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelflow.functions.columns import alias_columns
from parcelflow.operators.skew import join_skewed


def get_courier_details(dispatches: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each dispatched waybill's status with its courier's current roster details."""
    couriers = roster.selectExpr("courier_id", "name AS courier_name", "vehicle_type")
    assignments = dispatches.selectExpr(
        "awb", "status AS dispatch_status", "courier_id"
    )
    return join_skewed(assignments, couriers, "courier_id", "left")


def get_truck_details(manifest_parcels: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the latest manifest each waybill was loaded on, with its truck and status."""
    latest_manifests = manifest_parcels.groupBy("awb").agg(
        *alias_columns(manifest_id="max_by(manifest_id, call_id)")
    )
    trucks = manifests.selectExpr(
        "manifest_id", "truck_id", "status AS manifest_status"
    )
    return join_skewed(latest_manifests, trucks, "manifest_id")


def get_latest_scans(scans: DataFrame) -> DataFrame:
    """Return the latest scan per waybill. Map-side aggregation avoids skew from duplicates and hot keys."""
    latest = scans.groupBy("awb").agg(
        *alias_columns(
            scan="max(struct(scanned_at, scan_id, activity_code, location_code))"
        )
    )
    return latest.selectExpr(
        "awb",
        "scan.activity_code AS last_activity",
        "scan.location_code AS last_location",
        "scan.scanned_at AS last_scanned_at",
    )


def build_waybill_summaries(
    orders: DataFrame, parcels: DataFrame, *detail_dfs: DataFrame
) -> DataFrame:
    """Return one row per waybill with an order or a parcel. Columns from inputs with no match are null.

    Statuses may conflict across services and are not reconciled.
    """
    summaries = orders.select("awb").union(parcels.select("awb")).distinct()
    order_details = orders.select("awb", "service_type", "tarif_total", "created_at")
    # Unlike a full outer join, these left joins all preserve the partitioning by waybill.
    for detail_df in (
        order_details,
        parcels.selectExpr("awb", "status AS parcel_status", "warehouse_id"),
        *detail_dfs,
    ):
        summaries = summaries.join(detail_df, "awb", "left")
    return summaries
