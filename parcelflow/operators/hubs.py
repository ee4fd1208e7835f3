"""Hub operations: inbound scans, handling notes, storage zones and sorting lanes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, isnotnull

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.places import DEFAULT_HUB
from parcelflow.operators.skew import join_skewed


def init_scan_state(parcels: DataFrame) -> DataFrame:
    """Initialize the ``scans`` and ``source_scan_id`` state columns for parcels with no hub scans applied."""
    return parcels.selectExpr(
        "*", "0L AS scans", "cast(NULL AS bigint) AS source_scan_id"
    )


def apply_inbound(parcels: DataFrame, hub_scans: DataFrame) -> DataFrame:
    """Add the new hub scan counts to ``scans``, set the scanned parcels to AT_HUB and mark them as ``changed``.

    A scan never inserts a parcel, and ``warehouse_id`` remains the hub where the parcel entered the network.
    """
    scan_counts = hub_scans.groupBy("awb").agg(*alias_columns(new_scans="count(*)"))
    updates = {
        "changed": isnotnull("new_scans"),
        "status": expr("if(new_scans IS NULL, status, 'AT_HUB')"),
        "scans": expr("scans + coalesce(new_scans, 0)"),
    }
    return (
        parcels.join(scan_counts, "awb", "left").withColumns(updates).drop("new_scans")
    )


def apply_special_handling(parcels: DataFrame, hub_scans: DataFrame) -> DataFrame:
    """Replace each handling note with the latest scanned instructions, and mark those parcels as ``changed``.

    Scans that have no instructions or are not newer than ``source_scan_id`` are ignored.
    """
    latest_instructions = (
        hub_scans.where("array_size(instructions) > 0")
        .groupBy("awb")
        .agg(
            *alias_columns(
                latest="max(struct(scan_id, array_join(instructions, ',', '') AS note))"
            )
        )
    )
    is_newer = "latest IS NOT NULL AND (source_scan_id IS NULL OR latest.scan_id > source_scan_id)"
    updates = {
        "changed": expr(is_newer),
        "special_handling": expr(f"if({is_newer}, latest.note, special_handling)"),
        "source_scan_id": greatest("source_scan_id", "latest.scan_id"),
    }
    return (
        parcels.join(latest_instructions, "awb", "left")
        .withColumns(updates)
        .drop("latest")
    )


def with_storage_zones(parcels: DataFrame) -> DataFrame:
    """Add ``priority``, ``storage_zone`` and the ``priority_type`` of the lane that a parcel needs."""
    return parcels.selectExpr(
        "*",
        "if(is_express, 100, 10) AS priority",
        "if(is_express, 'ZONE_EXPRESS', 'ZONE_REGULAR') AS storage_zone",
        "if(is_express, 'EXPRESS', 'REGULAR') AS priority_type",
    )


def assign_sorting_lanes(parcels: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Assign each parcel a storage zone and an eligible lane at its hub, distributing across lanes by waybill hash."""
    join_keys = ["warehouse_id", "priority_type"]
    lanes = (
        warehouses.selectExpr("warehouse_id", "inline(lanes)")
        .where("lane_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(*alias_columns(fitting="sort_array(collect_set(lane_id))"))
    )
    return join_skewed(
        with_storage_zones(parcels), lanes, join_keys, "left"
    ).selectExpr(
        "awb",
        "warehouse_id",
        "priority",
        "storage_zone",
        "coalesce(array_size(fitting), 0) AS fitting_lanes",
        "fitting[pmod(hash(awb), array_size(fitting))] AS lane_id",
    )


def enrich_orders(
    orders: DataFrame, parcels: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Add each order's origin hub, hub name and handling note. Orders without a parcel get the default hub."""
    with_hub = orders.join(
        parcels.select("awb", "warehouse_id", "special_handling"), "awb", "left"
    )
    hub_names = warehouses.selectExpr("warehouse_id", "name AS warehouse_name")
    return join_skewed(
        with_hub.fillna({"warehouse_id": DEFAULT_HUB}),
        hub_names,
        "warehouse_id",
        "left",
    )
