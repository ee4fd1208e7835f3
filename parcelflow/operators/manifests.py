"""Truck manifests: status tracking, parcel loading and arrival checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from parcelflow.functions.columns import look_up, alias_columns
from parcelflow.operators.skew import asof_join, join_skewed
from parcelflow.sources.files import materialize

# The status that each kind of call sets.
STATUS_BY_CALL_KIND = {
    "finalize": "FINALIZED",
    "depart": "DEPARTED",
    "receive": "ARRIVED",
}


def merge_manifest_state(
    calls: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Merge ``calls`` into the ``previous_state`` from an earlier run, returning one row per created manifest.

    The first create call sets the truck, and the latest subsequent call sets the status; transitions are not validated.
    Both call ids are stored, so replaying a call is idempotent.
    """
    events = (
        calls.where("manifest_id <> ''")
        .where(col("kind").isin("create", *STATUS_BY_CALL_KIND))
        .withColumn("status", look_up("kind", STATUS_BY_CALL_KIND))
        .fillna("", ["truck_id", "driver_name"])
        .selectExpr(
            "manifest_id",
            "if(kind = 'create', struct(call_id, received_at, truck_id, driver_name), NULL) AS created",
            "if(kind <> 'create', struct(call_id, received_at, status), NULL) AS moved",
        )
    )
    if previous_state is not None:
        events = events.union(
            previous_state.selectExpr(
                "manifest_id",
                "struct(create_call_id AS call_id, created_at AS received_at, truck_id, driver_name)",
                "struct(status_call_id AS call_id, status_at AS received_at, status)",
            )
        )
    manifests = events.groupBy("manifest_id").agg(
        *alias_columns(created="min(created)", moved="max(moved)")
    )
    initial_status = "struct(created.call_id, created.received_at, 'CREATED' AS status)"
    current_state = manifests.where("created IS NOT NULL").withColumn(
        "last", expr(f"if(moved.call_id > created.call_id, moved, {initial_status})")
    )
    return current_state.selectExpr(
        "manifest_id",
        "created.truck_id",
        "created.driver_name",
        "last.status",
        "created.received_at AS created_at",
        "last.received_at AS status_at",
        "created.call_id AS create_call_id",
        "last.call_id AS status_call_id",
    )


def _filter_calls_by_kind(calls: DataFrame, kind: str) -> DataFrame:
    """Return calls of the given kind, with ``manifest_exists`` set if the manifest was created before the call."""
    create_calls = calls.where("kind = 'create' AND manifest_id <> ''").groupBy(
        "manifest_id"
    )
    first_creates = create_calls.agg(*alias_columns(create_call_id="min(call_id)"))
    matched = join_skewed(
        calls.where(col("kind") == kind), first_creates, "manifest_id", "left"
    )
    return matched.withColumn(
        "manifest_exists", expr("coalesce(create_call_id < call_id, false)")
    )


def loaded_parcels(calls: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return one row per manifest and known parcel on it, with the ``call_id`` that loaded it and ``is_express``."""
    add_calls = _filter_calls_by_kind(calls, "add").where("manifest_exists")
    first_adds = add_calls.groupBy("manifest_id", "awb").agg(
        *alias_columns(call_id="min(call_id)")
    )
    return join_skewed(first_adds, parcels.select("awb", "is_express"), "awb")


def resolve_load_outcomes(calls: DataFrame, manifest_parcels: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each add call, given the ``loaded_parcels`` output for the same calls."""
    join_keys = ["manifest_id", "awb"]
    add_calls = join_skewed(
        _filter_calls_by_kind(calls, "add"),
        manifest_parcels.selectExpr(*join_keys, "call_id AS loaded_by"),
        join_keys,
        "left",
    )
    return add_calls.selectExpr(
        "call_id",
        *join_keys,
        """CASE WHEN NOT manifest_exists THEN 'unknown_manifest'
                WHEN loaded_by IS NULL THEN 'unknown_parcel'
                WHEN loaded_by < call_id THEN 'duplicate'
                ELSE 'loaded' END AS outcome""",
    )


def get_departing_parcels(
    calls: DataFrame, manifest_parcels: DataFrame, hub_scans: DataFrame
) -> DataFrame:
    """Join each depart call to the parcels loaded before it, adding the ``warehouse_id`` that last scanned each."""
    depart_calls = calls.where("kind = 'depart'").select(
        "call_id", "received_at", "manifest_id"
    )
    cargo = manifest_parcels.selectExpr("manifest_id", "awb", "call_id AS loaded_by")
    departing = materialize(
        join_skewed(cargo, depart_calls, "manifest_id")
        .where("loaded_by < call_id")
        .drop("loaded_by")
    )
    scans = hub_scans.where("awb IS NOT NULL AND warehouse_id <> ''").drop(
        "instructions"
    )
    with_last_scan = asof_join(
        departing,
        scans,
        ["awb"],
        ("received_at", "call_id"),
        ("received_at", "scan_id"),
    )
    return with_last_scan.select(*departing.columns, "match.warehouse_id")


def summarize_truck_loads(
    manifests: DataFrame, manifest_parcels: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate parcel counts, weight, volume and revenue per manifest, including empty manifests."""
    order_metrics = orders.selectExpr(
        "awb",
        "greatest(package_weight, 0) AS kg",
        "package_length * package_width * package_height / 1e6 AS m3",
        "tarif_total",
    )
    by_manifest = join_skewed(manifest_parcels, order_metrics, "awb", "left").groupBy(
        "manifest_id"
    )
    totals = by_manifest.agg(
        *alias_columns(
            parcels="count(*)",
            express_parcels="count_if(is_express)",
            parcels_without_order="count_if(tarif_total IS NULL)",
            weight_kg="sum(kg)",
            volume_m3="sum(m3)",
            revenue="sum(tarif_total)",
        )
    )
    return (
        manifests.select("manifest_id", "truck_id", "status")
        .join(totals, "manifest_id", "left")
        .fillna(0)
    )


def check_arrivals(
    calls: DataFrame,
    manifest_parcels: DataFrame,
    hub_scans: DataFrame,
    tolerance_hours: int = 24,
) -> DataFrame:
    """Check whether each parcel was scanned at the receiving hub within ``tolerance_hours`` of its truck's arrival.

    The tolerance applies in both directions. An as-of join finds the first scan from the start of that window;
    a range join would pair every manifest of a reused waybill with every one of its scans.
    """
    tolerance = f"INTERVAL {int(tolerance_hours)} HOURS"
    receive_calls = (
        _filter_calls_by_kind(calls, "receive")
        .where("manifest_exists")
        .groupBy("manifest_id")
    )
    arrivals = receive_calls.agg(
        *alias_columns(
            warehouse_id="coalesce(min_by(warehouse_id, call_id), '')",
            arrived_at="min_by(received_at, call_id)",
        )
    )
    expected_parcels = join_skewed(
        manifest_parcels.select("manifest_id", "awb", "call_id"),
        arrivals,
        "manifest_id",
    )
    matched = asof_join(
        materialize(expected_parcels).withColumn(
            "earliest", expr(f"arrived_at - {tolerance}")
        ),
        hub_scans.where("awb IS NOT NULL AND warehouse_id <> ''").drop("instructions"),
        ["awb", "warehouse_id"],
        ("earliest", "call_id"),
        ("received_at", "scan_id"),
        forward=True,
    )
    within_tolerance = f"match.received_at <= arrived_at + {tolerance}"
    return matched.selectExpr(
        "manifest_id",
        "awb",
        "warehouse_id",
        "arrived_at",
        f"CASE WHEN warehouse_id = '' THEN 'no_hub' WHEN {within_tolerance} THEN 'scanned' ELSE 'missing' END AS outcome",
        f"if({within_tolerance}, match.received_at, NULL) AS scanned_at",
    )
