"""Courier roster state and availability, derived from registrations and status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from parcelflow.functions.columns import alias_columns
from parcelflow.operators.skew import build_skew_aware_window, join_skewed

# Sentinel IDs that sort before and after every real call ID.
MIN_CALL_ID = -(2**63) + 1
MAX_CALL_ID = 2**63 - 1

_PROFILE_COLUMNS = "name, phone_number, zone, status, vehicle_type"


def build_initial_roster(couriers: DataFrame) -> DataFrame:
    """Build the roster before any calls are applied, with ``registered_by`` set to ``MIN_CALL_ID``."""
    return couriers.withColumn("registered_by", lit(MIN_CALL_ID))


def roster_changes(calls: DataFrame) -> DataFrame:
    """Return the accepted register and set_status calls. Registrations without a status default to AVAILABLE."""
    changes = calls.where(
        "kind = 'set_status' OR (kind = 'register' AND courier_id <> '')"
    ).fillna("")
    return changes.withColumn(
        "status", expr("if(kind = 'register' AND status = '', 'AVAILABLE', status)")
    )


def refused_registrations(calls: DataFrame) -> DataFrame:
    """Return the register calls with a null or empty ``courier_id``."""
    return calls.where("kind = 'register' AND coalesce(courier_id, '') = ''")


def apply_roster_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``roster_changes`` output into the roster. ``registered_by`` holds the latest registration's call ID.

    A registration upserts the whole profile, so only the latest one applies, along with the latest status change
    if it is newer. Status changes for unregistered couriers are ignored. Changes already applied to ``roster`` are
    safe to replay, and must be replayed if a new change for the same courier predates them.
    """
    records = changes.selectExpr(
        "courier_id",
        f"if(kind = 'register', struct(call_id, {_PROFILE_COLUMNS}), NULL) AS profile",
        "if(kind = 'set_status', struct(call_id, status), NULL) AS change",
    ).union(
        roster.selectExpr(
            "courier_id",
            f"struct(registered_by AS call_id, {_PROFILE_COLUMNS})",
            "NULL",
        )
    )
    latest = records.groupBy("courier_id").agg(
        *alias_columns(profile="max(profile)", change="max(change)")
    )
    return latest.where("profile IS NOT NULL").selectExpr(
        "courier_id",
        "profile.name",
        "profile.phone_number",
        "profile.zone",
        "if(change.call_id > profile.call_id, change.status, profile.status) AS status",
        "profile.vehicle_type",
        "profile.call_id AS registered_by",
    )


def build_availability_intervals(couriers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build call ID intervals (``free_from`` to ``free_until``) in which a courier can take one pickup in a zone.

    Every change overwrites the status, so an interval ends at the next change whether or not a pickup was assigned.
    Intervals are therefore independent of dispatch results, and zones can be dispatched separately even though
    couriers move between them.
    """
    timeline = changes.selectExpr(
        "courier_id",
        "call_id",
        "if(kind = 'register', zone, NULL) AS moved_to",
        "status",
    )
    timeline = timeline.union(
        build_initial_roster(couriers).select(
            "courier_id", "registered_by", "zone", "status"
        )
    )
    window = (
        build_skew_aware_window(timeline, ["courier_id"], ["call_id"])
        .last_known("zone", "moved_to")
        .following("next", "call_id")
    )
    return window.rows.where("status = 'AVAILABLE' AND zone IS NOT NULL").selectExpr(
        "zone",
        "courier_id",
        "call_id AS free_from",
        f"coalesce(next, {MAX_CALL_ID}) AS free_until",
    )


def filter_available_couriers(couriers: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the AVAILABLE couriers whose ``zone`` has an exact match in ``zones``."""
    available = join_skewed(
        couriers.where("status = 'AVAILABLE'"),
        zones.select("zone").distinct(),
        "zone",
        "left_semi",
    )
    return available.select(
        "courier_id", "zone", "name", "phone_number", "vehicle_type"
    )
