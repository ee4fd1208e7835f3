"""Assign pickup requests to couriers and maintain the dispatch table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from parcelflow.functions.columns import alias_columns
from parcelflow.operators import greedy
from parcelflow.operators.matching import (
    SMALLEST_ID,
    match_closest_pairs,
    match_in_call_order,
)
from parcelflow.operators.nearest import nearest_join
from parcelflow.operators.positions import get_latest_positions, filter_valid_pings
from parcelflow.operators.roster import (
    MAX_CALL_ID,
    apply_roster_changes,
    build_availability_intervals,
    roster_changes,
)
from parcelflow.operators.skew import asof_join, build_skew_aware_window, join_skewed
from parcelflow.sources.files import materialize

DISPATCH_PREFIX = "DSP-"

# Courier instruction prefix, followed by the zone: "Pick up the parcel in zone ...".
ROUTE_INSTRUCTION = "Jemput paket di zona "

# Number of courier positions that add as much task load as one pickup.
_POSITIONS_PER_LOAD = 10

_RECOMMENDATION_COLUMNS = ("call_id", "awb", "zone", "courier_id", "distance_m")


def pickup_requests(calls: DataFrame) -> DataFrame:
    """Select the dispatch calls, filling null waybills and zones with ''."""
    return (
        calls.where("kind = 'dispatch'")
        .select("call_id", "received_at", "awb", "zone")
        .fillna("")
    )


def _with_outcomes(pickups: DataFrame) -> DataFrame:
    """Add ``outcome``, ``dispatch_id`` and ``route_instruction`` to pickups with a nullable ``courier_id``."""
    return pickups.selectExpr(
        "*",
        "CASE WHEN awb = '' THEN 'rejected' WHEN courier_id IS NULL THEN 'no_courier' ELSE 'assigned' END AS outcome",
        f"if(courier_id IS NULL, NULL, concat('{DISPATCH_PREFIX}', awb)) AS dispatch_id",
        f"if(courier_id IS NULL, NULL, concat('{ROUTE_INSTRUCTION}', zone)) AS route_instruction",
    )


def assignments(outcomes: DataFrame) -> DataFrame:
    """Return the pickups that were assigned a courier."""
    return outcomes.where("outcome = 'assigned'")


def auto_dispatch(pickups: DataFrame, couriers: DataFrame) -> DataFrame:
    """Dispatch a batch against a fixed roster: the n-th pickup in a zone gets its n-th available courier by id."""
    ranked_pickups = (
        build_skew_aware_window(pickups.where("awb <> ''"), ["zone"], ["call_id"])
        .numbered("turn")
        .rows
    )
    available = couriers.where("status = 'AVAILABLE'").select("zone", "courier_id")
    matches = ranked_pickups.join(
        build_skew_aware_window(available, ["zone"], ["courier_id"])
        .numbered("turn")
        .rows,
        ["zone", "turn"],
        "left",
    )
    return _with_outcomes(
        matches.drop("turn").unionByName(
            pickups.where("awb = ''"), allowMissingColumns=True
        )
    )


def replay_dispatch(calls: DataFrame, couriers: DataFrame) -> DataFrame:
    """Assign each pickup the courier with the smallest id available in its zone at that point in the call log."""
    pickups = pickup_requests(calls)
    valid_pickups = pickups.where("awb <> ''").selectExpr(
        "zone", "call_id", "1 AS load"
    )
    matches = match_in_call_order(
        valid_pickups,
        materialize(build_availability_intervals(couriers, roster_changes(calls))),
    )
    return _with_outcomes(
        pickups.join(matches.select("call_id", "courier_id"), "call_id", "left")
    )


def replay_nearest_dispatch(
    calls: DataFrame, couriers: DataFrame, orders: DataFrame, pings: DataFrame
) -> DataFrame:
    """Like ``replay_dispatch``, but assign the available courier whose last known position is nearest to the sender.

    Couriers without a position rank last. Pickups without a stored order are matched by courier id only.
    """
    pickups = pickup_requests(calls)
    located_pickups = materialize(
        with_sender_coordinates(pickups.where("awb <> ''"), orders, "left").drop("awb")
    )
    intervals = materialize(
        build_availability_intervals(couriers, roster_changes(calls))
    )
    positions = materialize(
        _latest_positions_at_pickups(pings, intervals, located_pickups)
    )
    nearest_first = replace(
        SMALLEST_ID, match=greedy.serve_by_distance, equip=_with_courier_positions
    )
    by_first_call = positions.groupBy(*alias_columns(call_id="free_from + 1"))
    loads = by_first_call.agg(
        *alias_columns(load=f"1 + count(*) DIV {_POSITIONS_PER_LOAD}")
    )
    weighted_pickups = located_pickups.join(loads, "call_id", "left").fillna(
        {"load": 1}
    )
    matches = match_in_call_order(
        weighted_pickups, intervals, nearest_first, context=positions
    )
    return _with_outcomes(
        pickups.join(
            matches.select("call_id", "courier_id", "distance_m"), "call_id", "left"
        )
    )


def _latest_positions_at_pickups(
    pings: DataFrame, spells: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Return the positions visible to pickups: each courier's latest ping between consecutive pickups in a zone.

    ``seen_at`` is the time of the earliest pickup that a position is visible to. Call order may differ from timestamp
    order, so ``free_from`` and ``free_until`` bound all calls from then until the courier's next position is visible.
    """
    calls = pickups.selectExpr(
        "zone",
        "received_at",
        "call_id",
        "TIMESTAMP_NTZ '1970-01-01' - received_at AS age",
    )
    calls = (
        build_skew_aware_window(calls, ["zone"], ["received_at", "call_id"])
        .running_max("last_so_far", "call_id")
        .rows
    )
    calls = (
        build_skew_aware_window(calls, ["zone"], ["age", "call_id"])
        .running_max("negated", -col("call_id"))
        .rows
    )
    calls = materialize(
        calls.selectExpr(
            "zone", "received_at", "call_id", "last_so_far", "-negated AS first_to_come"
        )
    )
    zone_pings = join_skewed(
        filter_valid_pings(pings).distinct(),
        spells.select("courier_id", "zone").distinct(),
        "courier_id",
    )
    with_next_pickup = asof_join(
        zone_pings,
        calls,
        ["zone"],
        ("pinged_at", "ping_id"),
        ("received_at", "call_id"),
        forward=True,
    )
    pickup_cols = alias_columns(
        seen_at="match.received_at",
        free_from="match.first_to_come - 1",
        last_call="match.last_so_far",
    )
    latest_positions = materialize(
        with_next_pickup.where("match IS NOT NULL")
        .groupBy("zone", "courier_id", *pickup_cols)
        .agg(
            *alias_columns(
                position="max_by(struct(latitude, longitude), struct(pinged_at, ping_id))"
            )
        )
    )
    position_intervals = (
        build_skew_aware_window(latest_positions, ["zone", "courier_id"], ["seen_at"])
        .following("next", "last_call")
        .rows
    )
    return position_intervals.withColumn(
        "free_until", expr(f"coalesce(next + 1, {MAX_CALL_ID})")
    ).drop("next", "last_call")


def _with_courier_positions(
    sightings: DataFrame, pickups: DataFrame, spells: DataFrame
) -> DataFrame:
    """Append courier positions for each matching group (``heat``), from its earliest pickup through its latest."""
    time_ranges = pickups.groupBy("zone").agg(
        *alias_columns(earliest="min(received_at)", latest="max(received_at)")
    )
    position_updates = (
        join_skewed(sightings, time_ranges, "zone")
        .where("seen_at <= latest")
        .groupBy(
            "zone", "courier_id", *alias_columns(since="greatest(seen_at, earliest)")
        )
        .agg(*alias_columns(position="max_by(position, seen_at)"))
    )
    candidates = spells.select("zone", "courier_id", "heat").distinct()
    position_updates = join_skewed(position_updates, candidates, ["zone", "courier_id"])
    positions = position_updates.selectExpr(
        *candidates.columns, "since AS seen_at", "position.*"
    )
    return spells.unionByName(positions, allowMissingColumns=True)


def get_final_roster(
    calls: DataFrame, roster: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the roster at the end of a replay, where each assignment sets its courier to ON_DUTY."""
    on_duty_changes = assignments(outcomes).selectExpr(
        "call_id", "courier_id", "'set_status' AS kind", "'ON_DUTY' AS status"
    )
    return apply_roster_changes(
        roster,
        roster_changes(calls).unionByName(on_duty_changes, allowMissingColumns=True),
    )


def union_confirmations(assigned: DataFrame, calls: DataFrame) -> DataFrame:
    """Union assignments with the confirm calls, which have a dispatch id but no courier."""
    confirmations = calls.where("kind = 'confirm' AND dispatch_id IS NOT NULL").select(
        "dispatch_id", "call_id"
    )
    return assigned.unionByName(confirmations, allowMissingColumns=True)


def merge_dispatch_state(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Apply assignments and confirmations to the ``existing`` dispatches and return the rows to upsert.

    The first assignment determines the courier. Every assignment sets the route and the status ASSIGNED, and a later
    confirmation sets PICKED_UP. Calls up to an existing row's ``last_call_id`` are already applied and are skipped.
    """
    updates = (
        join_skewed(
            changes,
            existing.select("dispatch_id", "last_call_id"),
            "dispatch_id",
            "left",
        )
        .where("last_call_id IS NULL OR call_id > last_call_id")
        .withColumn("assigned_by", expr("if(courier_id IS NULL, NULL, call_id)"))
        .groupBy("dispatch_id")
        .agg(
            *alias_columns(
                first="min_by(struct(awb, courier_id), assigned_by)",
                route="max_by(route_instruction, assigned_by)",
                added="count(assigned_by)",
                last_call_id="max(call_id)",
                status="if(max(assigned_by) = max(call_id), 'ASSIGNED', 'PICKED_UP')",
            )
        )
    )
    merged = updates.join(
        existing.select("dispatch_id", struct(*existing.columns).alias("old")),
        "dispatch_id",
        "left",
    )
    return merged.where("old IS NOT NULL OR added > 0").selectExpr(
        "dispatch_id",
        "coalesce(old.awb, first.awb) AS awb",
        "coalesce(old.courier_id, first.courier_id) AS courier_id",
        "status",
        "coalesce(route, old.route_instruction) AS route_instruction",
        "coalesce(old.assignments, 0) + added AS assignments",
        "last_call_id",
    )


def with_sender_coordinates(
    pickups: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the sender's ``latitude`` and ``longitude`` to each pickup that has a stored order."""
    senders = orders.selectExpr(
        "awb", "sender_lat AS latitude", "sender_lng AS longitude"
    )
    return join_skewed(pickups, senders, "awb", how)


def locate_available_couriers(couriers: DataFrame, pings: DataFrame) -> DataFrame:
    """Return the zone and latest position of each AVAILABLE courier with at least one valid ping."""
    available = couriers.where("status = 'AVAILABLE'").join(
        get_latest_positions(filter_valid_pings(pings)), "courier_id"
    )
    return available.select("zone", "courier_id", "latitude", "longitude")


def nearest_couriers(pickups: DataFrame, couriers: DataFrame) -> DataFrame:
    """Find the nearest courier in the zone for each pickup with coordinates. A courier may match multiple pickups."""
    return nearest_join(pickups, couriers, "courier_id").select(
        *_RECOMMENDATION_COLUMNS
    )


def pair_nearest_couriers(pickups: DataFrame, couriers: DataFrame) -> DataFrame:
    """Match pickups to couriers one-to-one per zone, closest pairs first. Unmatched pickups get a null courier."""
    pairs = match_closest_pairs(
        pickups.select("zone", "call_id", "latitude", "longitude"), couriers
    )
    return pickups.join(pairs.drop("zone"), "call_id", "left").select(
        *_RECOMMENDATION_COLUMNS
    )
