"""Courier service jobs: roster maintenance, dispatch and location reports."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelflow.operators import dispatch, positions, roster
from parcelflow.operators.announcements import dispatch_events
from parcelflow.operators.messages import normalize_events
from parcelflow.operators.orders import filter_by_keys
from parcelflow.plans.outgoing import publish_messages
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import Load, WriteMode, Store, Table

_PROFILE_SCHEMA = (
    "name string, phone_number string, zone string, status string, vehicle_type string"
)
_PICKUP_SCHEMA = (
    "call_id bigint, received_at timestamp_ntz, awb string, zone string, outcome string"
)

ROSTER = Table(
    "roster",
    WriteMode.UPSERT,
    ("courier_id",),
    f"courier_id string, {_PROFILE_SCHEMA}, registered_by bigint",
)
ROSTER_CHANGES = Table(
    "roster_changes",
    WriteMode.APPEND,
    ("call_id",),
    f"call_id bigint, kind string, courier_id string, {_PROFILE_SCHEMA}",
)
REFUSED_REGISTRATIONS = Table(
    "refused_registrations",
    WriteMode.APPEND,
    ("call_id",),
    f"call_id bigint, received_at timestamp_ntz, {_PROFILE_SCHEMA}",
)
PICKUP_OUTCOMES = Table(
    "pickup_outcomes",
    WriteMode.APPEND,
    ("call_id",),
    f"{_PICKUP_SCHEMA}, dispatch_id string, courier_id string, route_instruction string",
)
UNSERVED_PICKUPS = Table(
    "unserved_pickups", WriteMode.APPEND, ("call_id",), _PICKUP_SCHEMA
)
REPLAYED_PICKUPS = Table(
    "replayed_pickups",
    WriteMode.APPEND,
    ("call_id",),
    f"{_PICKUP_SCHEMA}, courier_id string",
)
NEAREST_PICKUPS = Table(
    "nearest_pickups",
    WriteMode.APPEND,
    ("call_id",),
    "call_id bigint, awb string, zone string, outcome string, courier_id string, distance_m bigint",
)
REPLAYED_ROSTER = Table(
    "replayed_roster", WriteMode.REPLACE, ROSTER.key, ROSTER.columns
)
DISPATCHES = Table(
    "dispatches",
    WriteMode.UPSERT,
    ("dispatch_id",),
    """dispatch_id string, awb string, courier_id string, status string, route_instruction string,
    assignments bigint, last_call_id bigint""",
)
DISPATCH_MESSAGES = Table(
    "outgoing/shipping",
    WriteMode.APPEND,
    ("call_id",),
    """call_id bigint, topic string, msg_key string, event_id string, event_type string, user_id string,
    courier_id string, occurred_at timestamp_ntz, payload string""",
)


def courier_roster_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge registrations and status changes into the stored roster, seeded from ``couriers``.

    Every accepted change is logged, and affected couriers are rebuilt from their full change history. Calls may
    therefore arrive out of order, and the input may be incremental.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    calls = tables.shipping_calls
    couriers = store.unseen(ROSTER, roster.build_initial_roster(tables.couriers))
    changes = new_changes = store.unseen(
        ROSTER_CHANGES,
        roster.roster_changes(calls).select(*ROSTER_CHANGES.schema.names),
    )
    if store.parts(ROSTER):
        affected_ids = (
            new_changes.select("courier_id")
            .union(couriers.select("courier_id"))
            .distinct()
        )
        couriers = couriers.unionByName(store.read(ROSTER, affected_ids))
        changes = new_changes.unionByName(store.read(ROSTER_CHANGES, affected_ids))
    with store.load() as load:
        load.write_all(
            {
                ROSTER: roster.apply_roster_changes(couriers, changes),
                ROSTER_CHANGES: new_changes,
                REFUSED_REGISTRATIONS: store.unseen(
                    REFUSED_REGISTRATIONS, roster.refused_registrations(calls)
                ),
            }
        )
    return store.read(ROSTER).drop("registered_by")


def available_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available couriers in each zone with a pickup request."""
    tables = OperationalTables(spark, data_dir)
    requests = dispatch.pickup_requests(tables.shipping_calls).where("zone <> ''")
    return roster.filter_available_couriers(tables.couriers, requests)


def auto_dispatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a batch of pickup requests to available couriers in the same zone, at most one per courier.

    Writes the dispatches, the roster with assigned couriers set to ON_DUTY, one message per assignment and the
    unassigned pickups. Later runs process only new calls, using the couriers still available. Dispatches cannot
    be undone, so a pickup that arrives after later ones were processed raises ``ValueError``.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    pickups = store.unseen(
        PICKUP_OUTCOMES, dispatch.pickup_requests(tables.shipping_calls)
    )
    if _has_late_calls(store, PICKUP_OUTCOMES, pickups):
        raise ValueError(
            f"a pickup in {data_dir} came after later ones were served; use dispatch_replay for such logs"
        )
    couriers = store.seeded(ROSTER, roster.build_initial_roster(tables.couriers))
    with store.load() as load:
        outcomes = load.write(
            PICKUP_OUTCOMES, dispatch.auto_dispatch(pickups, couriers)
        )
        assignments = dispatch.assignments(outcomes)
        assigned_couriers = filter_by_keys(
            couriers, assignments.select("courier_id")
        ).withColumn("status", lit("ON_DUTY"))
        new_unassigned_couriers = couriers.where("is_new").join(
            assignments, "courier_id", "left_anti"
        )
        load.write_all(
            {
                DISPATCHES: dispatch.merge_dispatch_state(
                    assignments, store.read(DISPATCHES)
                ),
                ROSTER: assigned_couriers.unionByName(new_unassigned_couriers),
                DISPATCH_MESSAGES: dispatch_events(assignments),
                UNSERVED_PICKUPS: outcomes.where("outcome <> 'assigned'"),
            }
        )
    return store.read(PICKUP_OUTCOMES).drop("received_at")


def dispatch_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the call log, tracking courier availability and zone changes, and store the final roster.

    Later runs resume from that roster and process only new calls.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    with _replay_calls(tables, store, REPLAYED_ROSTER.name, REPLAYED_PICKUPS) as replay:
        replay.load.write(REPLAYED_PICKUPS, replay.outcomes)
    return store.read(REPLAYED_PICKUPS)


def dispatch_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert assignments and pickup confirmations from new calls into the stored dispatch table."""
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    with _replay_calls(tables, store, "state/dispatching_roster", DISPATCHES) as (
        load,
        calls,
        outcomes,
        _,
    ):
        changes = dispatch.union_confirmations(dispatch.assignments(outcomes), calls)
        existing = store.read_parts(
            DISPATCHES, load.parts[DISPATCHES], changes.select("dispatch_id").distinct()
        )
        load.write(DISPATCHES, dispatch.merge_dispatch_state(changes, existing))
    return store.read(DISPATCHES).drop("last_call_id")


def dispatch_event_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a pickup message for each assignment from new calls. No assignment is published twice.

    A late-arriving call can change or undo later assignments. Their messages are then moved to
    ``superseded/shipping`` and replaced with messages for the recomputed assignments.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    with _replay_calls(tables, store, "state/publishing_roster") as (
        load,
        _,
        outcomes,
        is_full_replay,
    ):
        publish_messages(
            load,
            DISPATCH_MESSAGES,
            dispatch_events(dispatch.assignments(outcomes)),
            complete=is_full_replay,
        )
    return store.read(DISPATCH_MESSAGES)


def live_nearest_dispatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay new calls, assigning each pickup to the nearest available courier at request time."""
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    dispatch_fn = partial(
        dispatch.replay_nearest_dispatch, orders=tables.orders, pings=tables.pings
    )
    with _replay_calls(
        tables, store, "state/nearest_roster", NEAREST_PICKUPS, serve=dispatch_fn
    ) as replay:
        replay.load.write(NEAREST_PICKUPS, replay.outcomes)
    return store.read(NEAREST_PICKUPS)


class _ReplayContext(NamedTuple):
    load: Load
    calls: DataFrame
    outcomes: DataFrame
    started_anew: bool


def _has_late_calls(store: Store, processed_table: Table, new_calls: DataFrame) -> bool:
    if not store.parts(processed_table):
        return False
    return not new_calls.where(
        col("call_id") < store.read(processed_table).selectExpr("max(call_id)").scalar()
    ).isEmpty()


@contextmanager
def _replay_calls(
    tables: OperationalTables,
    store: Store,
    roster_name: str,
    *results: Table,
    serve: Callable[[DataFrame, DataFrame], DataFrame] = dispatch.replay_dispatch,
) -> Iterator[_ReplayContext]:
    """Open a load, apply new calls to a job-specific roster, and yield the load, calls and outcomes.

    A late-arriving call can change every subsequent outcome. In that case the roster and the ``results``
    tables are rebuilt from scratch, which requires the full call log as input.
    """
    roster_table = replace(REPLAYED_ROSTER, name=roster_name)
    processed_table = Table(
        f"{roster_name}_calls", WriteMode.APPEND, ("call_id",), "call_id bigint"
    )
    calls = store.unseen(processed_table, tables.shipping_calls)
    couriers = roster.build_initial_roster(tables.couriers)
    is_full_replay = _has_late_calls(store, processed_table, calls)
    with store.load() as load:
        if is_full_replay:
            calls = tables.shipping_calls
            if (
                not store.read(processed_table)
                .join(calls, "call_id", "left_anti")
                .isEmpty()
            ):
                raise ValueError(
                    f"a call came late, but {tables.data_dir} lacks earlier ones that must be run again"
                )
            load.clear(processed_table, *results)
        else:
            couriers = store.seeded(roster_table, couriers)
            load.create(*results)
        outcomes = serve(calls, couriers)
        load.write_all(
            {
                roster_table: dispatch.get_final_roster(calls, couriers, outcomes),
                processed_table: calls,
            }
        )
        yield _ReplayContext(load, calls, outcomes, is_full_replay)


def nearest_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the nearest available courier in the zone for each pickup with a matching order."""
    return dispatch.nearest_couriers(
        *_get_located_pickups_and_couriers(OperationalTables(spark, data_dir))
    )


def nearest_courier_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a batch of pickups to available couriers, closest pairs first, using each courier at most once."""
    return dispatch.pair_nearest_couriers(
        *_get_located_pickups_and_couriers(OperationalTables(spark, data_dir))
    )


def _get_located_pickups_and_couriers(
    tables: OperationalTables,
) -> tuple[DataFrame, DataFrame]:
    pickups = dispatch.with_sender_coordinates(
        dispatch.pickup_requests(tables.shipping_calls), tables.orders
    )
    return pickups, dispatch.locate_available_couriers(tables.couriers, tables.pings)


def assignment_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between courier and sender at the time of each assignment event."""
    tables = OperationalTables(spark, data_dir)
    return positions.compute_assignment_distances(
        normalize_events(tables.messages), tables.orders, tables.pings
    )


def courier_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's daily distance travelled from GPS pings."""
    return positions.compute_daily_distance(OperationalTables(spark, data_dir).pings)
