"""Tests for hub scans, manifests and the hub network, using datasets small enough to verify by hand."""

from __future__ import annotations

from parcelflow.operators import hub_network
from parcelflow.plans import hubs
from tests.brute_force import assert_fastest_routes
from tests.support import (
    add_rows,
    at,
    collect_by_key,
    create_df,
    collect_rows,
    read_output_table,
)


def parcel(awb: str, **fields: object) -> dict:
    return {"resi": awb, "warehouse_id": "H1", "status": "CREATED", **fields}


def make_manifest_call(
    call_id: int, kind: str, manifest_id: str | None = "M", **fields: object
) -> dict:
    return {
        "call_id": call_id,
        "received_at": at(call_id),
        "kind": kind,
        "manifest_id": manifest_id,
        **fields,
    }


def test_inbound_scans_and_special_handling_update_same_parcel_table(spark, tmp_path):
    scans = [
        (1, at(), "A", "H2", ["OLD"]),
        (2, at(), "A", "H2", ["FRAGILE", None, "up"]),
        (3, at(), "A", "H2", []),
        (4, at(), "unknown", "H2", ["X"]),
    ]
    input_dir = add_rows(
        tmp_path,
        hub_scans=scans,
        inbound_packages=[parcel("A"), parcel("B", special_handling="KEEP")],
    )
    output_dir = str(tmp_path / "out")
    for job in (
        hubs.inbound_event_publish,
        hubs.hub_inbound,
        hubs.special_handling_merge,
    ):
        job(spark, input_dir, output_dir)
    assert collect_by_key(
        read_output_table(spark, output_dir, "parcels"),
        "awb",
        "warehouse_id",
        "status",
        "special_handling",
        "scans",
    ) == {
        "A": ("H1", "AT_HUB", "FRAGILE,,up", 3),
        "B": ("H1", "CREATED", "KEEP", 0),
    }
    published_keys = collect_by_key(
        read_output_table(spark, output_dir, "outgoing/tracking"), "scan_id", "msg_key"
    )
    assert published_keys == {1: "A", 2: "A", 3: "A", 4: "unknown"}


def test_manifest_status_updates_across_incremental_loads(spark, tmp_path):
    monday_calls = [
        make_manifest_call(1, "depart"),
        make_manifest_call(2, "create", truck_id="T1"),
        make_manifest_call(3, "create", "N"),
        make_manifest_call(4, "receive", "N"),
    ]
    tuesday_calls = [
        make_manifest_call(5, "create", truck_id="T2"),
        make_manifest_call(6, "finalize", "N"),
        make_manifest_call(7, "depart", "never created"),
    ]
    for day, calls in (("monday", monday_calls), ("tuesday", tuesday_calls)):
        state_df = hubs.manifest_lifecycle(
            spark, add_rows(tmp_path / day, manifest_calls=calls), str(tmp_path / "out")
        )
    assert collect_by_key(
        state_df, "manifest_id", "truck_id", "status", "status_at"
    ) == {
        "M": ("T1", "CREATED", at(2)),
        "N": ("", "FINALIZED", at(6)),
    }


def test_rejected_manifest_add_does_not_block_retry(spark, tmp_path):
    add_calls = [
        make_manifest_call(1, "add", resi="A"),
        make_manifest_call(3, "add", resi="A"),
        make_manifest_call(4, "add", resi="A"),
        make_manifest_call(5, "add", resi="a"),
    ]
    input_dir = add_rows(
        tmp_path,
        manifest_calls=[make_manifest_call(2, "create"), *add_calls],
        inbound_packages=[parcel("A")],
    )
    expected = {1: "unknown_manifest", 3: "loaded", 4: "duplicate", 5: "unknown_parcel"}
    assert (
        collect_by_key(hubs.manifest_loading(spark, input_dir), "call_id", "outcome")
        == expected
    )


def test_arrival_check_includes_scans_exactly_one_day_from_arrival(spark, tmp_path):
    scan_times = {
        "before": at(-15),
        "after": at(33),
        "too early": at(-15, microseconds=-1),
        "too late": at(34),
    }
    add_calls = [
        make_manifest_call(call_id, "add", resi=awb)
        for call_id, awb in enumerate(scan_times, start=2)
    ]
    input_dir = add_rows(
        tmp_path,
        manifest_calls=[
            make_manifest_call(1, "create"),
            *add_calls,
            make_manifest_call(9, "receive", warehouse_id="H2"),
            make_manifest_call(10, "receive"),
        ],
        inbound_packages=map(parcel, scan_times),
        hub_scans=[
            (scan_id, scanned_at, awb, "H2", None)
            for scan_id, (awb, scanned_at) in enumerate(scan_times.items())
        ],
    )
    expected = {
        "before": "scanned",
        "after": "scanned",
        "too early": "missing",
        "too late": "missing",
    }
    assert (
        collect_by_key(hubs.manifest_arrival_check(spark, input_dir), "awb", "outcome")
        == expected
    )


def test_consecutive_scans_at_same_hub_are_sessionized_into_one_stay(spark):
    journey = [
        ("H1", "AT_HUB"),
        ("H1", "AT_HUB"),
        ("H2", "AT_HUB"),
        ("H2", "IN_TRANSIT"),
        ("", "AT_HUB"),
    ]
    scans = [
        (n, "W", at(n), *scan) for n, scan in enumerate([*journey, ("H1", "AT_HUB")])
    ]
    schema = "scan_id bigint, awb string, scanned_at timestamp_ntz, location_code string, activity_code string"
    assert collect_by_key(
        hub_network.sessionize_hub_stays(create_df(spark, schema, scans)),
        "started_at",
        "location_code",
        "ended_at",
    ) == {
        at(0): ("H1", at(2)),
        at(2): ("H2", at(3)),
        at(5): ("H1", None),
    }


def test_fastest_routes_have_no_hop_limit_and_break_ties_by_fewest_hops(spark):
    edges = {(f"H{n}", f"H{(n + 1) % 10}"): 10 for n in range(10)} | {
        ("H0", "H3"): 30,
        ("H4", "H8"): 41,
        ("X", "Y"): 1,
    }
    edges_df = create_df(
        spark,
        "from_hub string, to_hub string, median_seconds bigint",
        [(*k, v) for k, v in edges.items()],
    )
    assert_fastest_routes(
        collect_rows(hub_network.find_fastest_routes(edges_df)), edges
    )
