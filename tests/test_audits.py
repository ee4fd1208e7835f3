"""Tests with hand-computed results for the jobs that validate or join data across services."""

from __future__ import annotations

from parcelflow.operators.forwarding import build_forwarding_plan, route_by_destination
from parcelflow.plans.audits import coordinate_verification, cross_service_integrity
from parcelflow.sources.operational import OperationalTables
from tests.brute_force import haversine_metres
from tests.support import (
    add_rows,
    at,
    collect_by_key,
    create_df,
    order,
    collect_rows,
    read_output_table,
)


def hub(code: str, city: str) -> tuple:
    return code, code, city, "Region", "HUB"


def test_coordinates_are_verified_against_median_centres_of_hub_cities(spark, tmp_path):
    senders = {
        "a": ("North", 10.0, 1.0),
        "b": ("\tnorth ", 12.0, 1.0),
        "c": ("South", -10.0, 1.0),
        "d": ("South", -11.0, 1.0),
        "stray": ("South", 9.0, 1.0),
        "village": ("Elsewhere", -20.0, 1.0),
        "off the globe": ("North", 91.0, 1.0),
    }
    zero_coords = dict(recipient_lat=0.0, recipient_lng=0.0)
    orders = [
        order(awb, sender_city=city, sender_lat=lat, sender_lng=lng, **zero_coords)
        for awb, (city, lat, lng) in senders.items()
    ]
    result_without_hubs = coordinate_verification(
        spark, add_rows(tmp_path, parcel_orders=orders)
    )
    assert {row["outcome"] for row in collect_rows(result_without_hubs)} == {
        "unchecked"
    }

    data_dir = add_rows(
        tmp_path, warehouses=[hub("N", "NORTH"), hub("S", "south"), hub("W", "West")]
    )
    result = coordinate_verification(spark, data_dir).where("role = 'sender'")
    assert collect_by_key(result, "awb", "outcome", "nearest_city", "distance_m") == {
        "a": ("confirmed", "NORTH", haversine_metres((10, 1), (11, 1))),
        "b": ("confirmed", "NORTH", haversine_metres((12, 1), (11, 1))),
        "c": ("confirmed", "SOUTH", 0),
        "d": ("confirmed", "SOUTH", haversine_metres((-11, 1), (-10, 1))),
        "stray": ("mismatch", "NORTH", haversine_metres((9, 1), (11, 1))),
        "village": ("inferred", "SOUTH", haversine_metres((-20, 1), (-10, 1))),
        "off the globe": ("unchecked", None, None),
    }


def test_dangling_ids_are_stored_and_duplicate_rows_count_once(spark, tmp_path):
    scans = [
        (scan_id, at(), awb, "H")
        for scan_id, awb in [(1, "W"), (2, "w"), (2, "w"), (3, "w"), (4, ""), (5, None)]
    ]
    data_dir = add_rows(
        tmp_path,
        parcel_orders=[order("W")],
        warehouses=[hub("H", "City")],
        tracking_scans=scans,
    )
    rows = collect_rows(cross_service_integrity(spark, data_dir, str(tmp_path / "out")))
    counts = {tuple(row.values())[:2]: tuple(row.values())[2:] for row in rows}
    assert counts.pop(("tracking_scans", "resi_id")) == (5, 2, 1, 2, 1)
    assert counts.pop(("tracking_scans", "location_code")) == (5, 0, 5, 0, 0)
    assert list(counts.values()) == [(0,) * 5] * 10
    dangling_df = read_output_table(spark, tmp_path / "out", "dangling_values")
    assert collect_by_key(dangling_df, "value", "source_column", "rows") == {
        "w": ("resi_id", 2)
    }


def test_routing_selects_fastest_path_and_breaks_ties_by_smallest_id(spark, tmp_path):
    edges = [
        ("A", "C", 5),
        ("C", "Y", 5),
        ("A", "Y", 10),
        ("A", "B", 1),
        ("B", "Y", 10),
        ("A", "Z", 10),
        ("B", "Z", 9),
    ]
    scans = [
        ("far", "A"),
        ("far", "B"),
        ("far", "Z"),
        ("home", "Y"),
        ("blank", "C"),
        ("far", "a"),
        (None, "A"),
    ]
    destinations = {"far": " goal", "home": "Start", "blank": ""}
    data_dir = add_rows(
        tmp_path,
        parcel_orders=[
            order(awb, recipient_city=city) for awb, city in destinations.items()
        ],
        warehouses=[
            hub("A", "Start"),
            hub("B", "Middle"),
            hub("C", " "),
            hub("Y", "Goal"),
            hub("Z", "GOAL"),
        ],
        hub_scans=[(scan_id, at(), *scan) for scan_id, scan in enumerate(scans, 1)],
    )
    tables = OperationalTables(spark, data_dir)
    legs = create_df(
        spark,
        "from_hub string, to_hub string, median_seconds bigint",
        [*edges, ("Z", "Y", 50)],
    )
    plan = build_forwarding_plan(legs, tables.warehouses)
    result = route_by_destination(
        tables.hub_scans, tables.orders, tables.warehouses, plan
    )
    assert collect_by_key(
        result, "scan_id", "outcome", "destination_hub", "next_hub", "remaining_seconds"
    ) == {
        1: ("forward", "Y", "C", 10),
        2: ("forward", "Z", "Z", 9),
        3: ("local", None, None, None),
        4: ("no_route", None, None, None),
        5: ("unserved", None, None, None),
        6: ("unknown_hub", None, None, None),
        7: ("unknown_order", None, None, None),
    }
