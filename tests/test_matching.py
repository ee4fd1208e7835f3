"""Tests comparing nearest-neighbour search and greedy matching to brute force, including zones too large for one task."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from parcelflow.operators import greedy, matching
from parcelflow.operators.matching import match_closest_pairs
from parcelflow.operators.nearest import nearest_join
from parcelflow.session import MATCH_ROWS_CONF
from tests.brute_force import closest_pairs, haversine_metres
from tests.messy import generate_messy_tables
from tests.support import collect_by_key, create_df

PICKUPS_SCHEMA = "zone string, call_id bigint, latitude double, longitude double"
COURIERS_SCHEMA = "zone string, courier_id string, latitude double, longitude double"


def generate_gaussian_points(
    rng: random.Random,
    count: int,
    lat: float = -6.9,
    lng: float = 107.6,
    spread: float = 0.05,
) -> list[tuple]:
    return [(rng.gauss(lat, spread), rng.gauss(lng, spread)) for _ in range(count)]


def sides(
    pickup_points: list[tuple], courier_points: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    return [("Z", n, *point) for n, point in enumerate(pickup_points)], [
        ("Z", f"K{n}", *point) for n, point in enumerate(courier_points)
    ]


def match_in_single_task(pickups: list[tuple], couriers: list[tuple]) -> dict:
    tables = [
        pa.table(dict(zip(("zone", id_column, "latitude", "longitude"), zip(*rows))))
        for id_column, rows in (("call_id", pickups), ("courier_id", couriers))
    ]
    return {
        row["call_id"]: (row["courier_id"], row["distance_m"])
        for row in greedy.pair_closest(*tables).to_pylist()
    }


# Grid spacing is under a metre, so many distances tie after rounding.
small_grid_strategy = st.lists(
    st.tuples(*[st.integers(0, 6).map(lambda step: step * 4e-6)] * 2),
    min_size=1,
    max_size=12,
)


@given(small_grid_strategy, small_grid_strategy)
@hypothesis_settings(deadline=None, database=None)
def test_matching_breaks_ties_by_lowest_ids(pickup_points, courier_points):
    pickups, couriers = sides(pickup_points, courier_points)
    assert match_in_single_task(pickups, couriers) == closest_pairs(pickups, couriers)


@pytest.mark.parametrize(("senders", "positions"), [(700, 400), (400, 700)])
def test_matching_across_many_tiles_equals_brute_force(senders, positions):
    rng = random.Random(senders)
    pickups, couriers = sides(
        generate_gaussian_points(rng, senders) + [(-6.9, 107.6)] * 100,
        generate_gaussian_points(rng, positions, spread=0.0005),
    )
    assert match_in_single_task(pickups, couriers) == closest_pairs(pickups, couriers)


def test_nearest_join_equals_brute_force(spark):
    rng = random.Random(7)
    global_points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(120)]
    courier_points = (
        generate_gaussian_points(rng, 300)
        + generate_gaussian_points(rng, 300, spread=1e-5)
        + global_points[:60]
        + [(10.0, 179.99)] * 3
    )
    pickup_points = (
        generate_gaussian_points(rng, 60)
        + generate_gaussian_points(rng, 60, spread=1e-5)
        + global_points[50:]
        + [(10.0, -179.99), (-0.0, 0.0)] * 2
    )
    pickups, couriers = sides(pickup_points, courier_points)
    nearest_df = nearest_join(
        create_df(spark, PICKUPS_SCHEMA, [*pickups, ("no courier", -1, 0.0, 0.0)]),
        create_df(
            spark, COURIERS_SCHEMA, [*couriers, ("other zone", "A", *pickup_points[0])]
        ),
        "courier_id",
    )
    expected = {
        pickup[1]: min((haversine_metres(pickup[2:], c[2:]), c[1]) for c in couriers)
        for pickup in pickups
    }
    assert collect_by_key(
        nearest_df, "call_id", "distance_m", "courier_id"
    ) == expected | {-1: (None, None)}


def generate_layouts(rng: random.Random) -> dict[str, tuple[list, list]]:
    return {
        "mixed": (generate_gaussian_points(rng, 90), generate_gaussian_points(rng, 70)),
        "one big merchant": ([(-6.9, 107.6)] * 70, generate_gaussian_points(rng, 55)),
        "one big depot": (generate_gaussian_points(rng, 55), [(-6.9, 107.6)] * 50),
        "two distant towns": (
            generate_gaussian_points(rng, 45),
            generate_gaussian_points(rng, 45, lng=110),
        ),
        "equally near depots": (
            [(0.0, 10.0), (0.0, 10.0), (0.0, 12.0)] * 20,
            [(0.0, 11.0), (0.0, 9.0)] * 25,
        ),
        "few couriers": (
            generate_gaussian_points(rng, 150),
            generate_gaussian_points(rng, 15),
        ),
    }


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session that limits each matching task to 40 rows per side."""
    session = spark.newSession()
    session.conf.set(MATCH_ROWS_CONF, "40")
    return session


def generate_busy_zone_tables(num_bursts: int) -> dict[str, list]:
    """Generate tables for one zone where couriers become available in batches and pickup bursts occupy most of them."""
    tables = generate_messy_tables(seed=9)
    rng = random.Random(num_bursts)
    courier_ids = [row[0] for row in tables["couriers"]]
    waybills = [row["awb"] for row in tables["parcel_orders"]]
    calls = []
    for _ in range(num_bursts):
        statuses = ["AVAILABLE"] * 7 + ["OFFLINE"]
        status_calls = [
            (
                "set_status",
                rng.choice(courier_ids),
                None,
                None,
                None,
                status,
                None,
                None,
                None,
            )
            for status in statuses
        ]
        dispatch_calls = [
            (
                "dispatch",
                None,
                None,
                None,
                "Bandung",
                None,
                None,
                rng.choice(waybills),
                None,
            )
            for _ in range(10)
        ]
        calls += rng.sample(status_calls + dispatch_calls[:4], 12) + dispatch_calls[4:]
    timestamps = sorted(rng.choice(tables["courier_pings"])[1] for _ in calls)
    timestamps[::7] = rng.sample(timestamps[::7], len(timestamps[::7]))
    return tables | {
        "couriers": [
            (courier_id, "", "", "Bandung", "OFFLINE", "VAN")
            for courier_id in courier_ids
        ],
        "shipping_calls": [
            (call_id, timestamp, *call)
            for call_id, (timestamp, call) in enumerate(zip(timestamps, calls))
        ],
    }


def test_matching_skewed_locations_converges_in_few_passes(spark, monkeypatch):
    session = spark.newSession()
    original_certain_pairs = matching._certain_pairs
    passes = []
    session.conf.set(MATCH_ROWS_CONF, "40")

    def certain_pairs_spy(pickups_df, *args):
        passes.append(pickups_df.sparkSession is session)
        return original_certain_pairs(pickups_df, *args)

    monkeypatch.setattr(matching, "_certain_pairs", certain_pairs_spy)
    rng = random.Random(5)
    pickups, couriers = sides(
        [(-6.9, 107.6)] * 500 + generate_gaussian_points(rng, 15),
        generate_gaussian_points(rng, 15) + [(-6.8, 107.7)] * 450,
    )
    pickups = [*pickups, ("quiet", -1, 0.0, 0.0)]
    couriers = [*couriers, ("quiet", "Q", 1.0, 1.0)]
    matched_df = match_closest_pairs(
        create_df(session, PICKUPS_SCHEMA, pickups),
        create_df(session, COURIERS_SCHEMA, couriers),
    )
    assert collect_by_key(
        matched_df, "call_id", "courier_id", "distance_m"
    ) == closest_pairs(pickups, couriers)
    assert 1 <= sum(passes) <= 4, "fronts of 20 pairs alone would take over 20 passes"
