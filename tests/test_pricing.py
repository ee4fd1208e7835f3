"""Tests for pricing, ETAs, waybill generation and location lookups against hand-calculated values."""

from __future__ import annotations

import json
import random
import re
import time
from datetime import datetime

import pytest
from pytest import approx

from parcelflow.functions.places import city_code, location
from parcelflow.functions.tariff import Tariff
from parcelflow.functions.text import strip_whitespace
from parcelflow.operators import orders, pricing
from parcelflow.plans.orders import order_intake, tariff_quotes, tariff_repricing
from parcelflow.sources.schemas import OPERATIONAL_SCHEMAS
from tests.support import (
    START_TIME,
    add_rows,
    at,
    collect_by_key,
    get_final_plan,
    create_df,
    order,
    collect_rows,
    read_output_table,
)

ORDERS_SCHEMA = OPERATIONAL_SCHEMAS["parcel_orders"]


def make_order(name: str, **changes: object) -> dict:
    """Build an order that defaults to a 2 kg REGULAR shipment over 10 km, priced at 20,000."""
    package = dict(
        package_length=10.0, package_width=10.0, package_height=10.0, package_weight=2.0
    )
    return order(
        name,
        **{
            **package,
            "distance": 10.0,
            "service_type": "REGULAR",
            "has_insurance": False,
            **changes,
        },
    )


def request(request_id: int, **changes: object) -> dict:
    """Build a 2.5 kg REGULAR order request from Bandung to Jakarta with synthetic contact details."""
    return {
        "request_id": request_id,
        "received_at": START_TIME,
        "sender": dict(
            city="Bandung",
            email="a@shop.example",
            coordinate=dict(latitude=-6.9175, longitude=107.6191),
        ),
        "recipient": dict(
            city="Jakarta", coordinate=dict(latitude=-6.1751, longitude=106.8272)
        ),
        "package": dict(
            length=10.0,
            width=10.0,
            height=10.0,
            actual_weight=2.5,
            volumetric_weight=99.0,
        ),
        "service_type": "REGULAR",
    } | changes


def test_applies_each_price_component(spark):
    cases = {
        "plain": ({}, 20_000),
        "express": ({"service_type": "EXPRESS"}, 30_000),
        "cargo": ({"service_type": "CARGO"}, 16_000),
        "service in lower case": ({"service_type": "express"}, 20_000),
        "bulky": ({"package_length": 300.0}, 35_000),
        "light is not rounded up": (
            {"package_weight": 0.2, "package_length": 1.0},
            11_000,
        ),
        "no weight counts as 1 kg": (
            {"package_weight": -1.0, "package_length": 0.0},
            15_000,
        ),
        "congested address": ({"recipient_address": "Jl. Raya KOPO 5"}, 25_000),
        "congested city": ({"recipient_city": "Rancaekek"}, 23_000),
        "dearest district wins": (
            {"recipient_address": "Cibaduyut", "recipient_city": "dayeuhkolot"},
            24_000,
        ),
        "no district across fields": (
            {"recipient_address": "Toko", "recipient_city": "Pontianak"},
            20_000,
        ),
        "extras are flat": (
            {"service_type": "EXPRESS", "has_insurance": True, "has_packing": True},
            60_000,
        ),
    }
    shipments_df = create_df(
        spark,
        ORDERS_SCHEMA,
        [make_order(name, **changes) for name, (changes, _) in cases.items()],
    )
    prices = collect_by_key(pricing.price_shipments(shipments_df), "awb", "tarif_total")
    assert prices == approx({name: price for name, (_, price) in cases.items()})


def test_only_positive_rates_override_default(spark):
    shipments_df = create_df(
        spark, ORDERS_SCHEMA, [make_order(name, service_type=name) for name in "ABCDE"]
    )
    priced_df = pricing.price_shipments(
        shipments_df, Tariff(rates_per_kg={"A": 100, "B": 0, "C": -5, "D": None})
    )
    assert collect_by_key(priced_df, "awb", "tarif_total") == {
        "A": 10_200,
        "B": 20_000,
        "C": 20_000,
        "D": 20_000,
        "E": 20_000,
    }


def test_quotes_from_nested_requests(spark, tmp_path):
    minimal_request = {"request_id": 2, "received_at": START_TIME}
    poles = [
        dict(coordinate=dict(latitude=latitude, longitude=0.0))
        for latitude in (90.0, -90.0)
    ]
    requests = [
        request(1),
        request(1),
        minimal_request,
        request(3, sender=poles[0], recipient=poles[1]),
    ]
    quotes_df = tariff_quotes(spark, add_rows(tmp_path, order_requests=requests))
    assert collect_by_key(
        quotes_df, "request_id", "distance", "tarif_total", "eta"
    ) == {
        1: (approx(120.281023), approx(132_781.02), "3-5 Hari"),
        2: (0, 5000, "5-7 Hari"),
        3: (approx(20_015.087), approx(20_027_587), "3-5 Hari"),
    }


def test_short_distance_eta_band_includes_100_km(spark):
    expected = {
        ("EXPRESS", 100.0): "1 Hari",
        ("EXPRESS", 100.001): "2 Hari",
        ("REGULAR", 100.0): "2-3 Hari",
        ("REGULAR", 100.001): "3-5 Hari",
        ("CARGO", 1.0): "5-7 Hari",
    }
    eta_df = pricing.with_eta_bands(
        create_df(spark, "service_type string, distance double", expected)
    )
    assert {
        (row["service_type"], row["distance"]): row["eta"]
        for row in collect_rows(eta_df)
    } == expected


def test_parses_eta_strings_into_promised_times(spark):
    default = ("default", at(24))
    expected = {
        "": ("none", None),
        "2025-04-01": ("timestamp", datetime(2025, 4, 1)),
        "2025-04-01T10:11:12": ("timestamp", datetime(2025, 4, 1, 10, 11, 12)),
        "2 Hours": ("duration", at(2)),
        " 1.5\xa0DAYS express": ("duration", at(36)),
        "-90 minutes": ("duration", at(-1.5)),
        "0.00000001 min": ("duration", at(microseconds=1)),
        "2-3 Hari": default,
        "48hours": default,
        "1e2 hours": default,
        ".5 days": default,
        "2025-02-29": default,
        "2025-04-01 24:00:00": default,
        "0000-01-01": default,
        "3000000 days": default,
        f"{10**40} days": default,
    }
    parsed_df = orders.with_promised_times(
        create_df(spark, ORDERS_SCHEMA, [order("W", eta=eta) for eta in expected])
    )
    assert collect_by_key(parsed_df, "eta", "basis", "promised_at") == expected


def test_city_codes_and_locations(spark):
    expected = {
        "medan": ("MES", "Unknown", "Kota medan"),
        "\tJakarta\xa0": ("\tJA", "DKI Jakarta", "Kota Jakarta Selatan"),
        "Bandung Barat": ("BAN", "Jawa Barat", "Kota Bandung Barat"),
        "kota  Bogor": ("KOT", "Unknown", "kota  Bogor"),
        "Kotabaru": ("KOT", "Unknown", "Kota Kotabaru"),
        "Évry": ("ÉVR", "Unknown", "Kota Évry"),
        "Ai": ("BDG", "Unknown", "Kota Ai"),
        "": ("BDG", "Unknown", "Kota Unknown"),
    }
    cities_df = create_df(spark, "city string", [(city,) for city in expected])
    locations_df = cities_df.withColumns(
        {"code": city_code("city"), "place": location("city")}
    ).select("*", "place.*")
    assert (
        collect_by_key(locations_df, "city", "code", "province", "city_kabupaten")
        == expected
    )


def test_strip_whitespace_runs_in_linear_time_on_interior_spaces(spark):
    padded_df = spark.range(1).selectExpr(
        "concat('\t\u00a0a', repeat(' ', 1000000 + int(id)), 'b \u3000') AS text"
    )
    start_time = time.monotonic()
    assert (
        padded_df.select(strip_whitespace("text")).first()[0]
        == "a" + " " * 1_000_000 + "b"
    )
    assert time.monotonic() - start_time < 60


def test_zone_surcharge_matches_brute_force_for_large_lookup_table(spark):
    rng = random.Random(1)

    def make_random_text(min_length: int, max_length: int) -> str:
        return "".join(
            rng.choices("abcdefghiÉé .%😀", k=rng.randint(min_length, max_length))
        )

    zones = [(make_random_text(5, 12), rng.uniform(0.5, 2)) for _ in range(10_000)] + [
        ("Q", 3.0),
        ("xy", 4.0),
        ("a\nb", 5.0),
    ]
    destinations = [
        (
            make_random_text(0, 30)
            + rng.choice(zones)[0].upper() * (n % 2)
            + make_random_text(0, 9),
            make_random_text(0, 9),
        )
        for n in range(600)
    ]
    destinations += [
        ("", ""),
        ("q", ""),
        ("x", "y"),
        ("a", "b"),
        ("", "xyz"),
        ("A\nB", ""),
        ("f" * 100_000 + "xy", ""),
    ] * 2
    rows = [
        (-1, None, None),
        *((row_id, *destination) for row_id, destination in enumerate(destinations)),
    ]
    shipments_df = create_df(
        spark, "id int, recipient_address string, recipient_city string", rows
    )
    zones_df = create_df(
        spark,
        "name string, factor double",
        [*zones, zones[0], (None, 9.0), ("a", None)],
    )
    priced_df = pricing.with_zone_surcharge(shipments_df, zones_df)
    assert not re.search("NestedLoop|Cartesian|Python", get_final_plan(priced_df))

    lowercase_zones = [(name.lower(), factor) for name, factor in zones]
    expected = {-1: 1}
    for row_id, destination in enumerate(destinations):
        address, city = map(str.lower, destination)
        expected[row_id] = max(
            (
                factor
                for name, factor in lowercase_zones
                if name in address or name in city
            ),
            default=1,
        )
    assert collect_by_key(priced_df, "id", "zone_multiplier") == expected
    assert set(
        collect_by_key(
            pricing.with_zone_surcharge(shipments_df, zones_df.limit(0)),
            "id",
            "zone_multiplier",
        ).values()
    ) == {1}


def test_waybill_generation_skips_serials_used_by_source_or_previous_runs(
    spark, tmp_path
):
    prefix = "BDG250305080000"
    output_dir = str(tmp_path / "out")
    existing_orders = [
        order(prefix + serial) for serial in ("0000", "0002", "0003", "0006")
    ]
    order_intake(
        spark,
        add_rows(
            tmp_path,
            parcel_orders=existing_orders,
            order_requests=[request(7), request(8)],
        ),
        output_dir,
    )
    orders_df = order_intake(
        spark,
        add_rows(tmp_path, order_requests=[request(1), request(8), request(9)]),
        output_dir,
    )
    expected_serials = {7: "0001", 8: "0004", 1: "0005", 9: "0007"}
    assert collect_by_key(orders_df, "request_id", "awb") == {
        request_id: prefix + serial for request_id, serial in expected_serials.items()
    }
    assert (
        read_output_table(spark, output_dir, "orders").schema
        == create_df(spark, ORDERS_SCHEMA, []).schema
    )
    payloads = collect_by_key(
        read_output_table(spark, output_dir, "outgoing/order"), "msg_key", "payload"
    )
    assert len(payloads) == 4
    assert json.loads(payloads[prefix + "0001"]) == {
        "event_id": f"EVT-ORD-{prefix}0001",
        "event_type": "order.created",
        "user_id": "a@shop.example",
        "awb": prefix + "0001",
        "occurred_at": "2025-03-05T08:00:00Z",
        "metadata": {"status": "Shipment Created"},
    }


def test_waybill_generation_fails_when_prefix_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(orders, "SERIALS_PER_PREFIX", 2)
    requests_df = create_df(
        spark, OPERATIONAL_SCHEMAS["order_requests"], map(request, range(3))
    )
    with pytest.raises(
        Exception, match="no waybill is left for the prefix BDG250305080000"
    ):
        orders.create_orders(
            pricing.price_requests(requests_df), create_df(spark, "awb string", [])
        ).select("awb").collect()
