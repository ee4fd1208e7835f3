"""Generators for small, fully synthetic operational tables that are far dirtier than production data.

Keys are skewed: one hot key of each kind accounts for about a third of its log. Timestamps arrive out of order and
mostly fall on coarse intervals, so ties and boundary values are common. The date range includes a daylight saving
time transition in New York.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.support import courier, order

WAYBILLS = ["HOT", *(f"W{n}" for n in range(44)), "w1", "W1 ", "Wé 5", "W😀", "W～"]
COURIERS = ["K0", *(f"K{n}" for n in range(1, 24)), "k1", "K1 ", "K😀", "K～"]
HUBS = ["WH-BDG", "WH-A", "WH-B", "WH-C", "WH-D", "WH-E"]
ZONES = ["Bandung", "Jakarta", "bandung", "Bandung ", ""]
CITIES = [
    "Bandung",
    " jakarta\t",
    "SURABAYA\xa0",
    "Kota  Bogor",
    "kota\xa0x",
    "Kotabaru",
    "Kab. bdg",
    "Ai",
    " ",
    "",
]
SERVICES = ["EXPRESS", "REGULAR", "CARGO", "express", "EXPRESS ", ""]
ACTIVITIES = [
    "AT_HUB",
    "IN_TRANSIT",
    "IN_TRANSIT",
    "DELIVERED",
    "delivered",
    "OUT_FOR_DELIVERY",
    "DELIVERY_FAILED",
]
ADDRESSES = [
    "Jl. KOPO 1",
    'Gg. "Dayeuhkolot",\r\nRancaekek \\',
    " Cibaduyut\n",
    "\\N",
    '""',
    "Jl. 🏠\r",
    "null",
    "",
]
DELIVERY_ESTIMATES = [
    "1 Hari",
    "2-3 Hari",
    "100 Hari",
    "36 Hours",
    "\xa01.5\tDAYS more",
    "-90 min",
    "48hours",
    "",
    "2025-02-30",
]
DELIVERY_ESTIMATES += [
    "2025-03-10",
    "2025-03-09 02:30:00",
    "2025-03-10T08:00",
    "99999999 days",
    "1 Hari\n",
    "+0.25 hourdays",
]
EVENT_TYPES = [
    "order.created",
    "package.picked_up",
    "package.in_transit",
    "package.delivery_failed",
    "other",
]


class _RandomDataGenerator(random.Random):
    def skewed(self, values: list) -> object:
        return values[0] if self.random() < 0.33 else self.choice(values)

    def spoil(self, value: object, *replacements: object) -> object:
        return self.choice([None, *replacements]) if self.random() < 0.1 else value

    def text(self, values: list[str]) -> str | None:
        return self.spoil(self.skewed(values), "", "unknown")

    def time(self) -> datetime:
        day = datetime(2025, 3, 9) + timedelta(
            days=self.choice([-40, -9, -3, -1, 0, 0, 0, 1, 2, 20, 22, 23])
        )
        return day + timedelta(
            minutes=30 * self.randrange(8),
            microseconds=self.choice([0, 0, 0, 1, 120_000]),
        )

    def ids(self, count: int) -> list[int]:
        return self.sample(range(2**53, 2**53 + 5 * count), count)

    def spot(self) -> tuple[float, float]:
        if self.random() < 0.5:
            return self.skewed(
                [
                    (-6.9, 107.6),
                    (-6.9, 107.601),
                    (-6.9, 107.599),
                    (0.0, 0.0),
                    (-0.0, 179.9999),
                ]
            )
        return self.uniform(-7, -6.8), self.uniform(107.5, 107.7)

    def with_copies(self, rows: list) -> list:
        return (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )


def generate_messy_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every operational table, in the format expected by ``add_rows``."""
    rng = _RandomDataGenerator(seed)
    lanes = [
        {"lane_id": lane_id, "priority_type": priority}
        for lane_id in ("L1", "L2", "L1", None)
        for priority in SERVICES[:4]
    ]
    statuses = ["AVAILABLE", "AVAILABLE", "OFFLINE", "available"]
    vehicles = ["motor car", "Van", "TRUCK", "cart", ""]
    return dict(
        order_requests=rng.with_copies(
            [_generate_order_request(rng, request_id) for request_id in rng.ids(40)]
        ),
        parcel_orders=[
            _order(rng, awb)
            for awb in [*WAYBILLS[:-7], *WAYBILLS[-5:], *_existing_waybills()]
        ],
        bus_messages=[
            *(_generate_message(rng, seq) for seq in rng.ids(900)),
            *_make_stale_order_messages(),
        ],
        couriers=[
            courier(c, rng.skewed(ZONES), rng.skewed(statuses), rng.choice(vehicles))
            for c in COURIERS[:-1]
        ],
        shipping_calls=[
            _generate_shipping_call(rng, call_id) for call_id in rng.ids(260)
        ],
        courier_pings=rng.with_copies(
            [
                (ping_id, rng.time(), rng.text(COURIERS), *map(rng.spoil, rng.spot()))
                for ping_id in rng.ids(300)
            ]
        ),
        warehouses=[
            (
                hub,
                f"Hub {n // 2}",
                f"City {n // 2}",
                f"Region {n // 4}",
                "HUB",
                None if n == 1 else lanes[3 * n :],
            )
            for n, hub in enumerate(HUBS[:-1])
        ],
        inbound_packages=[
            (
                awb,
                rng.skewed(HUBS),
                "CREATED",
                rng.choice([True, False, None]),
                rng.text(["FRAGILE"]),
                None,
                None,
            )
            for awb in WAYBILLS[::2]
        ],
        hub_scans=[
            (
                scan_id,
                rng.time(),
                rng.text(WAYBILLS),
                rng.text(HUBS),
                rng.choice([None, [], [None], ["A", "", "a"]]),
            )
            for scan_id in rng.ids(200)
        ],
        manifest_calls=[
            _generate_manifest_call(rng, call_id) for call_id in rng.ids(400)
        ],
        tracking_scans=rng.with_copies(
            [_generate_scan(rng, scan_id) for scan_id in rng.ids(600)]
        ),
        send_attempts=[
            _generate_attempt(rng, attempt_id) for attempt_id in rng.ids(300)
        ],
    )


def _existing_waybills() -> list[str]:
    return [
        f"BDG250309023000{serial}"
        for serial in ("0000", "0002", "0003", "00a1", "ZZZZ")
    ]


def _make_stale_order_messages() -> list[tuple]:
    """Build the latest message overall, plus messages for orders last seen exactly and just over 72 hours earlier."""
    ages = [timedelta(), timedelta(hours=72), timedelta(hours=72, microseconds=1)]
    return [
        (
            2**54 + i,
            datetime(2025, 4, 1, 4) - age,
            "order",
            awb,
            json.dumps({"awb": awb}),
        )
        for i, (awb, age) in enumerate(zip(_existing_waybills(), ages))
    ]


def _generate_order_request(rng: _RandomDataGenerator, request_id: int) -> tuple:
    def generate_party() -> dict | None:
        coordinate = rng.spoil(
            dict(zip(("latitude", "longitude"), map(rng.spoil, rng.spot())))
        )
        contact = {
            "email": rng.text(["a@shop.example"]),
            "full_address": rng.text(ADDRESSES),
        }
        return rng.spoil(
            {**contact, "city": rng.text(CITIES), "coordinate": coordinate}
        )

    dimensions = {
        name: rng.spoil(rng.uniform(1, 60), 0.0)
        for name in ("length", "width", "height", "volumetric_weight")
    }
    package = rng.spoil(
        dimensions | {"actual_weight": rng.choice([None, -1.0, 0.0, 0.2, 12.5])}
    )
    received_at = rng.choice([datetime(2025, 3, 9, 2, 30), rng.time()])
    flags = rng.choices([True, False, None], k=2)
    return (
        request_id,
        received_at,
        generate_party(),
        generate_party(),
        package,
        rng.text(SERVICES),
        *flags,
    )


def _order(rng: _RandomDataGenerator, awb: str) -> dict:
    return order(
        awb,
        **dict(zip(("sender_lat", "sender_lng"), rng.spot())),
        **{name: rng.skewed(CITIES) for name in ("sender_city", "recipient_city")},
        **{name: rng.random() < 0.5 for name in ("has_insurance", "has_packing")},
        recipient_address=rng.choice(ADDRESSES),
        package_length=rng.choice([0.0, rng.uniform(5, 90), rng.uniform(5, 90)]),
        package_weight=rng.choice([-1.0, 0.0, rng.uniform(0, 30), rng.uniform(0, 30)]),
        service_type=rng.skewed(SERVICES),
        tarif_total=rng.uniform(1e4, 1e6),
        distance=rng.choice([0.0, 100.0, rng.uniform(1, 900), rng.uniform(1, 900)]),
        eta=rng.choice(DELIVERY_ESTIMATES),
        status=rng.choice(["NEW", 'say "hi"', "DELIVERED"]),
        created_at=rng.time(),
    )


def _generate_message(rng: _RandomDataGenerator, seq: int) -> tuple:
    def generate_timestamp_string() -> str | None:
        text = (
            f"{rng.time():%Y-%m-%dT%H:%M:%S}{rng.choice(['', '', '.5', '.123456789'])}"
        )
        utc_offset = rng.choice(["Z", "Z", "Z", "+07:00", "-00:30", "+23:59", "z", ""])
        return rng.spoil(
            text + utc_offset,
            "",
            "soon",
            "2025-02-30T10:00:00Z",
            text + "+24:00",
            text + "Z\n",
        )

    topic = rng.choice(
        ["order", "shipping", "shipping", "tracking", "tracking", "tracking", "Order"]
    )
    location = rng.spoil(
        rng.choice(["Warehouse ", "", "Warehouse Warehouse "]) + rng.skewed(HUBS),
        "Warehouse ",
        7,
    )
    current_fields = {
        "event_id": rng.text([f"E{n}" for n in range(200)]),
        "event_type": rng.text(["package.delivered", *EVENT_TYPES]),
        "user_id": rng.text(["flood@shop.example", "b@shop.example", "B@shop.example"]),
        "awb": rng.text(WAYBILLS),
        "occurred_at": generate_timestamp_string(),
        "metadata": rng.spoil(
            {
                "courier_id": rng.text(COURIERS),
                "location": location,
                "reason": "100% {wet}",
            },
            "x",
            [],
        ),
    }
    legacy_fields = {
        "resi_id": rng.text(WAYBILLS),
        "location_code": rng.text(HUBS),
        "activity_code": rng.text(
            ["DELIVERED", "DELIVERED", *ACTIVITIES, "package.package.at_hub"]
        ),
        "photo_url": rng.text(["p.jpg"]),
        "timestamp": generate_timestamp_string(),
    }
    payload = json.dumps(
        rng.choice(
            [
                current_fields,
                current_fields,
                legacy_fields,
                legacy_fields | current_fields,
                current_fields | {"AWB": 1},
            ]
        )
    )
    # Deliberately corrupted payloads.
    corrupt_payloads = (
        "",
        "null",
        f"[{payload}]",
        payload[:-1],
        payload + "}",
        payload + payload,
        "{}",
        f" {payload}\n",
    )
    return (
        seq,
        rng.time(),
        topic,
        rng.text(WAYBILLS),
        rng.spoil(payload, *corrupt_payloads),
    )


def _generate_shipping_call(rng: _RandomDataGenerator, call_id: int) -> dict:
    awb = rng.text(WAYBILLS)
    return {
        "call_id": call_id,
        "received_at": rng.time(),
        "kind": rng.choice(
            [
                "dispatch",
                "dispatch",
                "register",
                "set_status",
                "set_status",
                "confirm",
                "Dispatch",
            ]
        ),
        "courier_id": rng.text(COURIERS),
        "name": rng.text(["renamed"]),
        "zone": rng.text(["Bandung", *ZONES]),
        "status": rng.text(
            ["AVAILABLE", "AVAILABLE", "AVAILABLE", "OFFLINE", "available"]
        ),
        "order_id": awb,
        "dispatch_id": rng.spoil(f"DSP-{awb}"),
    }


def _generate_manifest_call(rng: _RandomDataGenerator, call_id: int) -> tuple:
    kind = rng.choice(
        [
            "add",
            "add",
            "add",
            "add",
            "create",
            "finalize",
            "depart",
            "receive",
            "Depart",
        ]
    )
    manifest_id = rng.text([f"M{n}" for n in range(12)])
    return (
        call_id,
        rng.time(),
        kind,
        manifest_id,
        rng.text(["T1", "T2"]),
        None,
        rng.text(WAYBILLS),
        rng.text(HUBS),
    )


def _generate_scan(rng: _RandomDataGenerator, scan_id: int) -> tuple:
    received_at = rng.time()
    scanned_at = rng.spoil(
        rng.choice([rng.time(), received_at - timedelta(hours=24)]),
        datetime(2000, 1, 1),
    )
    fields = (
        rng.text(WAYBILLS),
        rng.text(HUBS),
        rng.text(ACTIVITIES),
        rng.text(["p.jpg"]),
    )
    return scan_id, received_at, *fields, scanned_at


def _generate_attempt(rng: _RandomDataGenerator, attempt_id: int) -> dict:
    return {
        "attempt_id": attempt_id,
        "attempted_at": rng.time(),
        "event_id": rng.choice(
            [
                None,
                "",
                *(rng.text([f"E{n}" for n in range(185, 210)]) for _ in range(8)),
            ]
        ),
        "user_id": rng.text(["direct@shop.example"]),
        "awb": rng.text(WAYBILLS),
        "channel": rng.text(["email", "push", "sms", "Email"]),
        "success": rng.spoil(rng.random() < 0.1),
        "error_text": rng.text(["timeout", "refused"]),
    }
