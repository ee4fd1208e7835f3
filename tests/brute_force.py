"""Brute-force reference implementations of jobs that SQL cannot express, and ``verify`` to check any job's result."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
from tests.support import assert_same_rows, query_duckdb, run_reference_sql

FEATURES = ("distance_km", "package_weight", "volumetric_weight", "is_express")


def select_columns(rows: list[dict], columns: str) -> list[dict]:
    """Project the rows onto the given space-separated columns."""
    return [{name: row[name] for name in columns.split()} for row in rows]


def group_rows(rows: list[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    """Group the rows by ``key_columns``."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def haversine_metres(
    origin: tuple[float, float], destination: tuple[float, float]
) -> int:
    """Return the haversine distance, rounded to the nearest metre."""
    lat1, lng1, lat2, lng2 = map(math.radians, (*origin, *destination))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    )
    return math.floor(2 * 6371000 * math.asin(math.sqrt(min(haversine, 1))) + 0.5)


def _senders(data_dir: str) -> dict[str, tuple[float, float]]:
    return {
        row["awb"]: (row["sender_lat"], row["sender_lng"])
        for row in query_duckdb(data_dir, "FROM parcel_orders")
    }


def _latest_position(gps_fixes: list[dict]) -> tuple[float, float] | None:
    latest = max(
        gps_fixes, key=lambda fix: (fix["pinged_at"], fix["ping_id"]), default=None
    )
    return latest and (latest["latitude"], latest["longitude"])


def replay_courier_calls(
    data_dir: str, by_distance: bool = False
) -> tuple[list[dict], dict[str, dict], dict[str, dict]]:
    """Replay the courier service calls in order and return the pickups, roster and dispatches."""
    roster = {row.pop("id"): row for row in query_duckdb(data_dir, "FROM couriers")}
    sender_positions = _senders(data_dir) if by_distance else {}
    gps_fixes = group_rows(run_reference_sql(data_dir, "courier_fixes"), "courier_id")
    pickups, dispatches = [], {}

    def get_pickup_distance(courier_id: str, call: dict) -> float:
        if call["order_id"] not in sender_positions:
            return math.inf
        position = _latest_position(
            [
                fix
                for fix in gps_fixes[courier_id,]
                if fix["pinged_at"] <= call["received_at"]
            ]
        )
        return (
            haversine_metres(position, sender_positions[call["order_id"]])
            if position
            else math.inf
        )

    for raw_call in query_duckdb(data_dir, "FROM shipping_calls ORDER BY call_id"):
        call = {
            name: "" if value is None else value for name, value in raw_call.items()
        }
        if call["kind"] == "register" and call["courier_id"]:
            [profile] = select_columns(
                [call], "name phone_number zone status vehicle_type"
            )
            roster[call["courier_id"]] = profile | {
                "status": call["status"] or "AVAILABLE"
            }
        elif call["kind"] == "set_status" and call["courier_id"] in roster:
            roster[call["courier_id"]]["status"] = call["status"]
        elif call["kind"] == "confirm" and call["dispatch_id"] in dispatches:
            dispatches[call["dispatch_id"]]["status"] = "PICKED_UP"
        elif call["kind"] == "dispatch":
            awb = call["order_id"]
            available_ids = [
                courier_id
                for courier_id, row in roster.items()
                if (row["zone"], row["status"]) == (call["zone"], "AVAILABLE")
            ]
            distance_m, assigned_id = min(
                (
                    (get_pickup_distance(courier_id, call), courier_id)
                    for courier_id in available_ids
                    if awb
                ),
                default=(math.inf, None),
            )
            outcome = (
                "rejected"
                if not awb
                else "no_courier" if assigned_id is None else "assigned"
            )
            pickups.append(
                call | dict(awb=awb, outcome=outcome, courier_id=assigned_id)
            )
            pickups[-1]["distance_m"] = None if distance_m == math.inf else distance_m
            if assigned_id is not None:
                roster[assigned_id]["status"] = "ON_DUTY"
                row = dispatches.setdefault(
                    f"DSP-{awb}",
                    dict(dispatch_id=f"DSP-{awb}", awb=awb, courier_id=assigned_id),
                )
                row.update(
                    status="ASSIGNED",
                    route_instruction=f"Jemput paket di zona {call['zone']}",
                )
                row["assignments"] = row.get("assignments", 0) + 1
    return pickups, roster, dispatches


def closest_pairs(
    pickups: list[tuple], couriers: list[tuple]
) -> dict[int, tuple[str, int]]:
    """Greedily match same-zone pickups and couriers by distance. Both inputs hold (zone, id, latitude, longitude)."""
    pairs = sorted(
        (haversine_metres(p[2:], c[2:]), p[1], c[1])
        for p in pickups
        for c in couriers
        if p[0] == c[0]
    )
    matches, assigned_couriers = {}, set()
    for distance_m, call_id, courier_id in pairs:
        if call_id not in matches and courier_id not in assigned_couriers:
            matches[call_id] = (courier_id, distance_m)
            assigned_couriers.add(courier_id)
    return matches


def fit(training_set: list[dict]) -> np.ndarray | None:
    """Fit least squares with NumPy and return the intercept and minimum-norm slopes, or None for fewer than 3 rows."""
    if len(training_set) < 3:
        return None
    features = np.array(
        [[row[name] for name in FEATURES] for row in training_set], float
    )
    labels = np.array([row["actual_duration_hours"] for row in training_set])
    centred = np.where(
        np.ptp(features, axis=0) > 0, features - features.mean(axis=0), 0
    )
    slopes = np.linalg.lstsq(centred, labels - labels.mean(), rcond=1e-11)[0]
    return np.array([labels.mean() - features.mean(axis=0) @ slopes, *slopes])


def score(model: np.ndarray | None, features: dict) -> dict:
    """Return ``method`` and ``score_hours`` for a row of ``heuristic_durations``."""
    if model is None:
        return {
            "method": "heuristic",
            "score_hours": features["predicted_duration_hours"],
        }
    return {
        "method": "model",
        "score_hours": max(
            0.5, float(model @ [1, *(features[name] for name in FEATURES)])
        ),
    }


def _compute_rolling_predictions(data_dir: str) -> list[dict]:
    training_set = run_reference_sql(data_dir, "duration_training_set")
    predictions = []
    for row in run_reference_sql(data_dir, "dated_shipments"):
        order_date = row["created_at"].date()
        prior_examples = [
            example for example in training_set if example["known_on"] < order_date
        ]
        features = row | {"is_express": row["service_type"] == "EXPRESS"}
        predictions.append(
            row
            | {"order_date": order_date, "training_rows": len(prior_examples)}
            | score(fit(prior_examples), features)
        )
    return predictions


def _check_dispatch_replay(rows, data_dir):
    assert_same_rows(
        rows,
        select_columns(
            replay_courier_calls(data_dir)[0],
            "call_id received_at awb zone outcome courier_id",
        ),
    )


def _check_live_nearest_dispatch(rows, data_dir):
    assert_same_rows(
        rows,
        select_columns(
            replay_courier_calls(data_dir, True)[0],
            "call_id awb zone outcome courier_id distance_m",
        ),
    )


def _check_dispatch_state(rows, data_dir):
    assert_same_rows(rows, list(replay_courier_calls(data_dir)[2].values()))


def _check_dispatch_event_publish(rows, data_dir):
    expected = []
    for call in replay_courier_calls(data_dir)[0]:
        if call["outcome"] == "assigned":
            event_time = call["received_at"]
            courier_id = call["courier_id"]
            header = dict(
                event_id=f"EVT-DSP-DSP-{call['awb']}-{event_time:%Y%m%d%H%M%S}",
                event_type="package.picked_up",
            )
            header["user_id"] = "customer@parcels.example"
            route = f"Jemput paket di zona {call['zone']}"
            payload = header | {
                "awb": call["awb"],
                "occurred_at": f"{event_time:%Y-%m-%dT%H:%M:%S.%f}".rstrip(
                    "0"
                ).removesuffix(".")
                + "Z",
                "metadata": dict(
                    courier_id=courier_id,
                    status="dispatch.assigned",
                    route_instruction=route,
                ),
            }
            key = dict(call_id=call["call_id"], topic="shipping", msg_key=call["awb"])
            expected.append(
                key
                | header
                | dict(courier_id=courier_id, occurred_at=event_time, payload=payload)
            )
    assert_same_rows(
        [row | {"payload": json.loads(row["payload"])} for row in rows], expected
    )


def _check_nearest_courier_matching(rows, data_dir):
    sender_positions = _senders(data_dir)
    gps_fixes = group_rows(run_reference_sql(data_dir, "courier_fixes"), "courier_id")
    pickups = run_reference_sql(data_dir, "nearest_couriers")
    available_couriers = query_duckdb(
        data_dir, "FROM couriers WHERE status = 'AVAILABLE'"
    )
    matches = closest_pairs(
        [
            (row["zone"], row["call_id"], *sender_positions[row["awb"]])
            for row in pickups
        ],
        [
            (row["zone"], row["id"], *_latest_position(gps_fixes[row["id"],]))
            for row in available_couriers
            if gps_fixes[row["id"],]
        ],
    )
    match_columns = ("courier_id", "distance_m")
    assert_same_rows(
        rows,
        [
            row | dict(zip(match_columns, matches.get(row["call_id"], (None, None))))
            for row in pickups
        ],
    )


def _check_fastest_hub_routes(rows, data_dir):
    edges = {
        (row["from_hub"], row["to_hub"]): row["median_seconds"]
        for row in run_reference_sql(data_dir, "hub_leg_times")
    }
    assert_fastest_routes(rows, edges)


def assert_fastest_routes(rows: list[dict], edges: dict[tuple[str, str], int]) -> None:
    """Compare routes with Floyd-Warshall shortest paths and validate each route's endpoints, hops and total time."""
    shortest = {edge: (seconds, 1) for edge, seconds in edges.items()}
    hubs = {hub for edge in edges for hub in edge}
    for via in hubs:
        for start in hubs:
            for end in hubs - {start}:
                if (start, via) in shortest and (via, end) in shortest:
                    candidate = tuple(
                        map(sum, zip(shortest[start, via], shortest[via, end]))
                    )
                    shortest[start, end] = min(
                        shortest.get((start, end), candidate), candidate
                    )
    assert len(rows) == len(shortest)
    assert {
        (row["from_hub"], row["to_hub"]): (row["total_seconds"], row["hops"])
        for row in rows
    } == shortest
    for row in rows:
        route = row["route"]
        assert (route[0], route[-1], len(route)) == (
            row["from_hub"],
            row["to_hub"],
            row["hops"] + 1,
        )
        assert sum(edges[edge] for edge in pairwise(route)) == row["total_seconds"]


def _check_destination_sorting(rows, data_dir):
    edges = {
        (row["from_hub"], row["to_hub"]): row["median_seconds"]
        for row in run_reference_sql(data_dir, "hub_leg_times")
    }
    hub_cities = {
        row["warehouse_id"]: row["city"].strip().upper()
        for row in query_duckdb(data_dir, "FROM warehouses")
    }
    destination_cities = {
        row["awb"]: row["recipient_city"].strip().upper()
        for row in query_duckdb(data_dir, "FROM parcel_orders")
    }
    shortest = {edge: (seconds, edge[1]) for edge, seconds in edges.items()}
    for via, start, end in product(hub_cities, repeat=3):
        if (start, via) in shortest and (via, end) in shortest:
            candidate = (
                shortest[start, via][0] + shortest[via, end][0],
                shortest[start, via][1],
            )
            shortest[start, end] = min(shortest.get((start, end), candidate), candidate)
    expected = []
    for scan in query_duckdb(
        data_dir, "SELECT scan_id, resi AS awb, warehouse_id FROM hub_scans"
    ):
        hub, destination_city = scan["warehouse_id"], destination_cities.get(
            scan["awb"]
        )
        destination_hubs = [
            hub_id
            for hub_id, city in hub_cities.items()
            if city and city == destination_city
        ]
        routes = [
            (shortest[hub, end][0], end, shortest[hub, end][1])
            for end in destination_hubs
            if (hub, end) in shortest
        ]
        reasons = {
            "unknown_order": scan["awb"] not in destination_cities,
            "unknown_hub": hub not in hub_cities,
            "unserved": not destination_hubs,
        }
        reasons |= {
            "local": hub in destination_hubs,
            "no_route": not routes,
            "forward": True,
        }
        outcome = next(reason for reason, applies in reasons.items() if applies)
        seconds, end, next_hub = (
            min(routes) if outcome == "forward" else (None, None, None)
        )
        expected.append(
            scan
            | dict(
                outcome=outcome,
                destination_hub=end,
                next_hub=next_hub,
                remaining_seconds=seconds,
            )
        )
    assert_same_rows(rows, expected)


def _check_waybill_dossier(rows, data_dir):
    def index_by(rows: list[dict], key: str) -> dict[str, dict]:
        return defaultdict(
            lambda: defaultdict(lambda: None), {row[key]: row for row in rows}
        )

    orders = index_by(query_duckdb(data_dir, "FROM parcel_orders"), "awb")
    parcels = index_by(run_reference_sql(data_dir, "hub_inbound"), "awb")
    dispatches = index_by(replay_courier_calls(data_dir)[2].values(), "awb")
    couriers = index_by(
        run_reference_sql(data_dir, "courier_roster_merge"), "courier_id"
    )
    load_calls = sorted(
        run_reference_sql(data_dir, "manifest_loading"), key=lambda row: row["call_id"]
    )
    loads = index_by([row for row in load_calls if row["outcome"] == "loaded"], "awb")
    manifests = index_by(
        run_reference_sql(data_dir, "manifest_lifecycle"), "manifest_id"
    )
    scans = index_by(
        [
            row
            for row in run_reference_sql(data_dir, "tracking_timeline")
            if row["state"] == "active"
        ],
        "awb",
    )
    expected = []
    for awb in {*orders, *parcels}:
        courier = couriers[dispatches[awb]["courier_id"]]
        manifest = manifests[loads[awb]["manifest_id"]]
        scan = scans[awb]
        record = {"awb": awb} | select_columns(
            [orders[awb]], "service_type tarif_total created_at"
        )[0]
        record |= dict(
            parcel_status=parcels[awb]["status"],
            warehouse_id=parcels[awb]["warehouse_id"],
        )
        record |= dict(
            dispatch_status=dispatches[awb]["status"],
            courier_id=dispatches[awb]["courier_id"],
        )
        record |= dict(
            courier_name=courier["name"], vehicle_type=courier["vehicle_type"]
        )
        record |= select_columns([manifest], "manifest_id truck_id")[0] | dict(
            manifest_status=manifest["status"]
        )
        record |= dict(
            last_activity=scan["activity_code"], last_location=scan["location_code"]
        )
        expected.append(record | dict(last_scanned_at=scan["scanned_at"]))
    assert_same_rows(rows, expected)


def _check_duration_model_fit(rows, data_dir):
    training_set = run_reference_sql(data_dir, "duration_training_set")
    coefficients = [] if len(training_set) < 3 else fit(training_set).tolist()
    terms = zip(("intercept", *FEATURES), coefficients)
    assert_same_rows(
        rows,
        [
            dict(term=t, coefficient=c, training_rows=len(training_set))
            for t, c in terms
        ],
        1e-7,
    )


def _check_duration_scoring(rows, data_dir):
    model = fit(run_reference_sql(data_dir, "duration_training_set"))
    expected = [
        {"awb": row["awb"]} | score(model, row)
        for row in run_reference_sql(data_dir, "heuristic_durations")
    ]
    assert_same_rows(select_columns(rows, "awb method score_hours"), expected, 1e-7)
    for row in rows:
        hours = row["predicted_duration_hours"]
        assert (
            hours == round(hours, 2) and abs(hours - row["score_hours"]) <= 0.005 + 1e-9
        )


def _check_rolling_duration_predictions(rows, data_dir):
    assert_same_rows(
        rows,
        select_columns(
            _compute_rolling_predictions(data_dir),
            "awb order_date training_rows method score_hours",
        ),
        1e-7,
    )


def _check_duration_model_backtest(rows, data_dir):
    delivered = [
        row
        for row in _compute_rolling_predictions(data_dir)
        if row["actual_duration_hours"] is not None
    ]
    model_predictions = [row for row in delivered if row["method"] == "model"]
    expected = []
    for (month, service), group in group_rows(
        model_predictions, "order_month", "service_type"
    ).items():
        expected.append(
            dict(order_month=month, service_type=service, measured=len(group))
        )
        for method, column in (
            ("model", "score_hours"),
            ("heuristic", "predicted_duration_hours"),
        ):
            errors = np.array(
                [row["actual_duration_hours"] - row[column] for row in group]
            )
            expected[-1] |= {
                f"{method}_mae": float(abs(errors).mean()),
                f"{method}_rmse": math.sqrt((errors**2).mean()),
            }
    assert_same_rows(rows, expected, 1e-7)


def replay_bus_events(data_dir: str) -> tuple[list[dict], dict[str, dict]]:
    """Replay events in order, retraining after each delivery, and return the order event scores and the shipments."""
    features = {
        row["awb"]: row for row in run_reference_sql(data_dir, "heuristic_durations")
    }
    scores = []
    shipments = defaultdict(dict)
    model = None
    training_rows = 0
    for event in sorted(
        run_reference_sql(data_dir, "shipment_writes"), key=lambda row: row["seq"]
    ):
        seq, awb = event["seq"], event["awb"]
        if seq < event["opened_seq"] or event["order_status"] is None:
            continue
        shipment = shipments[awb]
        shipment.update(awb=awb, order_status=event["order_status"])
        if event["topic"] == "order":
            shipment.update(score(model, features[awb]), scored_seq=seq)
            scores.append(shipment | dict(seq=seq, training_rows=training_rows))
        if event["hours"] is not None:
            shipment.update(delivered_seq=seq, actual_duration_hours=event["hours"])
            shipment["held_score_hours"] = shipment["score_hours"]
            delivered = (
                row for row in shipments.values() if row["order_status"] == "DELIVERED"
            )
            training_set = [
                features[row["awb"]] | row
                for row in delivered
                if "delivered_seq" in row
            ]
            if len(training_set) >= 3:
                model = fit(training_set)
                training_rows = len(training_set)
    return scores, shipments


def _assert_rounded(rounded: float, exact: float) -> None:
    assert (
        abs(rounded - round(rounded, 2)) < 1e-6 and abs(rounded - exact) <= 0.005 + 1e-6
    )


def _check_stream_model_retraining(rows, data_dir):
    columns = "seq awb method training_rows score_hours"
    assert_same_rows(
        select_columns(rows, columns),
        select_columns(replay_bus_events(data_dir)[0], columns),
        1e-6,
    )
    for row in rows:
        _assert_rounded(row["predicted_duration_hours"], row["score_hours"])


def _check_shipment_prediction_errors(rows, data_dir):
    columns = "awb scored_seq method score_hours delivered_seq actual_duration_hours held_score_hours"
    expected = [
        dict.fromkeys(columns.split()) | row
        for row in replay_bus_events(data_dir)[1].values()
    ]
    assert_same_rows(
        select_columns(rows, columns), select_columns(expected, columns), 1e-6
    )
    for row in rows:
        _assert_rounded(row["predicted_duration_hours"], row["score_hours"])
        if row["delivered_seq"] is None:
            assert row["eta_prediction_error"] is None
        else:
            _assert_rounded(
                row["actual_duration_hours"] - row["eta_prediction_error"],
                row["held_score_hours"],
            )


def _check_stream_bounded_intake(rows, data_dir):
    columns = "seq topic received_at msg_key payload"
    messages = query_duckdb(
        data_dir, "FROM bus_messages WHERE topic IN ('order', 'shipping', 'tracking')"
    )
    assert_same_rows(select_columns(rows, columns), select_columns(messages, columns))
    assert all(
        len(batch) <= limit
        for (_, limit), batch in group_rows(rows, "batch_id", "batch_limit").items()
    )


def _check_approx_active_couriers(rows, data_dir):
    couriers_by_period = defaultdict(list)
    for row in run_reference_sql(data_dir, "dated_shipments"):
        day = row["created_at"].date().isoformat()
        for period in (
            (("day", day), ("month", day[:7]), ("all", "all"))
            if row["courier_id"] != "N/A"
            else ()
        ):
            couriers_by_period[period].append(row["courier_id"])
    assert sorted((row["grain"], row["period"]) for row in rows) == sorted(
        couriers_by_period
    )
    for row in rows:
        couriers = couriers_by_period[row["grain"], row["period"]]
        assert row["shipments"] == len(couriers)
        assert abs(row["active_couriers"] - len(set(couriers))) <= 0.03 * len(
            set(couriers)
        )


def _check_approx_notification_floods(rows, data_dir):
    sent = [
        row
        for row in run_reference_sql(data_dir, "notification_service")
        if row["reject_reason"] is None
    ]
    counts = Counter(
        key
        for row in sent
        for key in (("user", row["user_id"]), ("waybill", row["awb"]))
    )
    reported = {(row["kind"], row["key_value"]): row for row in rows}
    assert len(reported) == len(rows)
    assert {key for key, count in counts.items() if count >= 0.005 * len(sent)} <= set(
        reported
    )
    for key, row in reported.items():
        assert counts[key] >= 0.004 * len(sent) and abs(
            row["messages"] - counts[key]
        ) <= 0.001 * len(sent)
        assert row["total_messages"] == len(sent)


def _check_sorting_lane_assignment(rows, data_dir):
    lanes = {
        row["warehouse_id"]: row["lanes"]
        for row in query_duckdb(data_dir, "FROM warehouses")
    }
    for row in rows:
        lane = {
            "lane_id": row.pop("lane_id"),
            "priority_type": row["storage_zone"].removeprefix("ZONE_"),
        }
        assert (lane["lane_id"] is None) == (row["fitting_lanes"] == 0)
        assert lane["lane_id"] is None or lane in lanes[row["warehouse_id"]]
    assert_same_rows(rows, run_reference_sql(data_dir, "sorting_lane_assignment"))


def _make_hash_key_check(job_name: str, key_column: str):
    def check(rows, data_dir):
        assert len({row.pop(key_column) for row in rows} - {None}) == len(rows)
        assert_same_rows(rows, run_reference_sql(data_dir, job_name))

    return check
