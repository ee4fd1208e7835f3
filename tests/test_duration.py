"""Tests for the delivery duration model, checked against NumPy's solver and on unseen deliveries."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pytest import approx

from parcelflow.operators.duration import VARIABLES, DurationModel, fit_duration_model
from parcelflow.plans.duration import (
    MODEL,
    duration_model_fit,
    duration_scoring,
    heuristic_durations,
    model_to_dataframe,
    read_model,
    score_orders,
    shipment_prediction_errors,
)
from parcelflow.sources.store import Store
from parcelflow.streaming.duration import stream_model_retraining
from tests.brute_force import fit
from tests.support import (
    add_rows,
    at,
    collect_by_key,
    create_df,
    make_message,
    order,
    collect_rows,
    read_output_table,
)


def generate_training_rows(count: int, **overrides) -> list[dict]:
    """Generate random training rows, computing each feature in ``overrides`` as a function of the row."""
    rng = random.Random(count)
    upper_bounds = (2000, 30, 5, 1, 90)
    rows = [
        {name: rng.uniform(0, bound) for name, bound in zip(VARIABLES, upper_bounds)}
        for _ in range(count)
    ]
    return [
        row | {name: feature_fn(row) for name, feature_fn in overrides.items()}
        for row in rows
    ]


TRAINING_SETS = {
    "full rank": generate_training_rows(200),
    "fewer rows than terms": generate_training_rows(3),
    "constant feature": generate_training_rows(50, is_express=lambda row: 0.1),
    "collinear features": generate_training_rows(
        50, volumetric_weight=lambda row: 3 * row["package_weight"] + 1
    ),
    "large mean and small spread": generate_training_rows(
        50, distance_km=lambda row: 1e6 + row["distance_km"] / 1000
    ),
    "identical features": generate_training_rows(
        9, **dict.fromkeys(VARIABLES[:-1], lambda row: 7.7)
    ),
}


@pytest.mark.parametrize("name", TRAINING_SETS)
def test_fit_matches_minimum_norm_solution(spark, name):
    rows = TRAINING_SETS[name]
    model = fit_duration_model(
        create_df(spark, ", ".join(f"{column} double" for column in VARIABLES), rows)
    )
    assert model.training_rows == len(rows)
    assert model.coefficients == approx(fit(rows).tolist(), rel=1e-6, abs=1e-9)


def test_insufficient_training_data_keeps_stored_model(spark, tmp_path):
    output_dir = str(tmp_path / "model")
    model = DurationModel((-10.0, 0.1, 0.0, 0.0, 1.001), 3)
    Store(spark, output_dir).save(MODEL, model_to_dataframe(spark, model))
    messages = [
        make_message(1, "order", awb="far"),
        make_message(2, "tracking", awb="far", activity_code="DELIVERED"),
    ]
    input_dir = add_rows(
        tmp_path,
        parcel_orders=[order("far"), order("near", distance=1.0)],
        bus_messages=messages,
    )
    assert duration_model_fit(spark, input_dir, output_dir).isEmpty()
    assert collect_by_key(
        score_orders(spark, input_dir, output_dir),
        "awb",
        "method",
        "score_hours",
        "predicted_duration_hours",
    ) == {
        "far": ("model", approx(6.051), 6.05),
        "near": ("model", 0.5, 0.5),
    }


def test_missing_or_corrupt_model_falls_back_to_heuristic(spark, tmp_path):
    store = Store(spark, str(tmp_path / "model"))
    assert read_model(store) is None
    store.save(MODEL, model_to_dataframe(spark, DurationModel((1.0,) * 5, 3)).limit(4))
    assert read_model(store) is None
    for path in (tmp_path / "model").rglob("*.parquet"):
        # Deliberately corrupted for the test.
        path.write_bytes(b"not Parquet")
    scored_df = score_orders(
        spark, add_rows(tmp_path, parcel_orders=[order("W")]), store.root
    )
    assert collect_by_key(scored_df, "awb", "method", "predicted_duration_hours") == {
        "W": ("heuristic", 7.27)
    }


def test_corrupt_load_manifest_falls_back_to_heuristic(spark, tmp_path):
    store = Store(spark, str(tmp_path / "model"))
    input_dir = add_rows(tmp_path, parcel_orders=[order("W")])
    store.save(MODEL, model_to_dataframe(spark, DurationModel((1.0,) * 5, 3)))
    # Deliberately corrupted for the test.
    (tmp_path / "model" / "_loads" / "0000000001.json").write_text('{"number": ')
    for job in (score_orders, duration_scoring):
        assert collect_by_key(
            job(spark, input_dir, store.root), "awb", "method", "score_hours"
        ) == {"W": ("heuristic", 7.27)}


def test_heuristic_rounds_half_up(spark, tmp_path):
    orders = [
        order(f"{kg}", distance=0.0, package_weight=kg)
        for kg in (2.01, 2.03, 2.0299, 5.35)
    ]
    estimates_df = heuristic_durations(spark, add_rows(tmp_path, parcel_orders=orders))
    hours_by_weight = collect_by_key(
        estimates_df, "package_weight", "predicted_duration_hours"
    )
    assert hours_by_weight == {2.01: 1.01, 2.03: 1.02, 2.0299: 1.01, 5.35: 2.68}


def test_shipment_fact_stores_prediction_error_as_of_delivery(spark, tmp_path):
    def make_delivery_event(seq: int, awb: str, hours: float) -> dict:
        return make_message(
            seq,
            "tracking",
            awb=awb,
            activity_code="DELIVERED",
            timestamp=at(hours).isoformat(),
        )

    # A, B and C lie on the line 10 + km / 10. Adding D changes the least-squares fit to 5 + 0.13 * km.
    orders = [
        order(awb, distance=km)
        for awb, km in zip("ABCDE", (100.0, 200.0, 300.0, 400.0, 500.0))
    ]
    messages = [
        make_message(seq, "order", awb=awb)
        for seq, awb in zip((1, 2, 3, 7, 9, 10), "ABCDDE")
    ]
    messages += [
        make_delivery_event(0, "E", 1),
        make_delivery_event(4, "A", 20),
        make_delivery_event(5, "B", 30),
        make_delivery_event(6, "C", 40),
    ]
    input_dir = add_rows(
        tmp_path,
        parcel_orders=orders,
        bus_messages=[*messages, make_delivery_event(8, "D", 60)],
    )
    output_dir = str(tmp_path / "out")
    measures = ("predicted_duration_hours", "eta_prediction_error")
    errors_df = shipment_prediction_errors(spark, input_dir, output_dir)
    assert collect_by_key(
        errors_df, "awb", "scored_seq", "method", "delivered_seq", *measures
    ) == {
        "A": (1, "heuristic", 4, 5.25, 14.75),
        "B": (2, "heuristic", 5, 9.25, 20.75),
        "C": (3, "heuristic", 6, 13.25, 26.75),
        "D": (9, "model", 8, 57.0, 10.0),
        "E": (10, "model", None, 70.0, None),
    }
    fact_df = read_output_table(spark, output_dir, "fact_shipment").orderBy("awb")
    assert collect_by_key(fact_df, "awb", *measures) == collect_by_key(
        errors_df, "awb", *measures
    )
    assert read_model(Store(spark, output_dir)).coefficients == approx(
        (5, 0.13, 0, 0, 0)
    )
    shipment_prediction_errors(spark, input_dir, output_dir)
    assert collect_rows(
        read_output_table(spark, output_dir, "fact_shipment").orderBy("awb")
    ) == collect_rows(fact_df)
