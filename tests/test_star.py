"""Tests for the persisted star schema: business rules, keys, upserts, migrations and reporting."""

from __future__ import annotations

import shutil
from datetime import date

import pytest
from pytest import approx

from parcelflow.cli import discover_jobs
from parcelflow.plans.maintenance import read_table
from parcelflow.plans.reports import revenue_report
from tests.support import (
    add_rows,
    at,
    make_message,
    order,
)


def make_order_event(seq: int, awb: str) -> dict:
    return make_message(seq, "order", awb=awb)


def make_pickup_event(seq: int, awb: str, courier_id: str = "K1") -> dict:
    return make_message(seq, "shipping", awb=awb, metadata={"courier_id": courier_id})


def scan(
    seq: int, awb: str, activity_code: str, hours: float = 1, tz_suffix: str = "Z"
) -> dict:
    timestamp = at(hours).isoformat() + tz_suffix
    return make_message(
        seq,
        "tracking",
        resi_id=awb,
        activity_code=activity_code,
        location_code="WH-UPI",
        timestamp=timestamp,
    )


def test_report_fails_when_star_schema_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="holds no star schema"):
        discover_jobs()["revenue_report"](
            spark, add_rows(tmp_path), star_dir=str(tmp_path / "typo")
        )
