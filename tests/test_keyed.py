"""Tests for order, parcel and dossier lookups by waybill: data scanned, shuffles and freshness."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from parcelflow.cli import main
from parcelflow.operators.orders import get_distinct_waybills
from parcelflow.plans.dossiers import fetch_dossiers, waybill_dossier
from parcelflow.plans.orders import index_waybills, waybill_lookup
from tests.support import add_rows, collect_by_key, order, collect_rows, settings

SIZES = (20_000, 200_000)


def make_parcel(awb: str, status: str = "CREATED") -> tuple:
    return awb, "WH-A", status


def find_exchanges(df: DataFrame) -> list[str]:
    exchanges = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        exchanges += [node.toString()] * (node.nodeName() == "Exchange")
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return exchanges


def test_indexed_lookup_reflects_added_and_replaced_files(spark, tmp_path):
    input_dir = tmp_path / "it's 100% odd"
    special_chars_awb = "W'\\ é😀"

    def run_lookup() -> dict:
        result_df = waybill_lookup(
            spark,
            str(input_dir),
            waybills=["A", special_chars_awb, "a", "A", ""],
            index_dir=str(input_dir / "index"),
        )
        return collect_by_key(result_df, "awb", "order_found", "parcel_status")

    def reindex_and_count_loads() -> int:
        index_waybills(spark, str(input_dir), str(input_dir / "index"))
        return len(list(input_dir.glob("index/*/*/load=*")))

    add_rows(input_dir, parcel_orders=[order("A")], inbound_packages=[make_parcel("A")])
    assert reindex_and_count_loads() == reindex_and_count_loads() == 2
    add_rows(input_dir, parcel_orders=[order(special_chars_awb)])
    assert run_lookup() == {
        "A": (True, "CREATED"),
        special_chars_awb: (True, None),
        "a": (False, None),
    }

    snapshot_file = "inbound_packages.parquet/part-000.parquet"
    replacement_path = Path(
        add_rows(tmp_path / "newer", inbound_packages=[make_parcel("A", "ARRIVED")]),
        snapshot_file,
    )
    pq.write_table(pq.read_table(replacement_path), input_dir / snapshot_file)
    os.utime(input_dir / snapshot_file, (1, 1))
    expected = {
        "A": (True, "ARRIVED"),
        special_chars_awb: (True, None),
        "a": (False, None),
    }
    assert run_lookup() == expected
    assert reindex_and_count_loads() == 4 and run_lookup() == expected


def test_dossiers_are_built_idempotently_and_fetched_by_key(spark, tmp_path, capsys):
    input_dir = add_rows(
        tmp_path,
        parcel_orders=[order("A"), order("B")],
        inbound_packages=[make_parcel("B"), make_parcel("C")],
    )
    output_dir = str(tmp_path / "out")
    first_run_rows = collect_rows(
        waybill_dossier(spark, input_dir, output_dir).orderBy("awb")
    )
    assert (
        collect_rows(waybill_dossier(spark, input_dir, output_dir).orderBy("awb"))
        == first_run_rows
    )
    dossiers_df = fetch_dossiers(spark, output_dir, waybills=["A", "C", "c", "C"])
    assert collect_by_key(
        dossiers_df, "awb", "found", "tarif_total", "warehouse_id"
    ) == {
        "A": (True, 25000, None),
        "C": (True, None, "WH-A"),
        "c": (False, None, None),
    }
    assert fetch_dossiers(spark, output_dir, waybills=[]).isEmpty()
    main(["fetch_dossiers", "--input", output_dir, "--waybills", "B"])
    assert "WH-A" in capsys.readouterr().out
