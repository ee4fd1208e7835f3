"""Tests for loading file exports. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from parcelflow.plans.extract import load_exports
from parcelflow.sources.exports import EXPORT_FORMATS, read_export
from tests.support import at, collect_by_key, order, collect_rows, read_output_table


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_csv_reader_preserves_string_values(spark, tmp_path, line_end):
    lines = [
        "id,name,phone_number,zone,status,vehicle_type",
        'K1,"Ana, ""Ace""\r\nB\\", 08\t,"",,VAN',
        'K2,\\N,null,"#é😀\n\r",AVAILABLE,""',
        "K3,too short",
    ]
    (tmp_path / "couriers.csv").write_bytes((line_end.join(lines) + line_end).encode())
    couriers_df, malformed_df = read_export(spark, str(tmp_path), "couriers")
    assert collect_by_key(
        couriers_df, "id", "name", "phone_number", "zone", "status", "vehicle_type"
    ) == {
        "K1": ('Ana, "Ace"\r\nB\\', " 08\t", "", None, "VAN"),
        "K2": ("\\N", "null", "#é😀\n\r", "AVAILABLE", ""),
    }
    assert [row["record"].strip() for row in collect_rows(malformed_df)] == [
        "K3,too short"
    ]


def test_export_supports_different_line_endings_per_file(spark, tmp_path):
    export_dir = tmp_path / "couriers.csv"
    line_endings = {"unix": "\n", "dos 100%": "\r\n"}
    export_dir.mkdir()
    (export_dir / "empty.csv").touch()
    for name, line_end in line_endings.items():
        lines = [
            "id,name,phone_number,zone,status,vehicle_type",
            f'{name},"A\r\nB\nC",08,Z,OFFLINE,VAN',
            "",
        ]
        (export_dir / f"{name}.csv").write_bytes(line_end.join(lines).encode())
    couriers_df, malformed_df = read_export(spark, str(tmp_path), "couriers")
    assert len(collect_rows(couriers_df)) == 2 and collect_rows(malformed_df) == []
    assert collect_by_key(couriers_df, "id", "name", "vehicle_type") == dict.fromkeys(
        line_endings, ("A\r\nB\nC", "VAN")
    )


def test_csv_reader_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "couriers.csv").write_text(
        "name,id,phone_number,zone,status,vehicle_type\nAna,K1,08,Z,OFFLINE,VAN\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_export(spark, str(tmp_path), "couriers")[0].collect()


def test_load_exports_writes_typed_tables_and_quarantines_malformed_records(
    spark, tmp_path
):
    order_row = order("W", created_at=at(microseconds=5))
    scan = '{"scan_id": 1, "resi_id": "W", "received_at": "2025-03-05T08:00:00.000005"}'
    malformed_scans = [
        '{"scan_id": 2, "resi_id": "W"',
        '{"scan_id": "three", "resi_id": "W"}',
    ]
    exports = {
        "parcel_orders": [",".join(order_row), ",".join(map(str, order_row.values()))],
        "warehouses": [
            '{"warehouse_id": "WH-BDG", "name": "Home", "lanes": [{"lane_id": "L1"}]}'
        ],
        "tracking_scans": [scan, scan, *malformed_scans],
    }
    for table, file_format in EXPORT_FORMATS.items():
        (tmp_path / f"{table}.{file_format}").write_text(
            "\n".join(exports.get(table, []))
        )

    loaded_df = load_exports(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_by_key(loaded_df, "awb", "warehouse_name", "scan_documents") == {
        "W": ("Home", 2)
    }
    assert collect_rows(
        read_output_table(spark, tmp_path / "out", "parcel_orders")
    ) == [order_row]
    quarantined = collect_by_key(
        read_output_table(spark, tmp_path / "out", "unreadable_records"),
        "record",
        "source_table",
    )
    assert quarantined == dict.fromkeys(malformed_scans, "tracking_scans")
