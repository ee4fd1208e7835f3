"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from parcelflow.cli import discover_jobs, main
from parcelflow.sources.kafka import KafkaBus
from parcelflow.sources.store import Store
from tests.support import add_rows, at, collect_by_key, make_message


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_that_writes_tables_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        main(["scan_ingest", "--input", "anywhere"])
    assert "--output" in capsys.readouterr().err


def test_tariff_override_is_applied_to_written_result(spark, tmp_path):
    data_dir = add_rows(
        tmp_path, order_requests=[{"request_id": 1, "received_at": at()}]
    )
    result_dir = str(tmp_path / "quotes")
    main(
        [
            "tariff_quotes",
            "--input",
            data_dir,
            "--result",
            result_dir,
            "--tariff",
            '{"default_rate_per_kg": 7000}',
        ]
    )
    assert collect_by_key(
        spark.read.parquet(result_dir), "request_id", "tarif_total"
    ) == {1: 7000}


def test_micro_batch_stream_writes_readable_table(spark, tmp_path, capsys):
    data_dir = add_rows(
        tmp_path,
        bus_messages=[
            make_message(seq, "tracking", resi_id=f"W{seq}") for seq in range(4)
        ],
    )
    output_dir = str(tmp_path / "out")
    main(
        [
            "stream_scan_log",
            "--input",
            data_dir,
            "--output",
            output_dir,
            "--batch-rows",
            "3",
        ]
    )
    store = Store(spark, output_dir)
    assert len(store.parts(store.tables["bus_scan_log"])) == 2
    capsys.readouterr()
    main(["read_table", "--input", output_dir, "--table", "bus_scan_log"])
    assert "W3" in capsys.readouterr().out


def test_each_outgoing_message_is_relayed_once(tmp_path, monkeypatch):
    records = []
    hubs_dir = str(tmp_path / "hubs")
    relay_dir = str(tmp_path / "relay")
    monkeypatch.setattr(
        KafkaBus,
        "publish",
        lambda bus, messages: records.extend(bus.to_records(messages).collect()),
    )
    for scan_id, awb in enumerate("AB"):
        data_dir = add_rows(tmp_path, hub_scans=[(scan_id, at(), awb, "H", None)])
        main(["inbound_event_publish", "--input", data_dir, "--output", hubs_dir])
        main(
            [
                "relay_messages",
                "--input",
                hubs_dir,
                "--output",
                relay_dir,
                "--kafka",
                "unused",
                "--topic-prefix",
                "parcels.",
            ]
        )
    assert [(record.topic, record.key) for record in records] == [
        ("parcels.tracking", "A"),
        ("parcels.tracking", "B"),
    ]
