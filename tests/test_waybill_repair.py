"""Tests for repairing misread waybills, using synthetic cases that can be verified by hand."""

from __future__ import annotations

from parcelflow.operators.waybill_repair import repair_waybills
from tests.support import collect_by_key, create_df


def test_classifies_misread_waybills_as_repaired_ambiguous_or_unknown(spark):
    known_waybills = ["BDG100", "BDG102", "bdg 7é😀", "JKT5", "jkt5 ", "X"]
    expected = {
        "\xa0bdg100\t": (0, 1, "repaired", "BDG100"),
        "DG100": (1, 1, "repaired", "BDG100"),
        "BDG1000": (1, 1, "repaired", "BDG100"),
        "BDG 7É😁": (1, 1, "repaired", "bdg 7é😀"),
        " ": (1, 1, "repaired", "X"),
        "BDG10": (1, 2, "ambiguous", None),
        "Jkt5": (0, 2, "ambiguous", None),
        "BGD100": (None, 0, "unknown", None),
        "BDG100" * 50_000: (None, 0, "unknown", None),
    }
    raw_waybills_df = create_df(
        spark, "awb string", zip([*expected, *expected, "BDG100", "", None])
    )
    repaired_df = repair_waybills(
        raw_waybills_df, create_df(spark, "awb string", zip(known_waybills))
    )
    assert collect_by_key(repaired_df, *repaired_df.columns) == {
        raw_awb: (2, *result) for raw_awb, result in expected.items()
    }
