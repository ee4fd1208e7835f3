"""Tests that salting preserves all rows, gives rows with skewed IDs unique salts and is independent of partitioning."""

from __future__ import annotations

from collections import Counter

from parcelflow.llm.salting import with_salt
from tests.llm.support import get_initial_plan
from tests.support import create_df

SCHEMA = "doc_id long, text string"


def test_assigns_unique_salts_only_to_rows_with_skewed_ids(spark):
    rows = [
        *[(1, "same")] * 95,
        *[(1, None)] * 20,
        *((None, str(n % 7)) for n in range(30)),
        *[(2, "few")] * 10,
    ]
    df = create_df(spark, SCHEMA, rows)
    first, second = (
        with_salt(input_df, "doc_id", crowd=10).collect()
        for input_df in (df, df.repartition(5))
    )
    assert Counter(first) == Counter(second) and Counter(
        row[:2] for row in first
    ) == Counter(rows)
    assert {row.salt for row in first if row.doc_id == 2} == {None}
    assert len({row.salt for row in first if row.doc_id != 2} - {None}) == 145


def test_avoids_shuffle_without_skewed_ids(spark):
    salted_df = with_salt(
        create_df(spark, SCHEMA, [(1, "a"), (1, "a"), (None, None)]), "doc_id"
    )
    assert (
        "Exchange" not in get_initial_plan(salted_df)
        and [row.salt for row in salted_df.collect()] == [None] * 3
    )
