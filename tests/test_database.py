"""Tests for publishing over JDBC, using an embedded Derby database."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from parcelflow.sources.database import Relation, open_database
from parcelflow.sources.store import WriteMode, Store, Table
from tests.support import assert_same_rows, at, collect_by_key, create_df, collect_rows

HUBS = Table(
    "hubs", WriteMode.UPSERT, ("hub_key",), "hub_key bigint, code string, name string"
)
VISITS = Table(
    "visits",
    WriteMode.APPEND,
    ("seq",),
    "seq bigint, hub_key bigint, seen_at timestamp_ntz",
)
RELATIONS = (
    Relation(HUBS, "hub_key", ("code",)),
    Relation(VISITS, "seq", references={"hub_key": HUBS}),
)


@pytest.fixture
def database(spark):
    with open_database(spark) as db:
        yield db


def save(store: Store, table: Table, *rows: tuple) -> None:
    store.save(table, create_df(store.spark, table.columns, rows))


def test_publish_upserts_rows_and_preserves_exact_strings(spark, database):
    store = Store(spark)
    save(
        store,
        HUBS,
        (1, "A", "first"),
        (2, "a", ""),
        (3, "A ", None),
        (4, "Å😀", " padded "),
    )
    save(store, VISITS, (10, 1, at(microseconds=7)))
    database.publish(store, RELATIONS)
    save(store, HUBS, (1, "A", "renamed"), (5, "", "new"))
    save(store, VISITS, (2**60, 5, None))
    for _ in range(2):
        database.publish(store, RELATIONS)
    assert_same_rows(database.read("hubs"), collect_rows(store.read(HUBS)))
    assert_same_rows(
        database.read("visits", split_by="seq"), collect_rows(store.read(VISITS))
    )


def test_publish_resumes_after_foreign_key_violation_is_fixed(spark, database):
    store = Store(spark)
    save(store, HUBS, (1, "A", "known"))
    save(store, VISITS, (10, 1, at()), (11, 2, at()))
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.publish(store, RELATIONS)
    assert database.read("visits").isEmpty()
    save(store, HUBS, (2, "B", "late"))
    database.publish(store, RELATIONS)
    assert collect_by_key(database.read("visits"), "seq", "hub_key") == {10: 1, 11: 2}


def test_publish_rejects_duplicate_natural_keys(spark, database):
    store = Store(spark)
    save(store, HUBS, (1, "A", "one"), (2, "A", "two"))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.publish(store, RELATIONS)


def test_publish_deduplicates_rows_staged_by_task_retries(spark, database):
    store = Store(spark)
    save(store, HUBS, (1, "A", "one"), (1, "A", "one"))
    database.publish(store, RELATIONS)
    assert collect_by_key(database.read("hubs"), "hub_key", "name") == {1: "one"}


def test_string_columns_use_text_type_on_postgresql():
    relation = RELATIONS[0].for_database("jdbc:postgresql://host/star")
    assert (
        '"name" TEXT' in relation.create_statement()
        and '"name" TEXT' in relation.create_stage_statement("stage")
    )


def test_cluster_requires_explicit_database(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.master": "local-cluster[2,1,1024]"}.get
    )
    with pytest.raises(ValueError, match="all executors can reach"), open_database(
        spark
    ):
        pass
