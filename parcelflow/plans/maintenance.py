"""Jobs that inspect and compact stored tables. ``data_dir`` is another job's output directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelflow.sources.files import Folder
from parcelflow.sources.store import Store, build_month_filter


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in a job's output directory with their write modes and part counts."""
    store = Store(spark, data_dir)
    rows = [
        (name, table.mode.value, len(store.parts(table)))
        for name, table in sorted(store.tables.items())
    ]
    return spark.createDataFrame(rows, "name string, mode string, parts int")


def read_table(
    spark: SparkSession, data_dir: str, *, table: str, month: date | None = None
) -> DataFrame:
    """Read the current snapshot of a table in a job's output directory, e.g. for export to another tool."""
    store = Store(spark, data_dir)
    if table not in store.tables:
        raise ValueError(
            f"{data_dir} has no table {table!r}, only {sorted(store.tables)}"
        )
    if month and not store.tables[table].monthly:
        raise ValueError(f"the table {table!r} is not divided into months")
    return store.read(store.tables[table], where=build_month_filter(month))


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each table in a job's output directory into a single part. That job must not run concurrently."""
    store = Store(spark, data_dir)
    for table in store.tables.values():
        if len(store.parts(table)) > 1:
            store.compact(table)
    return list_tables(spark, data_dir)


def list_unused_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned part directories left in a job's output by failed, replaced or compacted loads.

    Nothing is deleted. They are safe to remove once no job or reader of an older snapshot is running.
    """
    store = Store(spark, data_dir)
    paths = [
        (f"{store.root}/{name}/{part}",)
        for name, table in store.tables.items()
        for part in sorted(
            set(Folder(spark, f"{store.root}/{name}").names()) - set(store.parts(table))
        )
    ]
    return spark.createDataFrame(paths, "path string")
