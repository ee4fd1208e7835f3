"""File-based storage for a job's output tables, updated through atomic loads.

A load writes a new part directory ``<table>/load=<number>-<attempt>`` for each table it changes, then commits by
creating ``_loads/<number>.json``, which lists every table's current parts. Readers use the latest commit file. As a
result, a failed load is never visible and is safe to retry, facts are never visible before their dimensions,
and files are never overwritten. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from enum import StrEnum
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr
from pyspark.sql.types import LongType, StructType

from parcelflow.session import run_concurrently
from parcelflow.sources.files import (
    NO_SUCCESS_MARKER_OPTIONS,
    Folder,
    get_checkpoint_folder,
    materialize,
    create_scratch_folder,
)

# Number of parts at the same compaction level that are merged into one. Tiered compaction keeps both a table's part
# count and its write amplification logarithmic in the number of loads.
PARTS_PER_MERGE = 16

TOMBSTONE_COLUMN = "_removed"
_MERGED_SUFFIX = "-m"
_MONTH_PARTITION_EXPR = "int(date_key DIV 100)"


class CorruptStoreError(ValueError):
    """Raised when a store's latest commit file cannot be read."""


class WriteMode(StrEnum):
    """How a load's rows are combined with a table's existing rows."""

    APPEND = "append"
    UPSERT = "upsert"
    REPLACE = "replace"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. ``columns`` is a Spark DDL schema and ``key`` is the primary key.

    A ``monthly`` table is partitioned by the ``month`` (yyyyMM) of ``date_key``. A key must never change partition.
    """

    name: str
    mode: WriteMode
    key: tuple[str, ...]
    columns: str
    format: str = "parquet"
    monthly: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from ``columns``."""
        return StructType.fromDDL(self.columns)


class Store:
    """The tables stored under ``root``, which defaults to a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else create_scratch_folder(spark)
        self._loads = Folder(spark, f"{self.root}/_loads")
        commit_files = self._loads.names()
        empty_state = {"number": 0, "tables": {}, "parts": {}, "notes": {}}
        try:
            state = (
                json.loads(self._loads.read_text(commit_files[-1]))
                if commit_files
                else empty_state
            )
            self._state = {name: state[name] for name in empty_state}
        except (Py4JJavaError, ValueError, KeyError, TypeError) as error:
            raise CorruptStoreError(
                f"cannot read {self._loads.path}/{commit_files[-1]}"
            ) from error

    @property
    def tables(self) -> dict[str, Table]:
        """Definitions of the existing tables, keyed by name."""
        return {
            name: Table(
                **fields
                | {"mode": WriteMode(fields["mode"]), "key": tuple(fields["key"])}
            )
            for name, fields in self._state["tables"].items()
        }

    @property
    def notes(self) -> Mapping[str, object]:
        """Metadata recorded by committed loads, such as a stream's last batch ID."""
        return self._state["notes"]

    def parts(self, table: Table) -> list[str]:
        """Return the names of a table's part directories, oldest first."""
        return list(self._state["parts"].get(table.name, []))

    def read(
        self, table: Table, only: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read a table's current rows, optionally semi-joined with ``only`` on all columns of ``only``.

        For upsert tables, those must be key columns. ``where`` is pushed down to the scan, so if it matches one
        version of a row it must match all later versions. A table that has never been written reads as empty.
        """
        return self.read_parts(table, self.parts(table), only, where)

    def read_parts(
        self,
        table: Table,
        parts: Sequence[str],
        only: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read a table like ``read``, restricted to the given parts."""
        df = self.changes(table, parts)
        if where is not None:
            df = df.where(where)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        if table.mode is WriteMode.UPSERT:
            df = (
                _get_latest_records(table, df, parts[0]) if len(parts) > 1 else df
            ).where(f"{TOMBSTONE_COLUMN} IS NULL")
        return df.selectExpr(*table.schema.names)

    def changes(self, table: Table, parts: Sequence[str]) -> DataFrame:
        """Read all rows in ``parts``, including tombstones, with a ``load`` column that sorts in commit order."""
        ddl = f"{table.columns}, {TOMBSTONE_COLUMN} boolean, load string{', month int' if table.monthly else ''}"
        table_dir = f"{self.root}/{table.name}"
        if not parts:
            return self.spark.sql(
                f"SELECT inline(cast(NULL AS array<struct<{ddl}>>)) LIMIT 0"
            )
        return self.spark.read.load(
            [f"{table_dir}/{part}" for part in parts],
            table.format,
            ddl,
            basePath=table_dir,
        )

    def unseen(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        if not self.parts(table):
            return rows
        existing_df = self.read(table)
        leading_key = table.key[0]
        if table.schema[leading_key].dataType == LongType():
            # Log IDs increase over time, so Parquet statistics let this filter skip most historical data.
            existing_df = existing_df.where(
                col(leading_key) >= rows.select(F.min(leading_key)).scalar()
            )
        return rows.join(existing_df, list(table.key), "left_anti")

    def seeded(self, table: Table, initial: DataFrame) -> DataFrame:
        """Return the stored rows plus the ``initial`` rows with new keys, flagging the latter with ``is_new``."""
        new_df = self.unseen(table, initial).selectExpr(
            *table.schema.names, "true AS is_new"
        )
        return new_df.union(self.read(table).selectExpr("*", "false"))

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write one table in its own load and return its current rows. Append mode skips existing keys."""
        with self.load() as load:
            load.write(
                table,
                self.unseen(table, rows) if table.mode is WriteMode.APPEND else rows,
            )
        return self.read(table)

    @contextmanager
    def load(self, **notes: object) -> Iterator[Load]:
        """Open a load. Its writes and ``notes`` are committed atomically when the context exits without an error."""
        with get_checkpoint_folder(self.spark).create_for_block() as scratch_dir:
            load = Load(self, self._state["number"] + 1, scratch_dir, notes)
            yield load
        state = {
            "number": load.number,
            "tables": self._state["tables"]
            | {table.name: asdict(table) for table in load.parts},
            "parts": self._state["parts"]
            | {table.name: parts for table, parts in load.parts.items()},
            "notes": self._state["notes"] | load.notes,
        }
        self._loads.create_text(f"{load.number:010d}.json", json.dumps(state, indent=1))
        self._state = state
        for table, parts in load.parts.items():
            compaction_levels = [
                part.count(_MERGED_SUFFIX) for part in parts[-PARTS_PER_MERGE:]
            ]
            if (
                len(compaction_levels) == PARTS_PER_MERGE
                and len(set(compaction_levels)) == 1
            ):
                self.compact(table, len(parts) - PARTS_PER_MERGE)

    def compact(self, table: Table, start_index: int = 0) -> None:
        """Compact the parts from ``start_index`` onward into one. The old parts stay on disk for active readers."""
        parts = self.parts(table)
        df = self.changes(table, parts[start_index:])
        if table.mode is WriteMode.UPSERT:
            df = _get_latest_records(table, df, parts[start_index])
        with self.load() as load:
            merged_part = load.part + _MERGED_SUFFIX * (
                1 + parts[start_index].count(_MERGED_SUFFIX)
            )
            _write_part(
                table,
                df.select(*table.schema.names, TOMBSTONE_COLUMN),
                f"{self.root}/{table.name}/{merged_part}",
            )
            load.parts[table] = [*parts[:start_index], merged_part]


def build_month_filter(day: date | None) -> Column | None:
    """Build a partition filter for the month containing ``day``, or return None if ``day`` is None."""
    return day and col("month") == 100 * day.year + day.month


def build_month_filter_from_rows(rows: DataFrame) -> Column:
    """Build a partition filter for the months of the ``date_key`` values in ``rows``."""
    return array_contains(
        rows.selectExpr(f"collect_set({_MONTH_PARTITION_EXPR})").scalar(), col("month")
    )


def _get_latest_records(table: Table, changes: DataFrame, base_part: str) -> DataFrame:
    """Return the latest record per key. A monthly table's large base (oldest) part is anti-joined, not aggregated."""
    value_cols = [
        name
        for name in [*table.schema.names, TOMBSTONE_COLUMN]
        if name not in table.key
    ]
    is_base_part = col("load") == base_part.removeprefix("load=")
    updates_df = changes.where(~is_base_part) if table.monthly else changes
    latest_df = updates_df.groupBy(*table.key).agg(
        expr(f"max_by(struct({', '.join(value_cols)}), load) AS newest")
    )
    latest_df = latest_df.selectExpr(*table.key, "newest.*")
    if not table.monthly:
        return latest_df
    unchanged_df = changes.where(is_base_part).join(
        updates_df, list(table.key), "left_anti"
    )
    return unchanged_df.selectExpr(*table.key, *value_cols).union(latest_df)


def _write_part(table: Table, rows: DataFrame, path: str) -> None:
    if table.monthly:
        rows = rows.selectExpr("*", f"{_MONTH_PARTITION_EXPR} AS month").hint(
            "rebalance", "month"
        )
    rows.write.save(
        path,
        table.format,
        partitionBy="month" if table.monthly else None,
        **NO_SUCCESS_MARKER_OPTIONS,
    )


class Load:
    """A transaction that writes each table at most once. Its changes are not visible in ``store`` until commit."""

    def __init__(
        self, store: Store, number: int, scratch_dir: str, notes: dict[str, object]
    ) -> None:
        self.store = store
        self.number = number
        self.notes = notes
        self.started_at = datetime.now(UTC)
        self.part = f"load={number:010d}-{uuid.uuid4().hex[:12]}"
        self.parts: dict[Table, list[str]] = {}
        self._scratch = scratch_dir

    def look_up(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys`` as they were before this load, materialized for reuse."""
        df = self.store.read(table, only=keys.select(*table.key).distinct())
        return self.stage(df) if self.store.parts(table) else df

    def clear(self, *tables: Table) -> None:
        """Truncate the tables as part of this load."""
        self.parts |= {table: [] for table in tables}

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not already exist."""
        for table in tables:
            self.parts.setdefault(table, self.store.parts(table))

    def write(
        self, table: Table, rows: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Write ``rows`` using the table's write mode and read them back for reuse without recomputation.

        An upsert expects one row per key. It also deletes the keys in ``removed``, which must not appear in ``rows``.
        """
        self._write(table, rows, removed)
        return self.store.read_parts(table, [self.part])

    def write_all(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Write several tables concurrently so that small writes do not leave the cluster idle."""
        run_concurrently(
            self.store.spark,
            *(partial(self._write, table, df) for table, df in outputs.items()),
        )

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse across writes. The result is valid until the load ends."""
        # Read back in the store's session, because a stateful stream's session disables adaptive query execution.
        return materialize(rows, self._scratch, self.store.spark)

    def _write(
        self, table: Table, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        rows = rows.selectExpr(*table.schema.names).to(table.schema)
        if removed is not None:
            common_cols = [
                name for name in table.schema.names if name in removed.columns
            ]
            rows = rows.unionByName(
                removed.selectExpr(*common_cols, f"true AS {TOMBSTONE_COLUMN}"),
                allowMissingColumns=True,
            )
        _write_part(table, rows, f"{self.store.root}/{table.name}/{self.part}")
        existing_parts = (
            []
            if table.mode is WriteMode.REPLACE
            else self.parts.get(table, self.store.parts(table))
        )
        self.parts[table] = [*existing_parts, self.part]
