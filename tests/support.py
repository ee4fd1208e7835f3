"""Helpers to build small operational tables and to compare results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelflow.plans.maintenance import read_table
from parcelflow.sources.schemas import OPERATIONAL_SCHEMAS
from parcelflow.sql import build_statement

START_TIME = datetime(2025, 3, 5, 8)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from ``START_TIME``."""
    return START_TIME + timedelta(hours=hours, **timedelta_kwargs)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a local DataFrame from tuples or dicts, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def add_rows(data_dir: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Append rows to each named table as a new Parquet file. Other operational tables are created empty if missing."""
    for name, schema in OPERATIONAL_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            # Write to a temporary file and rename it atomically so a running stream never reads a partial file.
            pq.write_table(
                _to_arrow_table(StructType.fromDDL(schema), tables.pop(name, [])),
                data_dir / "draft",
            )
            (data_dir / "draft").rename(part_file)
    assert not tables
    return str(data_dir)


def order(awb: str, **overrides: object) -> dict:
    """Build an order row from typical defaults and any overrides. Names and addresses are synthetic."""
    parties = {
        f"{party}_{field}": value
        for party, city, lat, lng in (
            ("sender", "Bandung", -6.9, 107.6),
            ("recipient", "Jakarta", -6.2, 106.8),
        )
        for field, value in dict(
            name=party,
            phone="0800",
            email=f"{party}@shop.example",
            address="Jl. Uji 1",
            city=city,
            lat=lat,
            lng=lng,
        ).items()
    }
    dimensions = dict(package_length=30.0, package_width=20.0, package_height=10.0)
    weights = dict(package_weight=2.5, volumetric_weight=9.0)
    service_fields = dict(
        service_type="EXPRESS",
        has_insurance=True,
        has_packing=False,
        tarif_total=25000.0,
    )
    other_fields = dict(
        distance=150.5, eta="2 Hours", status="CREATED", created_at=START_TIME
    )
    return {
        "awb": awb,
        **parties,
        **dimensions,
        **weights,
        **service_fields,
        **other_fields,
        **overrides,
    }


def courier(
    courier_id: str,
    zone: str = "Bandung",
    status: str = "AVAILABLE",
    vehicle: str = "MOTORCYCLE",
) -> tuple:
    """Build a row for the ``couriers`` table."""
    return courier_id, f"name of {courier_id}", "0800", zone, status, vehicle


def make_message(
    seq: int, topic: str, received_at: datetime | None = None, **payload: object
) -> dict:
    """Build a bus message with a JSON payload. ``received_at`` defaults to ``seq`` minutes after ``START_TIME``."""
    received_at = received_at or at(minutes=seq)
    return dict(
        seq=seq,
        received_at=received_at,
        topic=topic,
        msg_key=None,
        payload=json.dumps(payload),
    )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts of plain Python values."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a DataFrame as a dict from the unique ``key`` to one column's value, or to a tuple of several."""
    rows = collect_rows(df)
    values_by_key = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return {
        row_key: values if len(columns) > 1 else values[0]
        for row_key, values in values_by_key.items()
    }


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the operational tables and return its rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in OPERATIONAL_SCHEMAS:
            if name in sql:
                path = Path(data_dir, f"{name}.parquet")
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        cursor = conn.execute(sql)
        return [
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        ]


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the library's named SQL statement in DuckDB and return its rows."""
    return query_duckdb(data_dir, build_statement(name))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert equal rows in any order, with floats equal up to a relative and absolute ``tolerance``."""

    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        exact_values = [
            repr(value) for value in values if not isinstance(value, (float, list))
        ]
        return exact_values, [value for value in values if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        if isinstance(left, list) and isinstance(right, list):
            return len(left) == len(right) and all(map(values_match, left, right))
        return type(left) is type(right) and left == right

    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Submit ``check`` with the parameters of each selected test that uses the calling module-scoped fixture.

    One small Spark job leaves most cores idle, so several cases run concurrently. Yields a callable that takes a
    test's parameters, waits for that case and re-raises any exception.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_tests
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def read_output_table(
    spark: SparkSession, output_dir: str | Path, name: str
) -> DataFrame:
    """Read a table from a job's output directory."""
    return read_table(spark, str(output_dir), table=name)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metric(df: DataFrame, metric: str) -> int:
    """Return a metric from a query's only scan node. The query must already be collected and have no adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric)
        .value()
    )
