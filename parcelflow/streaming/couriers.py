"""Streaming jobs that process courier GPS pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import positions
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import Load, WriteMode, Store, Table
from parcelflow.streaming.consumer import Feed, run_stream
from parcelflow.streaming.feeds import FileFeed
from parcelflow.streaming.state import (
    deduplicate_across_batches,
    build_date_overlap_filter,
)

POSITIONS = Table(
    "courier_positions",
    WriteMode.UPSERT,
    ("courier_id",),
    "courier_id string, ping_id bigint, pinged_at timestamp_ntz, latitude double, longitude double",
)
SHIFTS = Table(
    "courier_shifts",
    WriteMode.UPSERT,
    ("courier_id", "started_at"),
    """courier_id string, started_at timestamp_ntz, ended_at timestamp_ntz, pings bigint,
    started_on date, ended_on date""",
)
PROCESSED_PINGS = Table(
    "state/counted_pings",
    WriteMode.APPEND,
    ("ping_id",),
    "ping_id bigint, courier_id string, pinged_at timestamp_ntz",
)
_SHIFT_DATE_COLUMNS = ("started_on", "ended_on")


def courier_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = FileFeed(),
) -> DataFrame:
    """Upsert each courier's latest GPS position. An older ping never overwrites a newer one."""

    def aggregate_latest_positions(pings: DataFrame) -> DataFrame:
        return positions.get_latest_positions(
            pings.fillna({"courier_id": "", "latitude": 0.0, "longitude": 0.0})
        )

    store = Store(spark, output_dir)
    run_stream(
        "courier_positions",
        feed,
        OperationalTables(spark, data_dir),
        "courier_pings",
        store,
        write_batch=lambda load, updated_positions: load.write(
            POSITIONS, updated_positions
        ),
        aggregate=aggregate_latest_positions,
    )
    return store.read(POSITIONS)


def stream_courier_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = FileFeed(),
) -> DataFrame:
    """Sessionize each courier's pings into shifts, splitting on inactivity gaps of over 30 minutes.

    Spark finalizes session windows once the watermark passes them. Shifts are stored in a table instead, so a ping
    that arrives days late can still extend a shift or merge two.
    """
    store = Store(spark, output_dir)
    run_stream(
        "courier_shifts",
        feed,
        OperationalTables(spark, data_dir),
        "courier_pings",
        store,
        _extend_shifts,
    )
    return store.read(SHIFTS).drop(*_SHIFT_DATE_COLUMNS)


def _extend_shifts(load: Load, pings: DataFrame) -> None:
    """Merge new pings into the stored shifts, using file statistics to read only shifts near the pings' dates."""
    new_pings = deduplicate_across_batches(
        load,
        PROCESSED_PINGS,
        pings.where("courier_id <> ''").select(*PROCESSED_PINGS.schema.names),
    )
    date_filter = build_date_overlap_filter(
        new_pings.select("pinged_at"),
        f"{positions.SHIFT_GAP_MINUTES} MINUTES",
        *_SHIFT_DATE_COLUMNS,
    )
    existing_shifts = load.stage(
        load.store.read(SHIFTS, new_pings.select("courier_id").distinct(), date_filter)
    )
    shifts = positions.courier_shifts(
        new_pings, existing_shifts.drop(*_SHIFT_DATE_COLUMNS)
    )
    shifts = load.stage(
        shifts.selectExpr(
            "*", "to_date(started_at) AS started_on", "to_date(ended_at) AS ended_on"
        )
    )
    load.write(
        SHIFTS,
        shifts.join(existing_shifts, existing_shifts.columns, "left_anti"),
        removed=existing_shifts.join(shifts, list(SHIFTS.key), "left_anti"),
    )
