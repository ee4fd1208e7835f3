"""Streams that process parcel scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import tracking
from parcelflow.operators.messages import decode_events
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import Load, WriteMode, Store, Table
from parcelflow.streaming.consumer import Feed, run_stream
from parcelflow.streaming.feeds import FileFeed
from parcelflow.streaming.state import deduplicate_across_batches

BUS_SCAN_LOG = Table(
    "bus_scan_log",
    WriteMode.APPEND,
    ("seq",),
    "seq bigint, awb string, location_code string, activity_code string, photo_url string, scanned_at timestamp_ntz",
)
HUB_HOURS = Table(
    "hub_hours",
    WriteMode.UPSERT,
    ("location_code", "hour_start"),
    """location_code string, hour_start timestamp_ntz, scans bigint, arrivals bigint, departures bigint,
    deliveries bigint""",
)
COUNTED_SCANS = Table(
    "state/counted_scans",
    WriteMode.APPEND,
    ("scan_id",),
    "scan_id bigint, location_code string, activity_code string, scanned_at timestamp_ntz",
)


def stream_scan_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = FileFeed(),
) -> DataFrame:
    """Append valid scans from the tracking topic to the scan log."""

    def append_scans(load: Load, messages: DataFrame) -> None:
        load.write(BUS_SCAN_LOG, tracking.scans_from_messages(decode_events(messages)))

    store = Store(spark, output_dir)
    run_stream(
        "scan_log",
        feed,
        OperationalTables(spark, data_dir),
        "bus_messages",
        store,
        append_scans,
    )
    return store.read(BUS_SCAN_LOG)


def stream_hub_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = FileFeed(),
) -> DataFrame:
    """Incrementally count arrivals, departures and deliveries per hub and hour from device scans.

    Duplicate scans are counted once. Scans received more than a day after their scan time are dropped as late data.
    """
    store = Store(spark, output_dir)
    run_stream(
        "hub_throughput",
        feed,
        OperationalTables(spark, data_dir),
        "tracking_scans",
        store,
        _update_hourly_counts,
    )
    return store.read(HUB_HOURS)


def _update_hourly_counts(load: Load, scans: DataFrame) -> None:
    timely_scans = tracking.filter_timely_scans(
        tracking.get_accepted_scans(scans)
    ).select(*COUNTED_SCANS.schema.names)
    new_counts = tracking.hourly_hub_activity(
        deduplicate_across_batches(load, COUNTED_SCANS, timely_scans)
    )
    combined_counts = new_counts.unionByName(load.look_up(HUB_HOURS, new_counts))
    sum_exprs = (
        F.sum(name).alias(name) for name in combined_counts.drop(*HUB_HOURS.key).columns
    )
    load.write(HUB_HOURS, combined_counts.groupBy(*HUB_HOURS.key).agg(*sum_exprs))
