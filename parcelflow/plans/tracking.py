"""Tracking service jobs: ingest device scans and build customer-facing tracking views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import tracking
from parcelflow.operators.waybill_repair import repair_waybills
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import WriteMode, Store, Table

TRACKING_LOG = Table(
    "tracking_log",
    WriteMode.APPEND,
    ("scan_id",),
    """scan_id bigint, awb string, location_code string, activity_code string, photo_url string,
    scanned_at timestamp_ntz, received_at timestamp_ntz""",
)
REFUSED_SCANS = Table(
    "refused_scans", WriteMode.APPEND, TRACKING_LOG.key, TRACKING_LOG.columns
)


def scan_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new device scans to the tracking log and quarantine scans without a waybill."""
    scans = OperationalTables(spark, data_dir).tracking_scans
    store = Store(spark, output_dir)
    with store.load() as load:
        load.write_all(
            {
                TRACKING_LOG: store.unseen(TRACKING_LOG, tracking.ingest_scans(scans)),
                REFUSED_SCANS: store.unseen(
                    REFUSED_SCANS, tracking.refused_scans(scans)
                ),
            }
        )
    return store.read(TRACKING_LOG)


def tracking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complete tracking history of every waybill."""
    return tracking.build_tracking_history(
        tracking.ingest_scans(OperationalTables(spark, data_dir).tracking_scans)
    )


def tracking_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tracking histories in pages of 50 scans, which scales to waybills with millions of scans."""
    return tracking.paginate_tracking_history(
        tracking.ingest_scans(OperationalTables(spark, data_dir).tracking_scans)
    )


def tracking_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each waybill's scans and flag the current one for the tracking page."""
    scans = OperationalTables(spark, data_dir).tracking_scans
    return tracking.tracking_timeline(
        tracking.ingest_scans(scans, *tracking.MOVEMENT_COLUMNS)
    )


def recent_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent scans in the tracking log."""
    return tracking.recent_scans(
        tracking.get_accepted_scans(OperationalTables(spark, data_dir).tracking_scans)
    )


def waybill_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each waybill misread by a hub or device to an order within edit distance 1, if the match is unique."""
    tables = OperationalTables(spark, data_dir)
    device_scans = tracking.ingest_scans(tables.tracking_scans, "awb")
    return repair_waybills(
        tables.hub_scans.select("awb").union(device_scans.select("awb")), tables.orders
    )
