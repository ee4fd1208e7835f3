"""Management reports and shipment audits.

Each job reads the star schema in ``star_dir`` if given, and otherwise derives shipments from the message bus. Jobs
that accept ``month`` can be filtered to shipments ordered in that month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import reports, shipment_audits
from parcelflow.operators.tracking import ingest_scans
from parcelflow.plans.views import ShipmentViews
from parcelflow.sources.files import materialize


def revenue_report(
    spark: SparkSession,
    data_dir: str,
    *,
    star_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Report shipment volume and revenue by month and service."""
    return reports.revenue_report(
        ShipmentViews(spark, data_dir, star_dir, month).announced()
    )


def revenue_trend(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Report monthly revenue and month-over-month growth."""
    return reports.revenue_trend(ShipmentViews(spark, data_dir, star_dir).announced())


def revenue_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    star_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Precompute volume and revenue for every drill-down by time, service, insurance and packing."""
    return reports.revenue_cube(
        ShipmentViews(spark, data_dir, star_dir, month).announced()
    )


def route_report(
    spark: SparkSession,
    data_dir: str,
    *,
    star_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Report volume and revenue by origin province and destination city."""
    return reports.route_report(
        ShipmentViews(spark, data_dir, star_dir, month).announced()
    )


def destination_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    star_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Count shipments by recipient province for the volume map."""
    return reports.destination_volume(
        ShipmentViews(spark, data_dir, star_dir, month).announced()
    )


def driver_report(
    spark: SparkSession,
    data_dir: str,
    *,
    star_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Report courier earnings, ratings and headcount by month and origin province."""
    return reports.driver_report(
        ShipmentViews(spark, data_dir, star_dir, month).assigned()
    )


def courier_payouts(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Build each courier's monthly statement of earnings and delivery speed, ranked within their zone."""
    views = ShipmentViews(spark, data_dir, star_dir)
    return reports.rank_within_zone(
        materialize(reports.courier_statements(views.staffed(), views.tables.couriers))
    )


def approx_active_couriers(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Estimate the number of active couriers per day, per month and overall."""
    return reports.approx_active_couriers(
        ShipmentViews(spark, data_dir, star_dir).assigned()
    )


def hub_congestion_report(
    spark: SparkSession,
    data_dir: str,
    *,
    star_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Count shipments by last known hub and status to identify congested hubs."""
    views = ShipmentViews(spark, data_dir, star_dir, month)
    return reports.hub_congestion_report(views.placed(), views.tables.warehouses)


def hub_throughput_report(
    spark: SparkSession,
    data_dir: str,
    *,
    star_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Report parcel counts and mean weight by region, city and hub, with subtotals."""
    views = ShipmentViews(spark, data_dir, star_dir, month)
    return reports.hub_throughput_report(views.scanned(), views.tables.warehouses)


def eta_accuracy_report(
    spark: SparkSession,
    data_dir: str,
    *,
    star_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Report the error between predicted and actual delivery times by month and service."""
    return reports.eta_accuracy_report(
        ShipmentViews(spark, data_dir, star_dir, month).timed()
    )


def on_time_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    star_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Report the on-time rate against the promised delivery time, by month and service."""
    return reports.on_time_delivery(
        ShipmentViews(spark, data_dir, star_dir, month).timed()
    )


def approx_duration_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    star_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Estimate median and tail delivery times for each service and pair of provinces."""
    return reports.approx_duration_percentiles(
        ShipmentViews(spark, data_dir, star_dir, month).timed()
    )


def measure_scorecard(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Aggregate all measures of the shipment and notification fact tables into one executive scorecard."""
    views = ShipmentViews(spark, data_dir, star_dir, decode_once=True)
    return reports.measure_scorecard(views.counted(), views.notifications())


def shipment_milestones(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Compute each order's milestone timestamps from pickup to delivery."""
    views = ShipmentViews(spark, data_dir, star_dir)
    return shipment_audits.compute_shipment_milestones(
        views.events, views.tables.orders
    )


def shipment_rebuild_by_event_time(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Rebuild shipment state in event-time order, correcting for out-of-order and duplicate messages."""
    views = ShipmentViews(spark, data_dir, star_dir, decode_once=True)
    tables = views.tables
    return shipment_audits.rebuild_by_event_time(
        views.events, tables.orders, tables.couriers, tables.parcels
    )


def stalled_shipments(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Find undelivered shipments that have been inactive for over three days, with their last known location."""
    views = ShipmentViews(spark, data_dir, star_dir)
    return shipment_audits.stalled_shipments(views.placed(), views.tables.messages)


def tracking_reconciliation(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Find waybills with mismatches between the customer-facing tracking log and the data warehouse."""
    views = ShipmentViews(spark, data_dir, star_dir)
    tracking_log = ingest_scans(
        views.tables.tracking_scans, "awb", "scanned_at", "activity_code"
    )
    return shipment_audits.reconcile_tracking(views.timed(), tracking_log)
