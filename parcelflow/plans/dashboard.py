"""Management dashboard jobs: one for the full published record and one per tile.

Each job reads the star schema in ``star_dir``, or derives the facts from the event bus if it is not given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import dashboard
from parcelflow.plans.views import ShipmentViews
from parcelflow.sources.store import WriteMode, Store, Table

DASHBOARD = Table(
    "dashboard",
    WriteMode.REPLACE,
    (),
    """total_delivery bigint, total_revenue double, avg_duration_hours double, notification_count bigint,
    notification_success_rate double, driver_avg_earnings double, driver_avg_rating double,
    driver_active_count bigint, monthly_labels array<string>, monthly_volumes array<bigint>,
    service_types array<string>, service_counts array<bigint>, warehouse_ids array<string>,
    warehouse_counts array<bigint>, notif_channels array<string>, notif_success_rates array<double>,
    notif_failure_rates array<double>""",
    format="json",
)


def dashboard_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    star_dir: str | None = None,
) -> DataFrame:
    """Compute all dashboard metrics and chart series, and write them as one JSON document."""
    views = ShipmentViews(spark, data_dir, star_dir, decode_once=True)
    metric_totals = dashboard.aggregate_metric_deltas(
        dashboard.shipment_metric_deltas(views.placed()),
        dashboard.notification_metric_deltas(views.notifications()),
    )
    return Store(spark, output_dir).save(
        DASHBOARD, dashboard.dashboard_metrics(metric_totals)
    )


def shipment_totals(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Compute the shipment count, total revenue and mean delivery time."""
    return dashboard.shipment_totals(ShipmentViews(spark, data_dir, star_dir).timed())


def notification_totals(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Compute the count and success rate of notifications inferred from events."""
    return dashboard.notification_totals(
        ShipmentViews(spark, data_dir, star_dir).notifications()
    )


def driver_averages(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Average courier earnings and rating over the shipments that have a courier."""
    return dashboard.driver_averages(
        ShipmentViews(spark, data_dir, star_dir).assigned()
    )


def active_drivers(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Compute the exact distinct count of couriers assigned to at least one shipment."""
    return dashboard.active_drivers(ShipmentViews(spark, data_dir, star_dir).assigned())


def monthly_volume(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Count shipments by calendar month across all years to show seasonality."""
    return dashboard.monthly_volume(
        ShipmentViews(spark, data_dir, star_dir).announced()
    )


def service_mix(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Count shipments by service type."""
    return dashboard.service_mix(ShipmentViews(spark, data_dir, star_dir).announced())


def warehouse_load(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Count shipments by the code of their last known hub."""
    return dashboard.warehouse_load(ShipmentViews(spark, data_dir, star_dir).placed())


def channel_reliability(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Compute success and failure rates per channel for notifications inferred from events."""
    return dashboard.channel_reliability(
        ShipmentViews(spark, data_dir, star_dir).notifications()
    )
