"""Shipment views for reports, read from a stored star schema or derived on the fly from the message bus."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelflow.functions.times import month_start
from parcelflow.operators import shipments
from parcelflow.operators.messages import normalize_events, filter_valid_events
from parcelflow.plans.star_tables import MESSAGE_LOG, open_star, denormalize_shipments
from parcelflow.sources.files import materialize
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import Table, build_month_filter


class ShipmentViews:
    """Shipment views at several levels of detail, so that each report computes only what it needs.

    If ``star_dir`` (the output directory of a star schema load or stream) is set, shipment views read the stored fact
    table and no messages are decoded. Otherwise, set ``decode_once`` to materialize the decoded events for jobs that
    read them more than once.

    ``month`` filters to shipments ordered in that month and prunes the stored fact table to that month's files.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        star_dir: str | None = None,
        month: date | None = None,
        *,
        decode_once: bool = False,
    ) -> None:
        self.tables = OperationalTables(spark, data_dir)
        self._month = month
        self._star = open_star(spark, star_dir) if star_dir else None
        if self._star:
            self.events = filter_valid_events(self._star.read(MESSAGE_LOG))
        else:
            events = normalize_events(self.tables.messages)
            self.events = materialize(events) if decode_once else events

    def announced(self) -> DataFrame:
        """Return shipments with their order attributes. Requires only the order topic."""
        return (
            self.complete()
            if self._star
            else shipments.get_published_orders(self.events, self._orders)
        )

    def assigned(self) -> DataFrame:
        """Return shipments with their date, origin and courier. Skips the large tracking topic."""
        states = self._states(self.events.where("topic <> 'tracking'"))
        return states.select(
            "awb",
            "date_key",
            "origin_province",
            "courier_id",
            "driver_earnings",
            "driver_rating",
        )

    def timed(self) -> DataFrame:
        """Return the ``announced`` view plus delivery times."""
        return (
            self.complete()
            if self._star
            else shipments.build_shipments_with_durations(self.events, self._orders)
        )

    def staffed(self) -> DataFrame:
        """Return the ``timed`` view plus status and courier."""
        return self._states(self.events)

    def counted(self) -> DataFrame:
        """Return the ``staffed`` view plus the notification count."""
        return (
            self.complete()
            if self._star
            else shipments.with_notification_counts(self.staffed(), self.events)
        )

    def scanned(self) -> DataFrame:
        """Return the ``announced`` view plus the last known hub. Skips the couriers table and the shipping topic."""
        if self._star:
            return self.complete()
        return shipments.with_hubs(
            shipments.build_shipments_with_scans(self.events, self._orders),
            self.tables.parcels,
        )

    def placed(self) -> DataFrame:
        """Return the ``scanned`` view plus delivery times, status and courier."""
        return (
            self.complete()
            if self._star
            else shipments.with_hubs(self.staffed(), self.tables.parcels)
        )

    def complete(self) -> DataFrame:
        """Return the ``placed`` view plus the notification count."""
        if self._star:
            return denormalize_shipments(self._stored)
        return shipments.fact_shipment(
            self.events, self._orders, self.tables.couriers, self.tables.parcels
        )

    def notifications(self) -> DataFrame:
        """Return the notification fact rows with channel and event type."""
        return shipments.fact_notification(self.events)

    @property
    def _orders(self) -> DataFrame:
        orders = self.tables.orders
        return (
            orders.where(month_start("created_at") == self._month.replace(day=1))
            if self._month
            else orders
        )

    def _stored(self, table: Table) -> DataFrame:
        return self._star.read(
            table, where=build_month_filter(self._month) if table.monthly else None
        )

    def _states(self, events: DataFrame) -> DataFrame:
        if self._star:
            return self.complete()
        return shipments.build_shipment_states(
            shipments.waybill_progress(events, self.tables.couriers), self._orders
        )
