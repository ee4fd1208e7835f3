"""The stateful query shared by all shipment streams, with one state row per waybill across the three topics.

The state is a streaming aggregation in Spark's state store. It is partially aggregated before the shuffle, however
many events a waybill has, and is independent of batch order. Orders and parcels are joined after the aggregation, to
the updated rows only. They are looked up by key in each batch, so rows added while the stream runs are also visible.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, struct, when

from parcelflow.functions.columns import alias_columns
from parcelflow.operators import shipments
from parcelflow.operators.messages import filter_valid_events
from parcelflow.operators.skew import join_skewed
from parcelflow.plans.star_tables import build_message_log_entries
from parcelflow.session import in_background, run_concurrently
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import Load, WriteMode, Store, Table
from parcelflow.sources.waybill_index import INDEXED_TABLES, WaybillIndex
from parcelflow.streaming.consumer import Feed, run_stream
from parcelflow.streaming.state import (
    BATCH_TIME,
    union_with_state,
    split_state,
    build_range_filter,
)

# Events that precede any order event for their waybill. The state counts them, but shipment counts must exclude them.
EARLY_EVENTS = Table(
    "state/early_events",
    WriteMode.APPEND,
    ("seq",),
    "seq bigint, topic string, received_at timestamp_ntz, awb string, courier_id string",
)

# A stream rebuilds a table's index on startup if more than this fraction of the table is unindexed.
_INDEX_SLACK = 0.1


class WaybillBatch(NamedTuple):
    """A batch's parsed messages, the updated state of their waybills, and the indexes for ``INDEXED_TABLES``."""

    log: DataFrame
    progress: DataFrame
    indexes: Sequence[WaybillIndex]

    @property
    def events(self) -> DataFrame:
        """The valid events in this batch."""
        return filter_valid_events(self.log)

    def shipments(self) -> DataFrame:
        """Return the current state of the shipments affected by this batch."""
        lookup_tasks = (partial(index.fetch, self.progress) for index in self.indexes)
        orders, parcels = run_concurrently(self.log.sparkSession, *lookup_tasks)
        return shipments.with_hubs(
            shipments.build_shipment_states(self.progress, orders), parcels
        )

    def early_events(self) -> DataFrame:
        """Return this batch's rows to append to ``EARLY_EVENTS``."""
        early_waybills = self.progress.where(
            "opened_seq IS NULL OR first_seq < opened_seq"
        ).select("awb", "opened_seq")
        early_events = join_skewed(self.events, early_waybills, "awb").where(
            "opened_seq IS NULL OR seq < opened_seq"
        )
        return early_events.select(*EARLY_EVENTS.schema.names)

    def counted_shipments(self, store: Store) -> DataFrame:
        """Return ``shipments`` with a ``notification_count`` column. The stream must maintain ``EARLY_EVENTS``."""
        touched, early_counts = run_concurrently(
            store.spark, self.shipments, partial(self._count_early_events, store)
        )
        joined = touched.join(early_counts, "awb", "left")
        return joined.withColumn(
            "notification_count", expr("notified - coalesce(count, 0)")
        )

    def _count_early_events(self, store: Store) -> DataFrame:
        early_waybills = self.progress.where("first_seq < opened_seq").select(
            "awb", "first_seq", "opened_seq"
        )
        events = self.events.select("awb", "seq")
        if store.parts(EARLY_EVENTS):
            stored_events = store.read(
                EARLY_EVENTS,
                where=build_range_filter(early_waybills.drop("awb"), "seq"),
            )
            events = events.union(stored_events.select("awb", "seq"))
        return (
            join_skewed(events, early_waybills, "awb")
            .where("seq < opened_seq")
            .groupBy("awb")
            .count()
        )


def open_index(
    tables: OperationalTables, name: str, store: Store, index_dir: str | None
) -> WaybillIndex:
    """Open the index that another job maintains in ``index_dir``, or else refresh and return the stream's own."""
    if index_dir:
        return WaybillIndex(tables, name, index_dir)
    return WaybillIndex(tables, name, f"{store.root}/waybill_index").refresh(
        _INDEX_SLACK
    )


def run_waybill_stream(
    name: str,
    feed: Feed,
    tables: OperationalTables,
    store: Store,
    index_dir: str | None,
    write_batch: Callable[[Load, WaybillBatch], object],
) -> None:
    """Run the stream ``name`` over the bus messages, calling ``write_batch`` for each batch."""
    spark, couriers = store.spark, tables.couriers

    def with_progress(messages: DataFrame) -> DataFrame:
        return union_with_state(
            build_message_log_entries(messages),
            lambda log: _aggregate_waybill_progress(filter_valid_events(log), couriers),
        )

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        write_batch(
            load,
            WaybillBatch(
                *split_state(load, batch_df),
                [future.result() for future in index_futures],
            ),
        )

    index_tasks = (
        partial(open_index, tables, table, store, index_dir) for table in INDEXED_TABLES
    )
    with in_background(spark, *index_tasks) as index_futures:
        run_stream(
            name,
            feed,
            tables,
            "bus_messages",
            store,
            process_batch,
            with_progress,
            [couriers],
        )


def _aggregate_waybill_progress(events: DataFrame, couriers: DataFrame) -> DataFrame:
    """Aggregate progress per waybill. The first order event seen sets the insert metadata; a late one cannot change it."""
    # Adaptive query execution is unavailable, so salt null courier IDs with the sequence number to avoid join skew.
    salted_events = events.selectExpr(
        "*", "if(courier_id IS NULL, seq, xxhash64(courier_id)) AS salt"
    )
    salted_couriers = couriers.selectExpr(
        "courier_id",
        "vehicle_type",
        "true AS known_courier",
        "xxhash64(courier_id) AS salt",
    )
    progress_updates = shipments.events_to_progress(
        salted_events.join(salted_couriers, ["salt", "courier_id"], "left")
    )
    loaded_at = f"timestampadd(MICROSECOND, {BATCH_TIME}, TIMESTAMP_NTZ '1970-01-01')"
    insert_metadata = when(
        isnotnull("opened_seq"),
        struct(*alias_columns(etl_loaded_at=loaded_at, shipment_key="opened_seq")),
    )
    return shipments.merge_progress(
        progress_updates.withColumn("stamp", insert_metadata),
        first_seq="min(last_seq)",
        notified="count_if(opened_seq IS NULL)",
        inserted="min(stamp)",
    )
