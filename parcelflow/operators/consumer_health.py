"""Health metrics for all messages consumed by the warehouse, by topic and hour received."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.times import hour_start

STALE_SECONDS = 5
_COUNT_COLUMNS = ("messages", "orphaned", "quarantined", "stale")


def count_consumed_messages(message_log: DataFrame) -> DataFrame:
    """Count parsed messages by topic and hour. An event is stale if it took over ``STALE_SECONDS`` to arrive."""
    return _aggregate_by_hour(
        message_log,
        messages="count(*)",
        quarantined="count(reason)",
        stale=f"count_if(reason IS NULL AND received_at > event_time + INTERVAL {STALE_SECONDS} SECONDS)",
        last_seq="max(seq)",
    )


def orphaned(events: DataFrame) -> DataFrame:
    """Count orphaned events (those that updated no shipment) by topic and hour."""
    return _aggregate_by_hour(events, orphaned="count(*)")


def retract_orphan_counts(events: DataFrame) -> DataFrame:
    """Return negative ``orphaned`` counts for events later found to have come after their order."""
    return _aggregate_by_hour(events, orphaned="-count(*)")


def aggregate_health_metrics(*deltas: DataFrame) -> DataFrame:
    """Aggregate deltas to one row per topic and hour. ``applied`` counts messages neither orphaned nor quarantined."""
    grouped = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), deltas
    ).groupBy("topic", "hour_start")
    totals = grouped.agg(
        *alias_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS},
            last_seq="max(last_seq)",
        )
    )
    return totals.withColumn("applied", expr("messages - orphaned - quarantined"))


def _aggregate_by_hour(df: DataFrame, **agg_exprs: str) -> DataFrame:
    return df.groupBy("topic", hour_start("received_at").alias("hour_start")).agg(
        *alias_columns(**agg_exprs)
    )
