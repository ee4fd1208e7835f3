"""Deduplication of redelivered events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelflow.functions.text import blank_as_null


def deduplicate_events(events: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep the first arrival of each ``event_id`` within ``partition_cols``. Rows without an ID are all kept."""
    key_cols = [*partition_cols, "event_id"]
    value_cols = [name for name in events.columns if name not in key_cols]
    normalized = events.withColumn("event_id", blank_as_null("event_id"))
    deduplicated = normalized.groupBy(
        *key_cols, expr("if(event_id IS NULL, seq, NULL)")
    ).agg(*(expr(f"min_by({name}, seq) AS {name}") for name in value_cols))
    return deduplicated.selectExpr(*events.columns)
