"""Outgoing message tables. Late-arriving data can invalidate previously written messages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from parcelflow.sources.store import Load, Table


def get_superseded_table(table: Table) -> Table:
    """Return the archive table for messages removed from ``table``. They may already have been sent."""
    return replace(table, name=table.name.replace("outgoing/", "superseded/"), key=())


def publish_messages(
    load: Load, table: Table, messages: DataFrame, *, complete: bool = False
) -> None:
    """Append new messages and replace changed ones by key, archiving the old versions in the superseded table.

    If ``complete`` is true, stored messages whose keys are missing from ``messages`` are also superseded.
    The table is rewritten only when a message is superseded.
    """
    store, key_columns = load.store, list(table.key)
    if not store.parts(table):
        load.write(table, messages)
        return
    existing = store.read(table)
    messages = load.stage(messages.select(*table.schema.names))
    superseded = load.stage(
        (
            existing if complete else existing.join(messages, key_columns, "left_semi")
        ).subtract(messages)
    )
    if superseded.isEmpty():
        load.write(table, store.unseen(table, messages))
        return
    retained = existing.join(superseded, key_columns, "left_anti")
    load.clear(table)
    load.write_all(
        {
            table: retained.unionByName(
                messages.join(retained, key_columns, "left_anti")
            ),
            get_superseded_table(table): superseded,
        }
    )
