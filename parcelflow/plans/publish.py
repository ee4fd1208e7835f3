"""Jobs that publish stored tables to external systems. Here ``data_dir`` is the output directory of an upstream job."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parcelflow.plans.star_tables import RELATIONS, open_star
from parcelflow.sources.database import PUBLISHED_PARTS_TABLE, Database
from parcelflow.sources.kafka import KafkaBus
from parcelflow.sources.store import Store


def publish_star(spark: SparkSession, data_dir: str, *, database_url: str) -> DataFrame:
    """Incrementally publish a stored star schema to a relational database and return all parts published so far."""
    database = Database(spark, database_url)
    database.publish(open_star(spark, data_dir), RELATIONS)
    return database.read(PUBLISHED_PARTS_TABLE)


def relay_messages(
    spark: SparkSession, data_dir: str, output_dir: str, *, bus: KafkaBus
) -> DataFrame:
    """Publish a job's new outgoing messages to Kafka and return the message count per topic.

    Published messages are tracked in ``output_dir``. Delivery is at-least-once: messages from a failed run are
    resent, so consumers should drop exact duplicates. A message that supersedes an earlier one is also published,
    even though it may have the same event id.
    """
    source_store = Store(spark, data_dir)
    relay_store = Store(spark, output_dir)
    topic_dfs = []
    outgoing_tables = [
        table
        for name, table in source_store.tables.items()
        if name.startswith("outgoing/")
    ]
    if not outgoing_tables:
        raise ValueError(f"{data_dir} holds no outgoing messages")
    with relay_store.load() as load:
        for table in outgoing_tables:
            relayed_table = replace(
                table, name=f"relayed/{table.name}", key=(*table.key, "payload")
            )
            messages = load.write(
                relayed_table,
                relay_store.unseen(relayed_table, source_store.read(table)),
            )
            bus.publish(messages)
            topic_dfs.append(messages.select("topic"))
    return reduce(DataFrame.union, topic_dfs).groupBy("topic").count()
