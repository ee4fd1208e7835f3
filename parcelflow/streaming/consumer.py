"""Streaming query runner and an idempotent sink that commits each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelflow.sources.files import Folder, refresh_file_listings
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import Load, Store
from parcelflow.streaming.monitoring import STREAM_FOLDER, BatchLog, counted


@dataclass(frozen=True)
class Consumer:
    """Runs the streaming query defined by ``write`` on a feed, keeping its checkpoint and batch log in ``folder``.

    Spark lists a static table's files only at query start, so the consumer refreshes the ``joined`` tables' listings.
    """

    spark: SparkSession
    folder: str
    write: Callable[[DataFrame], DataStreamWriter]
    joined: Sequence[DataFrame] = ()

    def run(self, rows: DataFrame, interval: str | None) -> None:
        """Process all available input or, given a trigger ``interval``, keep polling until the query is stopped."""
        with self._started(
            rows,
            **({"processingTime": interval} if interval else {"availableNow": True}),
        ) as query:
            while not query.awaitTermination(1):
                refresh_file_listings(*self.joined)

    @contextmanager
    def stepwise(
        self, rows: DataFrame, poll: str = "0 seconds"
    ) -> Iterator[Callable[[Callable | None], None]]:
        """Yield a function that runs an optional callback to add input, then blocks until all input is processed."""
        with ExitStack() as stack:
            get_query = cache(
                lambda: stack.enter_context(self._started(rows, processingTime=poll))
            )

            def run_step(add_input: Callable[[], None] | None) -> None:
                refresh_file_listings(*self.joined)
                if add_input:
                    add_input()
                get_query().processAllAvailable()
                if not get_query().isActive:
                    raise get_query().exception() or InterruptedError(
                        f"the stream in {self.folder} was stopped"
                    )

            yield run_step

    def has_finished(self, batch_id: int) -> bool:
        """Return whether a recent micro-batch is in the checkpoint's commit log, so Spark will not replay it."""
        return (
            str(batch_id)
            in Folder(self.spark, f"{self.folder}/checkpoint/commits").names()
        )

    @contextmanager
    def _started(self, rows: DataFrame, **trigger: object) -> Iterator[StreamingQuery]:
        writer = (
            self.write(rows)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with BatchLog(self.spark, self.folder).watching(writer) as query:
            yield query


class Feed(Protocol):
    """Supplies a table as a stream. Feeds with the same ``origin`` can resume from each other's checkpoints.

    A feed stops when it has caught up with its input, unless it polls at an ``interval``.
    """

    origin: str
    interval: str | None
    rows_per_batch: int | None

    def supply(self, consumer: Consumer, tables: OperationalTables, table: str) -> None:
        """Run the consumer on the rows of ``table`` that it has not processed yet."""


def run_stream(
    name: str,
    feed: Feed,
    tables: OperationalTables,
    table: str,
    store: Store,
    write_batch: Callable[[Load, DataFrame], object],
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
    joined: Sequence[DataFrame] = (),
) -> None:
    """Call ``write_batch`` with each micro-batch of ``table``, or with the updated rows of a streaming ``aggregate``.

    Each micro-batch is committed as one load that records its batch ID, so a replay after a crash is not written twice.
    """
    stream_id = f"{name} from {feed.origin}"
    stream_dir = f"{store.root}/{STREAM_FOLDER}"
    if store.notes.get("stream", stream_id) != stream_id:
        raise ValueError(
            f"{store.root} belongs to the stream {store.notes['stream']!r}, not to {stream_id!r}"
        )
    if (
        "stream" in store.notes
        and not Folder(store.spark, f"{stream_dir}/checkpoint").names()
    ):
        raise ValueError(
            f"{stream_dir}/checkpoint is missing, so the stream cannot tell where it stopped"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.notes.get("batch") == batch_id:
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.load(stream=stream_id, batch=batch_id) as load:
            write_batch(load, batch_df)

    def build_writer(rows: DataFrame) -> DataStreamWriter:
        writer = (
            aggregate(counted(rows)).writeStream.outputMode("update")
            if aggregate
            else counted(rows).writeStream
        )
        return writer.foreachBatch(commit_batch)

    feed.supply(Consumer(store.spark, stream_dir, build_writer, joined), tables, table)
