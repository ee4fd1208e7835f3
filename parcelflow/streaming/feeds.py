"""Streaming input sources. Each one limits the batch size at the source, before any of the batch's rows are read.

A feed tracks the files, ranges or offsets it has consumed instead of keeping a high-water mark, so every row is
ingested exactly once, no matter how late it arrives.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise
from time import sleep
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from parcelflow.operators.skew import build_skew_aware_window, join_skewed
from parcelflow.sources.files import (
    Folder,
    get_checkpoint_folder,
    materialize,
    materialize_partitions,
    refresh_file_listings,
)
from parcelflow.sources.kafka import KafkaBus, with_arrival_order
from parcelflow.sources.operational import OperationalTables
from parcelflow.streaming.consumer import Consumer

ROWS_PER_BATCH = 5_000_000
BYTES_PER_BATCH = 16 << 30
_ARRIVALS_PER_FETCH = 2**32
_MAX_BATCHES_PER_RUN = 256
_FILE_RANGE_SCHEMA = "file string, low bigint, high bigint"


@dataclass(frozen=True, kw_only=True)
class FileFeed:
    """Reads each file of the table once, oldest first. Files may be added, but not modified or renamed.

    A batch contains ``files_per_batch`` whole files or, by default, as many as fit into ``bytes_per_batch``.
    """

    interval: str | None = None
    bytes_per_batch: int = BYTES_PER_BATCH
    files_per_batch: int | None = None
    origin = "files"
    rows_per_batch = None

    def supply(self, consumer: Consumer, tables: OperationalTables, table: str) -> None:
        """Stream the table to the consumer, using Spark's file source to limit each batch."""
        max_files = self.files_per_batch
        read_options = (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else {"maxBytesPerTrigger": self.bytes_per_batch}
        )
        consumer.run(tables.stream(table, **read_options), self.interval)


class _FileRange(NamedTuple):
    """The rows of a file with arrival sequence numbers from ``low`` to ``high``, inclusive."""

    file: str
    low: int
    high: int
    ends_file: bool


@dataclass(frozen=True, kw_only=True)
class ReplayFeed:
    """Replays a backlog in arrival order, regardless of file layout, in at least ``min_batches`` bounded batches.

    Batch boundaries depend only on arrival sequence numbers. The query streams a log of batch manifests, each listing
    one range per file, and joins it to the source files in place. No payload is shuffled or copied, and Parquet
    statistics prune data outside the batch. Duplicates of a row always share a batch, which is the only way a batch
    can exceed its limit.

    With an ``interval``, the query restarts for each new backlog. Streams with large state should use ``FileFeed``
    for continuous ingestion instead.
    """

    interval: str | None = None
    rows_per_batch: int = ROWS_PER_BATCH
    min_batches: int = 3
    origin = "a replay"

    def __post_init__(self) -> None:
        if min(self.min_batches, self.rows_per_batch) < 1:
            raise ValueError("rows_per_batch and min_batches must be positive")

    def supply(self, consumer: Consumer, tables: OperationalTables, table: str) -> None:
        """Process the files that have not been fully consumed yet."""
        self._work_off(consumer, tables, table)
        while self.interval:
            sleep(
                tables.spark.sql(f"SELECT INTERVAL '{self.interval}'")
                .first()[0]
                .total_seconds()
            )
            self._work_off(consumer, tables, table)

    def _work_off(
        self, consumer: Consumer, tables: OperationalTables, table: str
    ) -> None:
        manifests = Folder(tables.spark, f"{consumer.folder}/admitted")
        logged_batches = [
            [_FileRange(**entry) for entry in json.loads(manifests.read_text(name))]
            for name in manifests.names()
        ]
        interrupted = (
            []
            if consumer.has_finished(len(logged_batches) - 1)
            else logged_batches[-1:]
        )
        pending = chain(
            interrupted, self._cut(tables, table, manifests, logged_batches)
        )
        batches = enumerate(pending, len(logged_batches) - len(interrupted))
        # Each batch reads the footers of every file in its query, so limit the number of batches per query.
        while chunk := dict(islice(batches, _MAX_BATCHES_PER_RUN)):
            _run_batches(consumer, tables, table, manifests, chunk)

    def _cut(
        self,
        tables: OperationalTables,
        table: str,
        manifests: Folder,
        logged_batches: list[list[_FileRange]],
    ) -> Iterator[list[_FileRange]]:
        """Yield each pending batch's file ranges. The driver holds one row per file and one boundary per batch."""
        consumed_files = {
            file_range.file
            for file_range in chain(*logged_batches)
            if file_range.ends_file
        }
        if not (pending_files := tables.files(table).keys() - consumed_files):
            return
        source_df = tables.read_files(table, pending_files)
        pending = source_df.select(col(source_df.columns[0]).alias("arrival"), "file")
        if logged_batches:
            logged_ranges = tables.spark.read.schema(_FILE_RANGE_SCHEMA).json(
                manifests.path
            )
            file_offsets = logged_ranges.groupBy("file").agg(
                F.max("high").alias("reached")
            )
            pending = join_skewed(pending, file_offsets, "file", "left").where(
                "reached IS NULL OR arrival > reached"
            )
        file_stats = (
            pending.groupBy("file")
            .agg(F.min("arrival"), F.max("arrival"), count("*"))
            .collect()
        )
        if not file_stats:
            return
        _, min_seqs, max_seqs, counts = zip(*file_stats)
        batch_size = min(self.rows_per_batch, math.ceil(sum(counts) / self.min_batches))
        boundaries = {min(min_seqs) - 1, max(max_seqs)}
        if batch_size < sum(counts):
            numbered = (
                build_skew_aware_window(pending.select("arrival"), [], ["arrival"])
                .numbered("place")
                .rows
            )
            boundaries |= {
                row.arrival
                for row in numbered.where(col("place") % batch_size == 0).collect()
            }
        for prev_high, high in pairwise(sorted(boundaries)):
            yield [
                _FileRange(
                    file,
                    max(min_seq, prev_high + 1),
                    min(max_seq, high),
                    max_seq <= high,
                )
                for file, min_seq, max_seq, _ in file_stats
                if min_seq <= high and max_seq > prev_high
            ]


def _run_batches(
    consumer: Consumer,
    tables: OperationalTables,
    table: str,
    manifests: Folder,
    batches: dict[int, list[_FileRange]],
) -> None:
    """Process the numbered batches sequentially in a single streaming query.

    Join conditions are not pushed down to the scan, but scalar subqueries are. The current manifest is therefore also
    written to a separate folder, from which each micro-batch reads its bounds.
    """
    spark = tables.spark
    logged_names = set(manifests.names())
    source_df = tables.read_files(
        table, {file_range.file for file_range in chain(*batches.values())}
    )
    seq_col = col(source_df.columns[0])
    manifests.create()
    with get_checkpoint_folder(spark).create_for_block() as temp_dir:
        current_manifest = spark.read.schema(_FILE_RANGE_SCHEMA).json(
            temp_dir, recursiveFileLookup=True
        )
        low, high = (
            current_manifest.coalesce(1).select(bound).scalar()
            for bound in (F.min("low"), F.max("high"))
        )
        # A manifest has one row for each file that its batch overlaps.
        manifest_stream = broadcast(
            spark.readStream.schema(_FILE_RANGE_SCHEMA).json(manifests.path)
        )
        stream_df = source_df.where(seq_col.between(low, high)).join(
            manifest_stream, "file"
        )
        stream_df = stream_df.where(seq_col.between(col("low"), col("high"))).drop(
            "file", "low", "high"
        )
        with consumer.stepwise(stream_df) as run_step:
            for batch_id, file_ranges in batches.items():
                name, manifest_json = f"{batch_id:010d}.json", json.dumps(
                    [file_range._asdict() for file_range in file_ranges]
                )
                with Folder(spark, temp_dir).create_for_block() as batch_dir:
                    Folder(spark, batch_dir).create_text(name, manifest_json)
                    refresh_file_listings(current_manifest)
                    run_step(
                        None
                        if name in logged_names
                        else partial(manifests.create_text, name, manifest_json)
                    )


@dataclass(frozen=True)
class KafkaFeed:
    """Reads bus messages from Kafka, which does not guarantee ordering across topics and partitions.

    An ingestion query assigns each message a sequence number from its fetch ID and its position in that fetch, then
    lands the batch as Parquet in the stream's folder. The job's own query streams from those files.
    """

    bus: KafkaBus
    interval: str | None = None
    rows_per_batch: int = ROWS_PER_BATCH
    origin = "kafka"

    def __post_init__(self) -> None:
        if not 0 < self.rows_per_batch <= _ARRIVALS_PER_FETCH // 2:
            raise ValueError(
                f"rows_per_batch must be from 1 to {_ARRIVALS_PER_FETCH // 2}"
            )

    def supply(self, consumer: Consumer, tables: OperationalTables, table: str) -> None:
        """Ingest the three topics, waiting for the downstream job after each batch."""
        if table != "bus_messages":
            raise ValueError(f"{table} is not carried by the bus")
        spark = tables.spark
        landing_folder = Folder(spark, f"{consumer.folder}/{table}.parquet")
        landing_folder.create()
        stream_df = OperationalTables(spark, consumer.folder).stream(
            table, recursiveFileLookup=True
        )
        with consumer.stepwise(stream_df, poll="500 milliseconds") as run_step:

            def ingest_records(records: DataFrame, fetch_id: int) -> None:
                with get_checkpoint_folder(spark).create_for_block() as temp_dir:
                    for name, batch_df in self._cut(
                        materialize(records, temp_dir),
                        fetch_id,
                        landing_folder,
                        temp_dir,
                    ):
                        staging_name = landing_folder.draft_name()
                        batch_df.write.parquet(f"{landing_folder.path}/{staging_name}")
                        run_step(partial(landing_folder.publish, staging_name, name))

            run_step(None)
            kafka_consumer = Consumer(
                spark,
                f"{consumer.folder}/kafka",
                lambda df: df.writeStream.foreachBatch(ingest_records),
            )
            kafka_consumer.run(
                self.bus.read_events(
                    spark, maxOffsetsPerTrigger=str(self.rows_per_batch)
                ),
                self.interval,
            )

    def _cut(
        self, records: DataFrame, fetch_id: int, landing_folder: Folder, temp_dir: str
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield the unwritten batches of a fetch, each named after the highest position it can contain.

        There is normally one batch, but Spark reads at least one record per partition, so a fetch can exceed its limit.
        """
        prefix = f"{fetch_id:010d}-"
        batch_size = self.rows_per_batch
        last_position = max(
            (
                int(name.removeprefix(prefix))
                for name in landing_folder.names()
                if name.startswith(prefix)
            ),
            default=0,
        )
        pending = with_arrival_order(records).where(col("place") > last_position)
        numbered = pending.selectExpr(
            f"bigint(place) + {fetch_id * _ARRIVALS_PER_FETCH} AS seq",
            "*",
            f"(place - {last_position + 1}) DIV {batch_size} AS batch",
        )
        for batch_index, batch_df in materialize_partitions(
            numbered.drop("partition", "offset", "place"), "batch", temp_dir
        ):
            yield f"{prefix}{last_position + (batch_index + 1) * batch_size:010d}", batch_df
