"""Stream monitoring: per-batch metrics from Spark's progress events, and state store inspection."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from parcelflow.sources.files import Folder

# Subfolder of a stream's output folder that holds its checkpoint and logs.
STREAM_FOLDER = "_stream"
# The dashboard's polling interval.
REFRESH_SECONDS = 5

_INPUT = "input"
_FINAL_PROGRESS_TIMEOUT_SECONDS = 30
_LOG_ENTRY_SCHEMA = """batch bigint, started_at timestamp, messages bigint, seconds double, too_slow boolean,
    state_rows bigint, state_rows_updated bigint"""


def counted(rows: DataFrame) -> DataFrame:
    """Add an observed metric that reports the stream's row count in each progress event."""
    return rows.observe(_INPUT, count("*").alias("messages"))


class BatchLog(StreamingQueryListener):
    """Writes one small JSON file per batch of a single query. A crash right after a batch can lose its entry."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._streams = spark.streams
        self._entries = Folder(spark, f"{folder}/batches")
        self._name = f"parcelflow_{uuid.uuid4().hex}"
        self._run = None
        self._ended = threading.Event()

    @contextmanager
    def watching(self, writer: DataStreamWriter) -> Iterator[StreamingQuery]:
        """Start and monitor a query. On exit, stop it and wait for its final events, which arrive on another thread."""
        with ExitStack() as cleanup:
            self._streams.addListener(self)
            cleanup.callback(self._streams.removeListener, self)
            query = writer.queryName(self._name).start()
            cleanup.callback(self._ended.wait, _FINAL_PROGRESS_TIMEOUT_SECONDS)
            cleanup.callback(query.stop)
            yield query

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Record the run ID of the monitored query."""
        if event.name == self._name:
            self._run = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Log the metrics of a completed batch."""
        progress = event.progress
        if progress.name != self._name or "addBatch" not in progress.durationMs:
            return
        duration_seconds = progress.durationMs["triggerExecution"] / 1000
        entry = {
            "batch": progress.batchId,
            "started_at": progress.timestamp,
            "messages": progress.observedMetrics.get(_INPUT, [None])[0],
            "seconds": duration_seconds,
            "too_slow": duration_seconds > REFRESH_SECONDS,
            "state_rows": sum(
                operator.numRowsTotal for operator in progress.stateOperators
            ),
            "state_rows_updated": sum(
                operator.numRowsUpdated for operator in progress.stateOperators
            ),
        }
        with suppress(FileExistsError):
            self._entries.create_text(
                f"{progress.batchId:010d}.json", json.dumps(entry)
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Signal that the monitored query has terminated and will emit no more events."""
        if event.runId == self._run:
            self._ended.set()


def list_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a stream's batches with their message counts, state row counts and time to publish in seconds.

    Here ``data_dir`` is the stream's output folder. A batch is ``too_slow`` if it took longer than the dashboard's
    polling interval.
    """
    log_folder = Folder(spark, f"{data_dir}/{STREAM_FOLDER}/batches")
    return (
        spark.read.schema(_LOG_ENTRY_SCHEMA)
        .json([log_folder.path] if log_folder.names() else [])
        .orderBy("batch")
    )


def read_stream_state(
    spark: SparkSession, data_dir: str, *, batch: int | None = None
) -> DataFrame:
    """Read each ``key`` and ``value`` in a stream's state store, as of the latest batch or a given recent one.

    Here ``data_dir`` is the stream's output folder. Safe to call while the stream is running.
    """
    reader = spark.read.format("statestore").options(
        **({} if batch is None else {"batchId": batch})
    )
    return reader.load(f"{data_dir}/{STREAM_FOLDER}/checkpoint").select("key", "value")
